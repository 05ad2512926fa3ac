"""Control totals for the restock job's three tables, computed from the stored rows."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.functions.numbers import total
from stocktide.mart.store import Version
from stocktide.mart.tables import INVENTORY, RESTOCK, SALES_FACT, Table

_UNIT_COLUMNS = {
    SALES_FACT: "qty_sold",
    INVENTORY: "cumulative_qty_sold",
    RESTOCK: "cumulative_qty_sold",
}


def _table_totals(version: Version, table: Table) -> DataFrame:
    return version.read(table).select(
        F.lit(table.name).alias("table_name"),
        F.count("*").alias("row_count"),
        total(_UNIT_COLUMNS[table]).alias("units"),
    )


def control_totals(version: Version) -> DataFrame:
    """Return the ``row_count`` and ``units`` of each table as of ``version``."""
    return reduce(
        DataFrame.union, (_table_totals(version, table) for table in _UNIT_COLUMNS)
    )


def build_load_report(
    before: Version, after: Version, batch_sizes: Mapping[Table, int]
) -> DataFrame:
    """Report how many rows an upsert ``inserted`` and ``replaced`` in each table, with the resulting control totals.

    An upsert never deletes, so the increase in row count equals the number of inserted rows.
    """

    def build_table_report(table: Table) -> DataFrame:
        inserted = F.col("row_count") - before.read(table).select(F.count("*")).scalar()
        counts = inserted.alias("inserted"), (batch_sizes[table] - inserted).alias(
            "replaced"
        )
        return _table_totals(after, table).select(
            "table_name", *counts, "row_count", "units"
        )

    return reduce(DataFrame.union, map(build_table_report, batch_sizes))
