"""Global row numbers and running totals without a single-partition window.

The table is split into consecutive sorted runs. Row numbers and totals are computed within each run and then
offset by the totals of the preceding runs.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktide.sources.scratch import materialize

SORT_RUN_COLUMN = "sort_run"


def sorted_runs(rows: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition by ``order_by`` and add the partition ID as ``SORT_RUN_COLUMN``.

    Partitions are roughly equal in size regardless of key skew. The result is materialized because range boundaries
    are sampled and would change on recomputation.
    """
    return materialize(
        rows.repartitionByRange(*order_by).withColumn(
            SORT_RUN_COLUMN, F.spark_partition_id()
        ),
        "sorted-runs",
    )


def add_running_totals(
    runs: DataFrame, order_by: Sequence[Column | str], values: Mapping[str, Column]
) -> DataFrame:
    """Add a running total for each of ``values``, which must be non-null.

    Totals accumulate in order of ``SORT_RUN_COLUMN``, then ``order_by``. ``SORT_RUN_COLUMN`` is dropped.
    """
    # One row per run (partition or file), so this is small enough to collect regardless of table size.
    sums = runs.groupBy(SORT_RUN_COLUMN).agg(
        *(F.sum(value).alias(f"{name}_before") for name, value in values.items())
    )
    run_ids, *totals = sums.toArrow().sort_by(SORT_RUN_COLUMN).columns
    prefix_sums = (
        pa.array([*accumulate(column.to_pylist(), initial=0)][:-1], column.type)
        for column in totals
    )
    offsets = pa.table([run_ids, *prefix_sums], names=sums.columns)
    window = (
        Window.partitionBy(SORT_RUN_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_offsets = runs.join(
        runs.sparkSession.createDataFrame(offsets, sums.schema), SORT_RUN_COLUMN
    )
    running_totals = {
        name: F.col(f"{name}_before") + F.sum(value).over(window)
        for name, value in values.items()
    }
    return with_offsets.withColumns(running_totals).drop(*sums.columns)


def add_global_rank(
    rows: DataFrame, order_by: Sequence[Column | str], **running_totals: Column
) -> DataFrame:
    """Add a 1-based global ``rank`` and any ``running_totals``, sorted by ``order_by``, which must have no ties."""
    return add_running_totals(
        sorted_runs(rows, order_by), order_by, {"rank": F.lit(1), **running_totals}
    )


def add_file_order_row_number(df: DataFrame) -> DataFrame:
    """Add a 1-based ``row_no`` ordered by file name, then position in the file. Requires a scan of unsplit files."""
    indexed = df.withColumns(
        {
            SORT_RUN_COLUMN: F.col("_metadata.file_name"),
            "position": F.monotonically_increasing_id(),
        }
    )
    return add_running_totals(indexed, ["position"], {"row_no": F.lit(1)}).drop(
        "position"
    )
