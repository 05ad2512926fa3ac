"""Daily series packed into one row per month, for tables with one value column and a row per product on most days.

Packing means that a series id is shuffled and sorted once per month instead of once per day.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.mart.tables import Table

# Approximate number of monthly rows per task; these explode to at most about 1.5 million daily rows.
MONTHS_PER_TASK = 50_000


def pack_monthly(table: Table, daily: DataFrame) -> DataFrame:
    """Aggregate to one row per series and month, dated the first of the month.

    The value column becomes an array of daily sums, with null for days without a value.
    """
    (value_col,) = table.values
    by_month = daily.withColumns(
        {
            "day_of_month": F.dayofmonth(table.day),
            table.day: F.trunc(table.day, "month"),
        }
    )
    daily_sums = ", ".join(
        f"sum(if(day_of_month = {day}, {value_col}, NULL))" for day in range(1, 32)
    )
    return by_month.groupBy(*table.key).agg(
        F.expr(f"array({daily_sums}) AS {value_col}")
    )


def explode_to_daily(table: Table, monthly: DataFrame) -> DataFrame:
    """Explode the output of ``pack_monthly`` into one table row for each day with a non-null value."""
    (value_col,) = table.values
    daily = monthly.select(
        *table.key, F.posexplode(value_col).alias("days_in", value_col)
    ).filter(F.col(value_col).isNotNull())
    return daily.withColumn(table.day, F.date_add(table.day, "days_in")).select(
        *table.columns
    )


def repartition_by_month_range(table: Table, monthly: DataFrame) -> DataFrame:
    """Range-partition materialised ``pack_monthly`` output by month and key so each partition can explode in memory."""
    return monthly.repartitionByRange(
        monthly.count() // MONTHS_PER_TASK + 1, *dict.fromkeys([table.day, *table.key])
    )
