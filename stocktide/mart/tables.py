"""The table definition class and the tables of the restock job."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktide.functions.numbers import MONEY_TYPE
from stocktide.functions.times import in_dates

# Rows with a null date go into the earliest partition.
NULL_DATE_PLACEHOLDER = "0001-01-01"


@dataclass(frozen=True, eq=False)
class Table:
    """The schema, key and partitioning of a stored table.

    Attributes:
        name: the name of the table's folder.
        columns: SQL types by column name, in order.
        key: the columns that uniquely identify a row.
        optional: the columns that are nullable in the mart; all others are required.
        day: the date column that the mart uses for partition pruning and partial overwrites.
        period: the partition granularity in the mart, ``month`` or ``day``.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    day: str | None = None
    period: str = "month"

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )

    @property
    def day_sql(self) -> str:
        return self.day or "CAST(NULL AS date)"

    @property
    def period_sql(self) -> str:
        period_start = f"CAST({self.day_sql} AS date)"
        period_start = (
            period_start if self.period == "day" else f"trunc({period_start}, 'month')"
        )
        return f"coalesce({period_start}, DATE '{NULL_DATE_PLACEHOLDER}')"

    @property
    def values(self) -> list[str]:
        return [name for name in self.columns if name not in self.key]

    @property
    def required(self) -> list[str]:
        return [name for name in self.columns if name not in self.optional]

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns in schema order and cast them to the declared types."""
        return df.selectExpr(
            *(
                f"CAST({name} AS {sql_type}) AS {name}"
                for name, sql_type in self.columns.items()
            )
        )

    def in_day_order(self, df: DataFrame) -> DataFrame:
        """Sort by date within partitions, so that date filters can skip data using Parquet statistics."""
        return df.sortWithinPartitions(self.day) if self.day else df

    def in_day_ranges(self, df: DataFrame) -> DataFrame:
        """Range-partition a monthly table by date and key, so that a month spans files but each day is in only a few."""
        is_monthly = self.day and self.period == "month"
        return (
            df.repartitionByRange(*dict.fromkeys([self.day, *self.key]))
            if is_monthly
            else df
        )

    def period_of(self, day: str) -> str:
        """Return the partition value for an ISO date, or the placeholder if the date is missing."""
        return (
            (day if self.period == "day" else f"{day[:-2]}01")
            if day
            else NULL_DATE_PLACEHOLDER
        )

    def in_periods(self, periods: Collection[str]) -> Column:
        """Build a filter on ``periods``, with a lower date bound that can be pushed down to unpartitioned file scans."""
        predicate = in_dates(self.period_sql, periods)
        min_date = F.array_min(F.lit(list(periods)).cast("array<date>"))
        return (
            predicate
            if NULL_DATE_PLACEHOLDER in periods
            else predicate & (F.col(self.day) >= min_date)
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        return self.conform(
            spark.range(1).selectExpr(*(f"NULL AS {name}" for name in self.columns))
        ).limit(0)

    def plus(self, **columns: str) -> "Table":
        """Return a copy of this definition with additional required columns."""
        return replace(self, columns={**self.columns, **columns})


SALES_FACT = Table(
    "fact_sales_daily",
    {
        "date": "date",
        "product_id": "string",
        "qty_sold": "bigint",
        "revenue": MONEY_TYPE,
        "freight_total": MONEY_TYPE,
    },
    key=("date", "product_id"),
    optional=("revenue", "freight_total"),
    day="date",
)

INVENTORY = Table(
    "inventory_snapshot",
    {
        "run_date": "date",
        "product_id": "string",
        "starting_stock": "bigint",
        "cumulative_qty_sold": "bigint",
        "current_stock": "bigint",
    },
    key=("run_date", "product_id"),
    day="run_date",
    period="day",
)

RESTOCK = Table(
    "restock_recommendation",
    {
        "run_date": "date",
        "product_id": "string",
        "avg_daily_sales_30d": "decimal(18,4)",
        "lead_time_days": "int",
        "safety_factor": "decimal(5,2)",
        "safety_stock": "bigint",
        "reorder_point": "bigint",
        "current_stock": "bigint",
        "stock_days_left": "decimal(18,2)",
        "recommended_order_qty": "bigint",
        "status": "string",
        "starting_stock": "bigint",
        "cumulative_qty_sold": "bigint",
    },
    key=("run_date", "product_id"),
    optional=("stock_days_left",),
    day="run_date",
    period="day",
)

# The stage output for one run's recommendations: includes the run timestamp and stores decimals as doubles.
RESTOCK_OUTPUT = Table(
    RESTOCK.name,
    {"run_date": "timestamp_ntz", "run_date_day": "date"}
    | {
        name: "double" if sql_type.startswith("decimal") else sql_type
        for name, sql_type in RESTOCK.columns.items()
        if name != "run_date"
    },
    key=("product_id",),
)

WATERMARKS = Table(
    "etl_metadata",
    {
        "job_name": "string",
        "last_watermark_ts": "timestamp_ntz",
        "updated_at": "timestamp_ntz",
    },
    key=("job_name",),
)

RUN_LOG = Table(
    "etl_runs",
    {
        "run_id": "bigint",
        "job_name": "string",
        "run_ts": "timestamp_ntz",
        "status": "string",
        "row_count": "bigint",
        "notes": "string",
    },
    key=("run_id",),
    optional=("status", "row_count", "notes"),
)
