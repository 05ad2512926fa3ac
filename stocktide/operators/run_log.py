"""Watermark tracking, health metrics for scheduled runs, and audits of orders missed by incremental runs."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktide.functions.numbers import total
from stocktide.functions.times import ceil_to_hour, hours_interval, time_literal

RESTOCK_JOB = "restock_hourly"
INITIAL_WATERMARK = datetime(2016, 1, 1)
SUCCESS = "success"
FAILED = "failed"

_LONG_BUCKET_HOURS = 1000


def _is_successful() -> Column:
    return F.col("status") == SUCCESS


def init_missing_watermarks(
    stored: DataFrame, jobs: DataFrame, run_ts: datetime
) -> DataFrame:
    """Return an initial watermark for each ``job_name`` in ``jobs`` that is missing from ``stored``."""
    new_jobs = jobs.select("job_name").distinct().join(stored, "job_name", "left_anti")
    return new_jobs.withColumns(
        {
            "last_watermark_ts": time_literal(INITIAL_WATERMARK),
            "updated_at": time_literal(run_ts),
        }
    )


def advance_watermarks(
    stored: DataFrame, runs: DataFrame, run_ts: datetime
) -> DataFrame:
    """Advance each job's watermark to its latest successful run and flag whether it ``advanced``."""
    latest = runs.groupBy("job_name").agg(
        F.max(F.when(_is_successful(), F.col("run_ts"))).alias("last_success")
    )
    previous = F.coalesce("last_watermark_ts", time_literal(INITIAL_WATERMARK))
    watermark = F.greatest(previous, "last_success")
    return stored.join(latest, "job_name", "full").select(
        "job_name",
        previous.alias("previous_watermark_ts"),
        watermark.alias("last_watermark_ts"),
        F.coalesce(
            F.when(watermark == previous, F.col("updated_at")), time_literal(run_ts)
        ).alias("updated_at"),
        (watermark > previous).alias("advanced"),
    )


def daily_health(runs: DataFrame) -> DataFrame:
    """Summarize run attempts and their outcomes per job and day.

    A slot is a scheduled run time, including its retries. It is recovered if it has both a failure and a success,
    and open if it never succeeded. Row counts come only from each slot's last successful attempt.
    """
    successes = F.col("successes")
    failures = F.col("failures")
    slots = runs.groupBy("job_name", "run_ts").agg(
        F.count("*").alias("attempts"),
        F.count_if(_is_successful()).alias("successes"),
        F.count_if(F.col("status") == FAILED).alias("failures"),
        F.max_by("row_count", F.when(_is_successful(), F.col("run_id"))).alias(
            "row_count"
        ),
    )
    return slots.groupBy(
        "job_name", F.col("run_ts").cast("date").alias("run_date")
    ).agg(
        *(F.sum(name).alias(name) for name in ("attempts", "successes", "failures")),
        F.count_if((successes > 0) & (failures > 0)).alias("recovered_slots"),
        F.count_if(successes == 0).alias("open_slots"),
        total("row_count").alias("rows_reported"),
    )


def _dated_orders(orders: DataFrame) -> DataFrame:
    order_times = orders.select(
        "order_id", F.col("order_purchase_timestamp").alias("purchased"), "landed_at"
    )
    return order_times.filter(F.col("purchased").isNotNull()).distinct()


def count_missed_by_lookback(
    orders: DataFrame, lookback_hours: Sequence[int] = (0, 1, 6, 24, 72, 168, 720)
) -> DataFrame:
    """Count the orders that hourly runs would miss with each of ``lookback_hours`` added to their one-hour window.

    Only the first run after both the purchase and landing times is checked: if it misses the order, so do later runs.
    """
    delay = ceil_to_hour(F.greatest("purchased", "landed_at")) - F.col("purchased")
    missed_counts = (
        F.struct(
            F.lit(hours).alias("lookback_hours"),
            F.count_if(F.col("wait") >= hours_interval(hours + 1)).alias("missed"),
        )
        for hours in lookback_hours
    )
    delays = _dated_orders(orders).select(delay.alias("wait"))
    counts = delays.agg(
        F.count("*").alias("order_count"), F.array(*missed_counts).alias("misses")
    )
    return counts.select("order_count", F.inline("misses")).select(
        "lookback_hours",
        "order_count",
        F.col("missed").alias("missed_orders"),
        F.try_divide("missed", "order_count").alias("missed_share"),
    )


def _time_bucket(ts_column: str) -> Column:
    epoch_hour = 24 * F.unix_date(F.col(ts_column).cast("date")).cast(
        "bigint"
    ) + F.hour(ts_column)
    return F.floor(epoch_hour / F.col("bucket_hours"))


def audit_windows(
    orders: DataFrame, runs: DataFrame, job: str = RESTOCK_JOB
) -> DataFrame:
    """For each successful run of ``job``, count the orders in its window and how many had landed by run time.

    Each window is exploded into the time buckets it overlaps, which turns the range join into an equi-join. Buckets
    are one hour wide, or several weeks for windows that span a long gap between runs. There is at most one window per
    schedule slot, regardless of order volume.
    """
    start = time_literal(INITIAL_WATERMARK)
    slots = runs.filter(
        (F.col("job_name") == job) & _is_successful() & (F.col("run_ts") > start)
    )
    previous_run_ts = F.lag("run_ts").over(
        Window.partitionBy("job_name").orderBy("run_ts")
    )
    windows = slots.select("job_name", "run_ts").distinct()
    windows = windows.select(
        "run_ts", F.coalesce(previous_run_ts, start).alias("window_start")
    )
    is_long = F.col("run_ts") - F.col("window_start") > hours_interval(
        _LONG_BUCKET_HOURS
    )
    buckets = windows.withColumn(
        "bucket_hours", F.when(is_long, _LONG_BUCKET_HOURS).otherwise(1)
    )
    buckets = buckets.withColumn(
        "bucket",
        F.explode(F.sequence(_time_bucket("window_start"), _time_bucket("run_ts"))),
    )
    order_buckets = _dated_orders(orders).withColumn(
        "bucket_hours", F.explode(F.lit([1, _LONG_BUCKET_HOURS]))
    )
    order_buckets = order_buckets.withColumn("bucket", _time_bucket("purchased")).join(
        buckets, ["bucket_hours", "bucket"]
    )
    counts = (
        order_buckets.filter("purchased > window_start AND purchased <= run_ts")
        .groupBy("run_ts")
        .agg(
            F.count("*").alias("orders_due"),
            F.count_if(F.col("landed_at") <= F.col("run_ts")).alias("orders_seen"),
        )
    )
    audited = windows.join(counts, "run_ts", "left").fillna(0)
    return audited.withColumn(
        "orders_missed", F.col("orders_due") - F.col("orders_seen")
    )
