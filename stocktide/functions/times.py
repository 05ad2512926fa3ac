"""Helpers for dates and timezone-naive timestamps.

Shop timestamps have no time zone. Several Spark functions (``date_trunc``, ``timestampdiff``) convert through the
session time zone and shift values around DST transitions; these expressions do not.
"""

import os
from collections.abc import Collection
from datetime import date, datetime, timezone

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

# Sentinel for a null date in a set of ISO date strings.
NULL_DATE_KEY = ""


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def parse_time(text: str) -> datetime:
    """Parse an ISO timestamp with a ``T`` or space separator. Values with an offset are converted to naive UTC."""
    try:
        timestamp = datetime.fromisoformat(text.strip())
    except ValueError:
        raise ValueError(f"{text!r} is not a time like 2018-06-15 00:30:00") from None
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def resolve_run_time(run_ts: datetime | str | None = None) -> datetime:
    """Resolve the run time from ``run_ts``, then the ``RUN_TS`` environment variable, then the current UTC time."""
    if isinstance(run_ts, datetime):
        return run_ts
    text = (run_ts or "").strip() or os.environ.get("RUN_TS", "").strip()
    return parse_time(text) if text else utc_now()


def time_literal(timestamp: datetime) -> Column:
    """Return ``timestamp`` as a ``timestamp_ntz`` literal."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def date_literal(day: date) -> Column:
    """Return ``day`` as a date literal."""
    return F.lit(day.isoformat()).cast("date")


def hours_interval(hours: int) -> Column:
    """Return a day-time interval of the given number of hours."""
    return F.make_dt_interval(hours=F.lit(hours))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(20,6)")


def ceil_to_hour(timestamp: Column) -> Column:
    """Round ``timestamp`` up to the hour. Values already on the hour are unchanged."""
    hour_start = timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )
    return F.when(hour_start == timestamp, hour_start).otherwise(
        hour_start + hours_interval(1)
    )


def in_trailing_window(day: Column, end_date: Column, window_days: int) -> Column:
    """Return whether ``day`` falls in the ``window_days`` days up to and including ``end_date``."""
    return F.datediff(end_date, day).between(0, window_days - 1)


def collect_distinct_dates(date_sql: str) -> Column:
    """Aggregate a date expression's distinct values as ISO strings. The size is bounded by the date range."""
    null_date_sql = (
        f"if(count_if({date_sql} IS NULL) > 0, array('{NULL_DATE_KEY}'), array())"
    )
    return F.expr(
        f"concat(CAST(collect_set({date_sql}) AS array<string>), {null_date_sql})"
    )


def in_dates(date_sql: str, dates: Collection[str]) -> Column:
    """Build a predicate matching a date expression against the ISO ``dates``, with Parquet predicate pushdown."""
    date_literals = ", ".join(
        f"DATE '{day}'" for day in sorted(dates) if day != NULL_DATE_KEY
    )
    predicates = [f"{date_sql} IN ({date_literals})"] if date_literals else []
    if NULL_DATE_KEY in dates:
        predicates.append(f"{date_sql} IS NULL")
    return F.expr(" OR ".join(predicates) or "false")


def lagged_cumulative_sum(value: Column, lag_days: int = 0) -> Column:
    """Sum ``value`` per product over rows dated at least ``lag_days`` days before the current row.

    Subtracting two cumulative sums gives a trailing sum. Spark computes them in one pass, whereas it recomputes a
    sliding window frame for every row.
    """
    window = Window.partitionBy("product_id").orderBy(F.unix_date("date"))
    return F.coalesce(
        F.sum(value).over(window.rangeBetween(Window.unboundedPreceding, -lag_days)),
        F.lit(0),
    )
