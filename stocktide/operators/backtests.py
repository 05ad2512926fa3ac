"""Weekly rolling-origin backtests of demand forecasts over the full sales history."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktide.functions import rules
from stocktide.functions.numbers import total
from stocktide.functions.times import date_literal
from stocktide.operators.catalog import with_category
from stocktide.operators.sales import last_sale_date
from stocktide.policy import DEFAULT_POLICY, Policy

_REFERENCE_SUNDAY = date(2017, 1, 1)


def weekly_origins(
    daily: DataFrame,
    anchor_date: date,
    windows: Sequence[int],
    horizon: int,
    *extra_aggs: Column,
) -> DataFrame:
    """Aggregate each product's demand around weekly forecast origins aligned to ``anchor_date``.

    A row has ``units_<w>d`` for each window ending on its ``origin``, cumulative ``total_units`` through the origin,
    ``units_ahead`` for the next ``horizon`` days, and any ``extra_aggs`` over these sales. Origins with no sales in
    any window or the horizon are omitted. Sales are exploded to their origins only after repartitioning, so the
    exploded rows are not shuffled.
    """
    lookback = max(7, *windows)
    age = F.datediff("origin", "date")
    offset = F.datediff("date", date_literal(anchor_date))
    weeks = F.sequence(
        F.ceil((offset - horizon) / 7).cast("int"),
        F.floor((offset + lookback - 1) / 7).cast("int"),
    )
    exploded = daily.repartition("product_id").withColumn("week", F.explode(weeks))
    exploded = exploded.withColumn(
        "origin", F.date_add(date_literal(anchor_date), 7 * F.col("week"))
    )
    origins = exploded.groupBy("product_id", "origin").agg(
        *(
            total("qty_sold", age.between(0, days - 1)).alias(f"units_{days}d")
            for days in sorted({7, *windows})
        ),
        total("qty_sold", age < 0).alias("units_ahead"),
        *extra_aggs,
    )
    return origins.withColumn(
        "total_units",
        F.sum("units_7d").over(Window.partitionBy("product_id").orderBy("origin")),
    )


def _complete_weekly_origins(
    daily: DataFrame, windows: Sequence[int], lead_time: int
) -> DataFrame:
    """Return the Sunday origins with a fully observed lead time. ``from_here`` counts those from each origin onward."""
    days_remaining = F.datediff(last_sale_date(daily), "origin") - lead_time
    origins = weekly_origins(daily, _REFERENCE_SUNDAY, windows, lead_time)
    return origins.withColumn("from_here", F.floor(days_remaining / 7) + 1).filter(
        F.col("from_here") > 0
    )


def compute_window_errors(
    daily: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    windows: Sequence[int] = (7, 14, 30, 60, 90),
) -> DataFrame:
    """Compute the mean absolute error of a moving-average forecast of lead-time demand for each window length.

    A trial is a (product, Sunday) pair on or after the product's first sale. Trials with zero forecast and zero sales
    are counted by date arithmetic without generating rows, and errors are summed as integers.
    """
    lead_time = policy.lead_time_days
    actual = F.col("units_ahead")
    trials = _complete_weekly_origins(daily, windows, lead_time).filter(
        F.col("total_units") > 0
    )
    is_first_trial = F.col("total_units") == F.col("units_7d")
    scores = (
        F.struct(
            F.lit(days).alias("window_days"),
            (lead_time * F.sum(f"units_{days}d") / days).alias("forecast_units"),
            (
                F.sum(F.abs(lead_time * F.col(f"units_{days}d") - days * actual)) / days
            ).alias("abs_error"),
        )
        for days in windows
    )
    totals = trials.agg(
        total("from_here", is_first_trial).alias("trials"),
        F.sum(actual).alias("actual_units"),
        F.array(*scores).alias("scores"),
    )
    per_window = totals.filter(F.col("trials") > 0).select("*", F.inline("scores"))
    mean_abs_error = (F.col("abs_error") / F.col("trials")).alias("mean_abs_error")
    return per_window.select(
        "window_days", "trials", "actual_units", "forecast_units", mean_abs_error
    )


def calibrate_safety_factor(
    daily: DataFrame,
    catalog: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    service_level_pct: int = 95,
    max_factor: int = 10,
) -> DataFrame:
    """Find each category's smallest safety factor, in steps of 0.1, that covers ``service_level_pct`` of its trials.

    A trial is a (product, Sunday) pair with recent demand. It is covered if lead-time demand did not exceed the
    reorder point. Coverage is monotonic in the factor, so only the minimum covering factor is needed per trial.
    """
    lead_time = policy.lead_time_days
    units_col = f"units_{policy.rolling_days}d"
    daily_demand = F.col(units_col) / policy.rolling_days

    def is_covered(factor: Column | float) -> Column:
        safety_stock = rules.safety_stock(daily_demand, lead_time, factor)
        return F.col("units_ahead") <= rules.reorder_point(
            daily_demand, lead_time, safety_stock
        )

    trials = _complete_weekly_origins(daily, [policy.rolling_days], lead_time).filter(
        F.col(units_col) > 0
    )
    trial_counts = (
        with_category(trials, catalog)
        .groupBy("category", units_col, "units_ahead")
        .count()
    )
    covering_tenths = F.filter(
        F.sequence(F.lit(0), F.lit(10 * max_factor)),
        lambda tenths: is_covered(tenths / 10),
    )
    histogram = trial_counts.groupBy(
        "category", F.array_min(covering_tenths).alias("tenths")
    ).agg(
        F.sum("count").alias("needing"),
        total("count", is_covered(policy.safety_factor)).alias("covered_now"),
    )
    by_category = Window.partitionBy("category")
    covered = F.sum("needing").over(by_category.orderBy(F.asc_nulls_last("tenths")))
    histogram = histogram.withColumn(
        "suffices",
        100 * covered >= service_level_pct * F.sum("needing").over(by_category),
    )
    return histogram.groupBy("category").agg(
        F.sum("needing").alias("trials"),
        (F.sum("covered_now") / F.sum("needing")).alias("default_coverage"),
        (F.min(F.when(F.col("suffices"), F.col("tenths"))) / 10)
        .cast("decimal(5,2)")
        .alias("safety_factor"),
    )
