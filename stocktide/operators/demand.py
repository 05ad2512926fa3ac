"""Per-product demand statistics and forecasts from the daily sales fact table.

The table has at most one row per product and day, so even a best seller's window partition is bounded by the date
range. Days without sales are accounted for arithmetically and never materialized as rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocktide.functions.numbers import square, total
from stocktide.functions.times import lagged_cumulative_sum
from stocktide.operators.inventory import build_timeline
from stocktide.operators.sales import with_age
from stocktide.policy import DEFAULT_POLICY, Policy

# Cut-offs of the demand classification by Syntetos, Boylan and Croston (2005), in hundredths.
_INTERVAL_CUTOFF = 132
_VARIATION_CUTOFF = 49

# A smoothed level below this is reported as 0.
_NEGLIGIBLE = 1e-9


def rolling_average(daily: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Compute the trailing average per product and sale date, always dividing by the full window length."""
    units = lagged_cumulative_sum(F.col("qty_sold")) - lagged_cumulative_sum(
        F.col("qty_sold"), policy.rolling_days
    )
    rolling_totals = daily.select(
        "product_id", "date", "qty_sold", units.alias("units_30d")
    )
    return rolling_totals.withColumn(
        "avg_daily_sales_30d", F.col("units_30d") / policy.rolling_days
    )


def sliding_windows(daily: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return ``units_30d`` per product and ``window_end`` for all non-empty windows, even past the last sale."""
    active_intervals = build_timeline(daily, policy.rolling_days).filter(
        F.col("window_units") > 0
    )
    window_end = F.explode(F.sequence("date", "until")).alias("window_end")
    return active_intervals.select(
        "product_id", window_end, F.col("window_units").alias("units_30d")
    )


def classify_demand_patterns(daily: DataFrame) -> DataFrame:
    """Classify demand as smooth, erratic, intermittent or lumpy based on its frequency and variability."""
    selling_days = F.col("selling_days")
    units = F.col("units")
    products = with_age(daily).groupBy("product_id")
    products = products.agg(
        F.count("*").alias("selling_days"),
        (F.max("age") + 1).cast("bigint").alias("span"),
        F.sum("qty_sold").alias("units"),
        F.sum(square(F.col("qty_sold"))).alias("squares"),
    )
    scaled_variance = selling_days * F.col("squares") - square(units)
    is_frequent = 100 * F.col("span") < _INTERVAL_CUTOFF * selling_days
    is_stable = 100 * scaled_variance < _VARIATION_CUTOFF * square(units)
    pattern = (
        F.when(is_frequent & is_stable, "smooth")
        .when(is_frequent, "erratic")
        .when(is_stable, "intermittent")
    )
    return products.select(
        "product_id",
        selling_days,
        (F.col("span") / selling_days).alias("mean_interval"),
        (scaled_variance.cast("double") / square(units).cast("double")).alias("cv2"),
        pattern.otherwise("lumpy").alias("pattern"),
    )


def compute_trend(daily: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Compute growth between the last two windows and the least-squares slope of daily units across both."""
    age = F.col("age")
    window_days = policy.rolling_days
    span_days = 2 * window_days
    latest_units = F.col("units_last_30d")
    prior_units = F.col("units_prior_30d")
    # Doubling each day's offset from the midpoint makes it an integer, which keeps the sum exact.
    weighted_sum = total((span_days - 1 - 2 * age) * F.col("qty_sold"), age < span_days)
    products = with_age(daily).groupBy("product_id")
    products = products.agg(
        total("qty_sold", age < window_days).alias("units_last_30d"),
        total("qty_sold", age.between(window_days, span_days - 1)).alias(
            "units_prior_30d"
        ),
        (6 * weighted_sum / (span_days**3 - span_days)).alias("slope"),
    )
    growth = F.try_divide(latest_units - prior_units, prior_units).alias("growth")
    return products.filter(latest_units + prior_units > 0).select(
        "product_id", latest_units, prior_units, growth, "slope"
    )


def detect_spikes(
    daily: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    min_units: int = 5,
    num_stddevs: int = 3,
) -> DataFrame:
    """Find days when a product sold more than ``num_stddevs`` standard deviations above the preceding window's mean.

    The comparison uses integer arithmetic, so rounding errors cannot flag a day that is exactly on the threshold.
    """
    qty = F.col("qty_sold")
    window_days = policy.rolling_days
    baselines = daily.withColumns(
        {
            name: lagged_cumulative_sum(value, 1)
            - lagged_cumulative_sum(value, window_days + 1)
            for name, value in (("units", qty), ("squares", square(qty)))
        }
    )
    scaled_diff = window_days * qty - F.col("units")
    scaled_variance = window_days * F.col("squares") - square(F.col("units"))
    return baselines.filter(
        (qty >= min_units)
        & (scaled_diff > 0)
        & (square(scaled_diff) > num_stddevs**2 * scaled_variance)
    ).select(
        "product_id",
        "date",
        qty,
        (F.col("units") / window_days).alias("baseline_avg"),
        (F.sqrt(scaled_variance) / window_days).alias("baseline_sd"),
    )


def exponential_smoothing(
    daily: DataFrame, policy: Policy = DEFAULT_POLICY, alpha: float = 0.1
) -> DataFrame:
    """Exponentially smooth each product's daily sales up to the last sale date, starting from its first day's units.

    The recurrence is unrolled into a weighted sum, which avoids a sort and allows map-side partial aggregation.
    """
    decayed_qty = F.col("qty_sold") * F.pow(1 - alpha, "age")
    level = alpha * F.sum(decayed_qty) + (1 - alpha) * F.max_by(decayed_qty, "age")
    products = with_age(daily).groupBy("product_id")
    products = products.agg(
        (F.max("age") + 1).alias("days"),
        F.when(level < _NEGLIGIBLE, 0.0).otherwise(level).alias("smoothed_daily_sales"),
    )
    return products.withColumn(
        "lead_time_demand", policy.lead_time_days * F.col("smoothed_daily_sales")
    )


def croston_forecast(daily: DataFrame, alpha: float = 0.1) -> DataFrame:
    """Forecast with Croston's method (1972): smoothed demand size divided by the smoothed interval between sales.

    Smoothing starts on a product's second selling day, the first with a defined interval.
    """
    recency_window = Window.partitionBy("product_id").orderBy(F.desc("date"))
    is_start = F.lead("date", 2).over(recency_window).isNull()
    weight = F.when(is_start, 1.0).otherwise(alpha) * F.pow(
        1 - alpha, F.row_number().over(recency_window) - 1
    )
    intervals = daily.withColumns(
        {
            "gap": F.datediff("date", F.lead("date").over(recency_window)),
            "weight": weight,
        }
    )
    products = intervals.filter(F.col("gap").isNotNull()).groupBy("product_id")
    products = products.agg(
        (F.count("*") + 1).alias("selling_days"),
        F.sum(F.col("weight") * F.col("qty_sold")).alias("smoothed_size"),
        F.sum(F.col("weight") * F.col("gap")).alias("smoothed_gap"),
    )
    return products.withColumn(
        "daily_forecast", F.col("smoothed_size") / F.col("smoothed_gap")
    )
