"""Bounded-memory aggregations: mergeable sketches and top-N per group."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktide.functions.times import seconds_between
from stocktide.operators.catalog import with_category
from stocktide.policy import DEFAULT_POLICY, Policy

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_PRECISION = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def _build_quantile_columns(
    value: Column, quantiles: Mapping[str, float]
) -> list[Column]:
    estimates = F.percentile_approx(value, list(quantiles.values()), _QUANTILE_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]


def estimate_rolling_activity(
    sold_items: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return exact units and approximate distinct products and orders for the rolling window ending on each sale date.

    ``sold_items`` is pre-aggregated into daily sketches, so only the sketches are replicated across windows.
    """
    distinct_keys = {"active_products": "product_id", "active_orders": "order_id"}
    # Hash the IDs first, because the sketch ignores empty strings.
    sketches = (
        F.hll_sketch_agg(F.xxhash64(key), _HLL_PRECISION).alias(name)
        for name, key in distinct_keys.items()
    )
    daily_sketches = sold_items.groupBy("date").agg(
        F.sum("units").alias("units"), *sketches
    )
    exploded = daily_sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(policy.rolling_days - 1)))
    )
    windows = exploded.groupBy(F.date_add("date", "age").alias("date")).agg(
        F.min("age").alias("days_since_sale"),
        F.sum("units").alias("units_30d"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in distinct_keys
        ),
    )
    return windows.filter(F.col("days_since_sale") == 0).drop("days_since_sale")


def estimate_stock_cover_quantiles(
    decisions: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Estimate the p10, p50 and p90 days of stock cover per category, excluding products without recent sales."""
    cover = F.col("stock_days_left")
    by_category = with_category(decisions.filter(cover.isNotNull()), catalog).groupBy(
        "category"
    )
    return by_category.agg(
        F.count("*").alias("products"),
        *_build_quantile_columns(cover, {"p10": 0.1, "p50": 0.5, "p90": 0.9}),
    )


def estimate_landing_delay_quantiles(orders: DataFrame) -> DataFrame:
    """Return the approximate p50, p95 and p99 and the exact maximum landing delay in seconds, per purchase month."""
    purchase_ts = F.col("order_purchase_timestamp")
    delay = seconds_between(purchase_ts, F.col("landed_at")).cast("double")
    by_month = orders.filter(purchase_ts.isNotNull()).groupBy(
        F.trunc(purchase_ts.cast("date"), "month").alias("month")
    )
    return by_month.agg(
        F.count("*").alias("order_rows"),
        *_build_quantile_columns(delay, {"p50": 0.5, "p95": 0.95, "p99": 0.99}),
        F.max(delay).alias("max_delay"),
    )


def find_top_sellers(
    sold_items: DataFrame, catalog: DataFrame, min_percent: int = 5
) -> DataFrame:
    """Return the products that account for at least ``min_percent`` of their category's monthly units.

    Units are aggregated by product before the category lookup, so counts are exact at no extra cost. At most
    ``100 / min_percent`` products per group can qualify, so each task emits at most that many rows per group.
    """
    monthly = sold_items.groupBy(
        "product_id", F.trunc("date", "month").alias("month")
    ).agg(F.sum("units").alias("units"))
    monthly = with_category(monthly, catalog)
    group_totals = monthly.groupBy("category", "month").agg(
        F.sum("units").alias("group_units")
    )
    rank = F.row_number().over(
        Window.partitionBy("category", "month").orderBy(F.desc("units"), "product_id")
    )
    top_ranked = monthly.withColumn("place", rank).filter(
        F.col("place") <= 100 // min_percent
    )
    top_sellers = top_ranked.join(group_totals, ["category", "month"]).filter(
        f"100 * units >= {min_percent} * group_units"
    )
    return top_sellers.select(
        "category",
        "month",
        "product_id",
        F.col("units").alias("estimated_units"),
        "group_units",
    )
