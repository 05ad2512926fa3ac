"""What-if analysis of restock decisions under alternative parameters or rules."""

from functools import reduce
from itertools import batched
from math import sqrt
from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocktide.functions import rules
from stocktide.functions.numbers import square, total
from stocktide.operators.restock import (
    DECISION_COLUMNS,
    apply_restock_rules,
    compute_sales_totals,
)
from stocktide.operators.sales import last_sale_date, with_age
from stocktide.policy import DEFAULT_POLICY, Policy

# Maximum number of window lengths per aggregation. Additional lengths use extra passes to keep row width bounded.
WINDOWS_PER_PASS = 48


def run_scenario_sweep(
    daily: DataFrame, scenarios: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the product count and total order quantity per scenario and status. Null parameters default to ``policy``.

    The rules depend only on a product's total and window units, so products are pre-aggregated by those two values.
    Scenarios are then joined to these counts on window length, which avoids a product-level join.
    """
    scenarios = scenarios.fillna({"rolling_days": policy.rolling_days}).filter(
        F.col("rolling_days") >= 1
    )
    window_lengths = scenarios.select(F.collect_set("rolling_days")).first()[0] or [
        policy.rolling_days
    ]
    daily_with_age = with_age(daily)
    batch_counts = (
        _count_products_by_unit_totals(daily_with_age, batch)
        for batch in batched(sorted(window_lengths), WINDOWS_PER_PASS)
    )
    decisions = apply_restock_rules(
        reduce(DataFrame.unionByName, batch_counts).join(scenarios, "rolling_days"),
        policy,
    )
    return decisions.groupBy("scenario_id", "status").agg(
        F.sum("count").alias("products"),
        F.sum(F.col("count") * F.col("recommended_order_qty")).alias("total_order_qty"),
    )


def _count_products_by_unit_totals(
    daily_with_age: DataFrame, window_lengths: tuple[int, ...]
) -> DataFrame:
    window_sums = F.array(
        *(total("qty_sold", F.col("age") < length) for length in window_lengths)
    )
    per_product = daily_with_age.groupBy("product_id").agg(
        F.sum("qty_sold").alias("total_units"),
        F.map_from_arrays(F.lit(list(window_lengths)), window_sums).alias("by_length"),
    )
    per_length = per_product.select(
        "total_units", F.explode("by_length").alias("rolling_days", "window_units")
    )
    return per_length.groupBy("rolling_days", "total_units", "window_units").count()


def compute_decisions_with_overrides(
    daily: DataFrame, settings: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute decisions using each product's latest parameter overrides in effect on the last sale date."""
    latest_first = Window.partitionBy("product_id").orderBy(
        F.desc("valid_from"), F.desc("setting_id")
    )
    valid_settings = settings.filter(F.col("valid_from") <= last_sale_date(daily))
    latest_settings = valid_settings.withColumn(
        "place", F.row_number().over(latest_first)
    ).filter(F.col("place") == 1)
    decisions = apply_restock_rules(
        compute_sales_totals(daily, policy).join(latest_settings, "product_id", "left"),
        policy,
    )
    return decisions.select("product_id", "setting_id", *DECISION_COLUMNS)


def compare_restock_rules(
    decisions: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compare statuses and order quantities between the implemented rules and the simpler documented rules.

    The documented rules base safety stock on daily demand instead of lead-time demand, assign LOW_STOCK when
    stock cover is shorter than the lead time, and have no NO_SALES status.
    """
    demand = F.col("avg_daily_sales_30d")
    cover = F.col("stock_days_left")
    reorder_point = rules.reorder_point(
        demand, policy.lead_time_days, F.ceil(demand * policy.safety_factor)
    )
    status = (
        F.when(cover < policy.lead_time_days, rules.LOW_STOCK)
        .when(cover > policy.overstock_threshold_days, rules.OVERSTOCK)
        .otherwise(rules.OK)
    )
    return decisions.groupBy("status", status.alias("documented_status")).agg(
        F.count("*").alias("products"),
        F.sum("recommended_order_qty").alias("order_qty"),
        F.sum(rules.excess(reorder_point, F.col("current_stock"))).alias(
            "documented_order_qty"
        ),
    )


def compute_service_level_orders(
    daily: DataFrame, policy: Policy = DEFAULT_POLICY, service_level: float = 0.95
) -> DataFrame:
    """Compute safety stock and order quantity by service level and by policy for each product with recent sales.

    The policy uses a fixed fraction of demand, which is too high for steady demand and too low for lumpy demand.
    Service-level safety stock is z standard deviations of lead-time demand. z is derived from ``service_level``, the
    target probability of no stockout in a lead time, assuming independent days with an approximately normal sum.
    """
    if not 0.5 <= service_level < 1:
        raise ValueError("service_level must be at least 0.5 and below 1")
    window_days = policy.rolling_days
    lead_time = policy.lead_time_days
    in_window = F.col("age") < window_days
    per_product = with_age(daily).groupBy("product_id")
    per_product = per_product.agg(
        F.sum("qty_sold").alias("total_units"),
        total("qty_sold", in_window).alias("window_units"),
        total(square(F.col("qty_sold")), in_window).alias("squares"),
    )
    stddev = (
        F.sqrt(window_days * F.col("squares") - square(F.col("window_units")))
        / window_days
    )
    safety_stock = F.ceil(
        stddev * (NormalDist().inv_cdf(service_level) * sqrt(lead_time))
    )
    reorder_point = rules.reorder_point(
        F.col("avg_daily_sales_30d"), lead_time, safety_stock
    )
    return apply_restock_rules(
        per_product.filter(F.col("window_units") > 0), policy
    ).select(
        "product_id",
        stddev.alias("daily_sd"),
        "safety_stock",
        "recommended_order_qty",
        safety_stock.alias("service_safety_stock"),
        rules.excess(reorder_point, F.col("current_stock")).alias("service_order_qty"),
    )


def diff_decisions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the products whose status or order quantity differs between two sets of decisions.

    A product missing from one side gets a null status and an order quantity of zero on that side.
    """

    def select_with_prefix(decisions: DataFrame, prefix: str) -> DataFrame:
        selected = decisions.select("product_id", "status", "recommended_order_qty")
        return selected.toDF("product_id", f"{prefix}_status", f"{prefix}_order_qty")

    joined = (
        select_with_prefix(old, "old")
        .join(select_with_prefix(new, "new"), "product_id", "full")
        .fillna(0)
    )
    return joined.filter(
        "NOT (old_status <=> new_status AND old_order_qty = new_order_qty)"
    )
