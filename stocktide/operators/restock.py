"""Reorder points, order quantities and stock statuses."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktide.functions import rules
from stocktide.functions.numbers import total
from stocktide.functions.times import date_literal, in_trailing_window, time_literal
from stocktide.operators.inventory import build_timeline
from stocktide.operators.sales import last_sale_date, with_age
from stocktide.policy import DEFAULT_POLICY, Policy

DECISION_COLUMNS = ("current_stock", "reorder_point", "recommended_order_qty", "status")


def compute_sales_totals(
    daily: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute ``total_units`` and ``window_units`` per sold product, with the window ending on the last sale date."""
    in_window = in_trailing_window(
        F.col("date"), last_sale_date(daily), policy.rolling_days
    )
    return daily.groupBy("product_id").agg(
        F.sum("qty_sold").alias("total_units"),
        total("qty_sold", in_window).alias("window_units"),
    )


def apply_restock_rules(df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Apply the restock rules to a DataFrame with ``window_units`` and either ``current_stock`` or ``total_units``.

    A column with the same name as a policy field overrides that field where non-null. Adds the unrounded
    ``avg_daily_sales_30d`` and ``stock_days_left``, plus ``safety_stock`` and the ``DECISION_COLUMNS``.
    """
    input_columns = set(df.columns)

    def resolve_setting(name: str) -> Column:
        default = F.lit(getattr(policy, name))
        return F.coalesce(name, default) if name in input_columns else default

    if "current_stock" not in input_columns:
        df = df.withColumn(
            "current_stock",
            rules.excess(resolve_setting("starting_stock"), F.col("total_units")),
        )
    stock = F.col("current_stock")
    lead_time = resolve_setting("lead_time_days")
    demand = F.col("window_units") / resolve_setting("rolling_days")
    safety_stock = rules.safety_stock(
        demand, lead_time, resolve_setting("safety_factor").cast("double")
    )
    reorder_point = rules.reorder_point(demand, lead_time, safety_stock)
    cover_days = rules.days_of_cover(stock, demand)
    return df.withColumns(
        {
            "avg_daily_sales_30d": demand,
            "stock_days_left": cover_days,
            "safety_stock": safety_stock,
            "reorder_point": reorder_point,
            "recommended_order_qty": rules.excess(reorder_point, stock),
            "status": rules.stock_status(
                stock,
                reorder_point,
                cover_days,
                resolve_setting("overstock_threshold_days"),
            ),
        }
    )


def decisions(daily: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return the restock decision for every sold product as of the last sale date."""
    return apply_restock_rules(compute_sales_totals(daily, policy), policy)


def build_recommendations(
    daily: DataFrame,
    inventory: DataFrame,
    run_ts: datetime,
    policy: Policy = DEFAULT_POLICY,
    last_sale: date | None = None,
    to_last_sale: bool = False,
) -> DataFrame:
    """Build the recommendation table for a run, with one row per product in the ``inventory`` snapshot.

    The demand window ends on the earlier of the run date and the last sale date, so a run long after the data ends
    does not report zero demand for every product. With ``to_last_sale``, it always ends on the last sale date. Passing
    that date as ``last_sale`` prunes the scan of a stored fact to the window's dates. Stock comes from the snapshot
    regardless of the run time. Values are rounded only after all decisions are made.
    """
    run_day = date_literal(run_ts.date())
    last_day = date_literal(last_sale) if last_sale else last_sale_date(daily)
    cutoff = date_literal(date.max) if to_last_sale else run_day
    recent = daily.filter(
        F.col("date").between(
            F.date_sub(F.least(cutoff, last_day), policy.rolling_days - 1), cutoff
        )
    )
    demand = recent.groupBy("product_id").agg(F.sum("qty_sold").alias("window_units"))
    return apply_restock_rules(
        inventory.join(demand, "product_id", "left").fillna({"window_units": 0}), policy
    ).select(
        time_literal(run_ts).alias("run_date"),
        run_day.alias("run_date_day"),
        "product_id",
        F.round("avg_daily_sales_30d", 4).alias("avg_daily_sales_30d"),
        F.lit(policy.lead_time_days).alias("lead_time_days"),
        F.round(F.lit(float(policy.safety_factor)), 2).alias("safety_factor"),
        "safety_stock",
        "reorder_point",
        "current_stock",
        F.round("stock_days_left", 2).alias("stock_days_left"),
        "recommended_order_qty",
        "status",
        "starting_stock",
        "cumulative_qty_sold",
    )


def build_decision_history(
    daily: DataFrame, first_day: date, last_day: date, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Build point-in-time decisions for each ``run_date`` in a range and each product sold by that date."""
    if last_day < first_day:
        raise ValueError(f"the range {first_day} to {last_day} is empty")
    range_start = date_literal(first_day)
    range_end = date_literal(last_day)
    # Sales older than the first rolling window only affect cumulative totals, so collapse them into one date.
    clamped_date = F.greatest(
        "date", F.date_sub(range_start, policy.rolling_days)
    ).alias("date")
    by_day = daily.filter(F.col("date") <= range_end).groupBy(
        "product_id", clamped_date
    )
    intervals = build_timeline(
        by_day.agg(F.sum("qty_sold").alias("qty_sold")), policy.rolling_days
    )
    start = F.greatest("date", range_start)
    end = F.least("until", range_end)
    return apply_restock_rules(intervals.filter(start <= end), policy).select(
        F.explode(F.sequence(start, end)).alias("run_date"),
        "product_id",
        "avg_daily_sales_30d",
        *DECISION_COLUMNS,
    )


def find_status_changes(
    daily: DataFrame, policy: Policy = DEFAULT_POLICY, days_back: int = 7
) -> DataFrame:
    """Return products whose status differs from ``days_back`` days earlier.

    Products with no sales by that date have an ``old_status`` of 'NEW'.
    """
    age = F.col("age")
    window_days = policy.rolling_days
    sales_with_age = with_age(daily)
    totals = sales_with_age.groupBy("product_id").agg(
        total("qty_sold", age >= days_back).alias("total_units"),
        total("qty_sold", age.between(days_back, days_back + window_days - 1)).alias(
            "window_units"
        ),
        total("qty_sold").alias("total_now"),
        total("qty_sold", age < window_days).alias("window_now"),
    )
    current = apply_restock_rules(totals, policy).select(
        "product_id",
        F.when(F.col("total_units") == 0, "NEW")
        .otherwise(F.col("status"))
        .alias("old_status"),
        F.col("total_now").alias("total_units"),
        F.col("window_now").alias("window_units"),
    )
    changed = apply_restock_rules(current, policy).filter(
        F.col("status") != F.col("old_status")
    )
    return changed.select(
        "product_id",
        "old_status",
        F.col("status").alias("new_status"),
        "current_stock",
        "recommended_order_qty",
    )


def find_low_stock_periods(
    daily: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each product's periods of consecutive LOW_STOCK days, through the last sale date."""
    is_low_stock = F.col("status") == rules.LOW_STOCK
    as_of_date = F.col("today")
    period_id = F.count_if(~is_low_stock).over(
        Window.partitionBy("product_id").orderBy("date")
    )
    intervals = apply_restock_rules(
        build_timeline(daily, policy.rolling_days), policy
    ).withColumns({"spell": period_id, "today": last_sale_date(daily)})
    start = F.min("date")
    end = F.max(F.least("until", as_of_date))
    periods = intervals.filter(is_low_stock & (F.col("date") <= as_of_date)).groupBy(
        "product_id", "spell", "today"
    )
    return periods.agg(
        start.alias("start_date"),
        end.alias("end_date"),
        (F.datediff(end, start) + 1).alias("days"),
        F.sum("qty_sold").alias("units_sold"),
        (end == as_of_date).alias("ongoing"),
    ).drop("spell", "today")
