"""Stock levels, estimated as an assumed starting stock minus the units sold."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktide.functions.numbers import MONEY_TOTAL_TYPE, total
from stocktide.functions.rules import excess
from stocktide.functions.times import (
    date_literal,
    in_trailing_window,
    lagged_cumulative_sum,
)
from stocktide.operators.sales import last_sale_date
from stocktide.policy import DEFAULT_POLICY, Policy
from stocktide.sources.scratch import materialize


def remaining_stock(units_sold: Column, policy: Policy) -> Column:
    """Return the starting stock minus ``units_sold``, floored at 0."""
    return excess(F.lit(policy.starting_stock), units_sold)


def build_snapshot(
    daily: DataFrame, policy: Policy = DEFAULT_POLICY, last_sale: date | None = None
) -> DataFrame:
    """Compute the current stock of every product that has sales.

    ``run_date`` is the last sale date, not today. Pass it as ``last_sale``, if known, to avoid an extra scan.
    """
    totals = daily.groupBy("product_id").agg(
        F.sum("qty_sold").alias("cumulative_qty_sold")
    )
    return totals.select(
        (date_literal(last_sale) if last_sale else last_sale_date(daily)).alias(
            "run_date"
        ),
        "product_id",
        F.lit(policy.starting_stock).cast("bigint").alias("starting_stock"),
        "cumulative_qty_sold",
        remaining_stock(F.col("cumulative_qty_sold"), policy).alias("current_stock"),
    )


def advance_snapshot(
    snapshot: DataFrame,
    new_sales: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    last_sale: date | None = None,
) -> DataFrame:
    """Incrementally update ``snapshot`` with ``new_sales``, without rereading older sales."""
    prior_totals = snapshot.selectExpr(
        "run_date AS date", "product_id", "cumulative_qty_sold AS qty_sold"
    )
    return build_snapshot(
        prior_totals.unionByName(new_sales.select(*prior_totals.columns)),
        policy,
        last_sale,
    )


def daily_stock_history(daily: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return closing stock per product and sale date, with that day's units sold in excess of stock."""
    cumulative_qty = F.col("cumulative_qty_sold")
    running_totals = daily.select(
        "product_id",
        "date",
        "qty_sold",
        lagged_cumulative_sum(F.col("qty_sold")).alias("cumulative_qty_sold"),
    )
    return running_totals.withColumns(
        {
            "current_stock": remaining_stock(cumulative_qty, policy),
            "units_beyond_stock": F.least(
                "qty_sold", excess(cumulative_qty, F.lit(policy.starting_stock))
            ),
        }
    )


def build_timeline(daily: DataFrame, rolling_days: int) -> DataFrame:
    """Split each product's history into date intervals with constant totals.

    An interval runs from ``date`` through ``until`` (null for the last) and has the ``qty_sold`` of its first day,
    the cumulative ``total_units`` and the ``window_units`` of the trailing window. Totals change only when a sale
    enters or leaves that window, so two rows per selling day cover every calendar day.
    """
    window_events = F.expr(
        f"stack(2, date, qty_sold, qty_sold, date_add(date, {rolling_days}), 0L, -qty_sold)"
    )
    deltas = (
        daily.repartition("product_id")
        .select("product_id", window_events.alias("date", "qty_sold", "window_change"))
        .groupBy("product_id", "date")
        .agg(
            F.sum("qty_sold").alias("qty_sold"),
            F.sum("window_change").alias("window_change"),
        )
    )
    product_window = Window.partitionBy("product_id").orderBy("date")
    return deltas.select(
        "product_id",
        "date",
        F.date_sub(F.lead("date").over(product_window), 1).alias("until"),
        "qty_sold",
        F.sum("qty_sold").over(product_window).alias("total_units"),
        F.sum("window_change").over(product_window).alias("window_units"),
    )


def project_stockouts(daily: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return each product's stockout date, past or projected from its recent sales rate, and its reorder deadline."""
    as_of_date = F.col("today")
    stock = F.col("current_stock")
    recent_units = F.col("recent")
    history = daily_stock_history(daily, policy).withColumn(
        "today", last_sale_date(daily)
    )
    products = history.groupBy("product_id", "today").agg(
        F.min(stock).alias("current_stock"),
        F.min(F.when(stock == 0, F.col("date"))).alias("ran_out"),
        total(
            "qty_sold",
            in_trailing_window(F.col("date"), as_of_date, policy.rolling_days),
        ).alias("recent"),
    )
    days_of_supply = F.expr(
        f"CAST(({policy.rolling_days} * current_stock + recent - 1) DIV recent AS int)"
    )
    stockout_date = F.coalesce("ran_out", F.date_add(as_of_date, days_of_supply))
    order_by_date = F.date_sub(stockout_date, policy.lead_time_days)
    return products.filter((stock == 0) | (recent_units > 0)).select(
        "product_id",
        F.when(stock == 0, "past").otherwise("projected").alias("kind"),
        stock,
        stockout_date.alias("stockout_date"),
        order_by_date.alias("order_by_date"),
        (order_by_date <= as_of_date).alias("overdue"),
    )


def idle(
    sales: DataFrame, products: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return in-stock products with no recent sales, including those never sold, valued at their latest price."""
    timestamped_price = F.when(
        F.col("price").isNotNull(), F.struct("purchase_ts", "price")
    )
    per_product = sales.groupBy("product_id").agg(
        F.sum("units").alias("total_units"),
        F.max("date").alias("last_sale_date"),
        F.max(timestamped_price)["price"].alias("last_price"),
    )
    per_product = materialize(per_product, "last-sales")
    as_of_date = per_product.select(F.max("last_sale_date")).scalar()
    stock = remaining_stock(F.zeroifnull("total_units"), policy)
    inventory = per_product.join(
        products.select("product_id"), "product_id", "full"
    ).select(
        "product_id",
        stock.alias("current_stock"),
        "last_sale_date",
        F.datediff(as_of_date, "last_sale_date").alias("idle_days"),
        "last_price",
        (stock * F.col("last_price")).cast(MONEY_TOTAL_TYPE).alias("stock_value"),
    )
    is_idle = F.col("last_sale_date").isNull() | (
        F.col("idle_days") >= policy.rolling_days
    )
    return inventory.filter((F.col("current_stock") > 0) & is_idle)
