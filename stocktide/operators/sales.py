"""Units sold and the daily sales fact, derived from orders and order items.

A unit sold is an item row joined to an order row on ``order_id``, where the item has a product ID and the order
has a purchase timestamp and a sale status. Duplicate rows are counted once per occurrence.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.functions.numbers import MONEY_TYPE
from stocktide.functions.rules import is_sale
from stocktide.functions.times import time_literal
from stocktide.operators.candidates import candidates
from stocktide.policy import SALE_STATUSES
from stocktide.sources.scratch import materialize

_MEASURES = {"qty_sold": "bigint", "revenue": MONEY_TYPE, "freight_total": MONEY_TYPE}


def filter_by_purchase_window(
    orders: DataFrame, start_ts: datetime | None, end_ts: datetime | None
) -> DataFrame:
    """Return orders purchased in ``(start_ts, end_ts]``, where ``None`` means unbounded.

    The interval is half-open, so consecutive windows have no gaps or overlaps.
    """
    purchase_ts = F.col("order_purchase_timestamp")
    orders = (
        orders if end_ts is None else orders.filter(purchase_ts <= time_literal(end_ts))
    )
    return (
        orders
        if start_ts is None
        else orders.filter(purchase_ts > time_literal(start_ts))
    )


def filter_landed_as_of(df: DataFrame, as_of_ts: datetime) -> DataFrame:
    """Return rows that landed at or before ``as_of_ts``."""
    return df.filter(F.col("landed_at") <= time_literal(as_of_ts))


def prefilter_items_by_orders(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the items that belong to a small, filtered set of ``orders``.

    This optimization does not affect downstream join results. The join in ``sold_items`` follows an aggregation, so
    Spark applies no runtime filter there, whereas here a Bloom filter or broadcast drops unmatched items before any
    shuffle. Because that depends on the session configuration, items are always narrowed with ``candidates`` first.
    """
    return candidates(items, orders, "order_id").join(
        orders.select("order_id"), "order_id", "left_semi"
    )


def filter_sale_orders(
    orders: DataFrame, statuses: Sequence[str] = SALE_STATUSES
) -> DataFrame:
    """Return ``order_id`` and ``purchase_ts`` for every order row that counts as a sale."""
    sales = orders.filter(is_sale(statuses)).selectExpr(
        "order_id", "order_purchase_timestamp AS purchase_ts"
    )
    return sales.filter("purchase_ts IS NOT NULL")


def _join_items(sales: DataFrame, items: DataFrame) -> DataFrame:
    sold = items.filter("product_id IS NOT NULL").join(sales, "order_id")
    return sold.selectExpr("*", "CAST(purchase_ts AS date) AS date")


def units_sold(
    orders: DataFrame, items: DataFrame, statuses: Sequence[str] = SALE_STATUSES
) -> DataFrame:
    """Return one row per unit sold, with the item columns, ``purchase_ts`` and ``date``."""
    return _join_items(filter_sale_orders(orders, statuses), items)


def sold_items(
    orders: DataFrame, items: DataFrame, statuses: Sequence[str] = SALE_STATUSES
) -> DataFrame:
    """Return each sold item row once, with ``purchase_ts``, ``date`` and the number of ``units`` it represents.

    Duplicate orders are pre-aggregated to avoid join fan-out. Both sides of the join are plain shuffles, which lets
    adaptive query execution (AQE) split a skewed order key across tasks.
    """
    counts = (
        filter_sale_orders(orders, statuses)
        .groupBy("order_id", "purchase_ts")
        .agg(F.expr("count(*) AS units"))
    )
    return _join_items(counts, items)


def amount_sold(column: str) -> Column:
    """Return the exact sum of a per-unit amount times ``units`` over ``sold_items``; null if all amounts are null."""
    return F.sum(F.col(column) * F.col("units"))


def _measure_aggregates(units: str, include_amounts: bool = True) -> list[Column]:
    sources = (
        {"revenue": "price", "freight_total": "freight_value"}
        if include_amounts
        else {}
    )
    amounts = (
        F.expr(f"CAST(sum({source} * {units}) AS {MONEY_TYPE}) AS {name}")
        for name, source in sources.items()
    )
    return [F.expr(f"sum({units}) AS qty_sold"), *amounts]


def daily_sales(
    orders: DataFrame,
    items: DataFrame,
    statuses: Sequence[str] = SALE_STATUSES,
    quantity: str | None = None,
) -> DataFrame:
    """Build the daily sales fact: ``qty_sold``, ``revenue`` and ``freight_total`` per ``date`` and ``product_id``.

    Each item row counts as one unit, unless ``quantity`` names a column containing its unit count.
    """
    sold = sold_items(orders, items, statuses)
    if quantity is not None:
        sold = sold.filter(F.col(quantity) > 0).withColumn(
            "units", F.col("units") * F.col(quantity)
        )
    return sold.groupBy("date", "product_id").agg(*_measure_aggregates("units"))


def daily_units(
    orders: DataFrame, items: DataFrame, statuses: Sequence[str] = SALE_STATUSES
) -> DataFrame:
    """Build the daily sales fact with ``qty_sold`` only, which is sufficient for stock and demand calculations."""
    return (
        sold_items(orders, items, statuses)
        .groupBy("date", "product_id")
        .agg(F.expr("sum(units) AS qty_sold"))
    )


def daily_units_by_conditions(
    orders: DataFrame, items: DataFrame, cond_a: Column, cond_b: Column
) -> list[DataFrame]:
    """Compute ``daily_units`` under each of two sale conditions from a single materialized join."""
    sale_orders = orders.filter(cond_a | cond_b).withColumnRenamed(
        "order_purchase_timestamp", "purchase_ts"
    )
    by_order = sale_orders.filter("purchase_ts IS NOT NULL").groupBy(
        "order_id", "purchase_ts"
    )
    sold = _join_items(
        by_order.agg(F.count_if(cond_a).alias("a"), F.count_if(cond_b).alias("b")),
        items,
    )
    totals = materialize(
        sold.groupBy("date", "product_id").agg(
            F.sum("a").alias("a"), F.sum("b").alias("b")
        ),
        "units",
    )
    return [
        totals.selectExpr("date", "product_id", f"{column} AS qty_sold").filter(
            "qty_sold > 0"
        )
        for column in "ab"
    ]


def item_amounts(items: DataFrame) -> DataFrame:
    """Return the measures that each item row contributes to the fact per matching sale order row."""
    amounts = "1L AS qty_sold", "price AS revenue", "freight_value AS freight_total"
    return items.dropna(subset=["order_id", "product_id"]).selectExpr(
        "order_id", "product_id", *amounts
    )


def split_sales_and_open_items(
    orders: DataFrame, amounts: DataFrame, statuses: Sequence[str] = SALE_STATUSES
) -> DataFrame:
    """Split ``item_amounts`` into daily sales for a window's ``orders`` and open (unmatched) items, using one join.

    Sales rows have a null ``order_id`` and a ``last_purchase`` timestamp. Items of non-sale orders in the window are
    dropped. Open items keep their ``order_id`` and have a null ``date``. Each order must have one purchase timestamp.
    """
    by_order = orders.groupBy(
        "order_id", F.col("order_purchase_timestamp").alias("purchase_ts")
    )
    joined = amounts.join(
        by_order.agg(F.count_if(is_sale(statuses)).alias("units")), "order_id", "left"
    )
    joined = joined.filter("units IS NULL OR units > 0").selectExpr(
        "if(units IS NULL, order_id, NULL) AS order_id",
        "CAST(purchase_ts AS date) AS date",
        "product_id",
        "purchase_ts",
        *(f"{name} * coalesce(units, 1) AS {name}" for name in _MEASURES),
    )
    sums = (
        F.sum(name).cast(sql_type).alias(name) for name, sql_type in _MEASURES.items()
    )
    return joined.groupBy("order_id", "date", "product_id").agg(
        *sums, F.max("purchase_ts").alias("last_purchase")
    )


def build_daily_sales_snapshots(
    orders: DataFrame,
    items: DataFrame,
    cutoffs: Sequence[datetime],
    statuses: Sequence[str] = SALE_STATUSES,
    include_amounts: bool = True,
) -> list[DataFrame]:
    """Build a daily sales fact for each of a few inclusive purchase-time ``cutoffs`` from a single materialized join.

    If ``include_amounts`` is false, the snapshots have the ``daily_units`` schema.
    """
    sold = sold_items(
        filter_by_purchase_window(orders, None, max(cutoffs)), items, statuses
    )
    unit_columns = {
        f"units_{idx}": F.when(
            F.col("purchase_ts") <= time_literal(cutoff), F.col("units")
        )
        for idx, cutoff in enumerate(cutoffs)
    }
    by_day = sold.withColumns(unit_columns).groupBy("date", "product_id")
    facts = materialize(
        by_day.agg(
            *(
                F.struct(*_measure_aggregates(name, include_amounts)).alias(name)
                for name in unit_columns
            )
        ),
        "facts",
    )
    return [
        facts.select("date", "product_id", f"{name}.*").filter("qty_sold IS NOT NULL")
        for name in unit_columns
    ]


def build_deduplicated_daily_sales(
    orders: DataFrame, items: DataFrame, statuses: Sequence[str] = SALE_STATUSES
) -> DataFrame:
    """Build the daily sales fact from deduplicated orders and items, reporting duplicate units as ``surplus_units``."""
    distinct_items = items.groupBy(
        "order_id", "order_item_id", "product_id", "price", "freight_value"
    ).count()
    by_day = sold_items(orders, distinct_items, statuses).groupBy("date", "product_id")
    return by_day.agg(
        F.count("*").alias("qty_sold"),
        F.sum("price").cast(MONEY_TYPE).alias("revenue"),
        F.sum("freight_value").cast(MONEY_TYPE).alias("freight_total"),
        F.sum(F.col("count") * F.col("units") - 1).alias("surplus_units"),
    )


def last_sale_date(daily: DataFrame) -> Column:
    """Return the latest sale date across all products as a scalar subquery.

    ``daily`` should be materialized, both here and in every operator that looks back from this date. Otherwise the
    subquery includes the join of orders and items, and Spark does not split skewed order keys inside a subquery.
    """
    return daily.select(F.max("date")).scalar()


def with_age(daily: DataFrame) -> DataFrame:
    """Add ``age`` to a materialized fact: the number of days from each row's date to the last sale date."""
    return daily.withColumn("age", F.datediff(last_sale_date(daily), "date"))


def fact_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the keys whose units or revenue differ between two daily sales facts, as inserts, updates and deletes."""

    def prefix_measures(fact: DataFrame, prefix: str) -> DataFrame:
        return fact.selectExpr(
            "date",
            "product_id",
            f"qty_sold AS {prefix}_qty",
            f"revenue AS {prefix}_revenue",
        )

    joined = prefix_measures(old, "old").join(
        prefix_measures(new, "new"), ["date", "product_id"], "full"
    )
    change = (
        F.when(F.col("old_qty").isNull(), "insert")
        .when(F.col("new_qty").isNull(), "delete")
        .otherwise("update")
    )
    return joined.filter(
        "NOT (old_qty <=> new_qty AND old_revenue <=> new_revenue)"
    ).select(
        "date",
        "product_id",
        change.alias("change_type"),
        F.zeroifnull("old_qty").alias("old_qty"),
        F.zeroifnull("new_qty").alias("new_qty"),
        "old_revenue",
        "new_revenue",
    )
