"""Dashboard KPIs and purchasing reports. ``decisions`` has one row per product with its restock decision."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktide.functions.numbers import MONEY_TOTAL_TYPE, total
from stocktide.functions.rules import LOW_STOCK, NO_SALES, OK, OVERSTOCK
from stocktide.operators.catalog import with_category
from stocktide.operators.inventory import remaining_stock, build_timeline
from stocktide.operators.ordering import add_global_rank
from stocktide.operators.restock import apply_restock_rules
from stocktide.operators.sales import with_age
from stocktide.policy import DEFAULT_POLICY, Policy
from stocktide.sources.scratch import materialize

_STATUSES = (LOW_STOCK, OVERSTOCK, OK, NO_SALES)


def urgency_sort_order() -> list[Column]:
    """Return the sort keys: order quantity, then average daily sales, both descending, with product id as tiebreaker."""
    return [
        F.desc("recommended_order_qty"),
        F.desc("avg_daily_sales_30d"),
        F.asc("product_id"),
    ]


def summary(decisions: DataFrame) -> DataFrame:
    """Return one row of summary KPIs. A product needs restocking if its recommended order quantity is positive."""
    product_count = F.count("*")
    restock_count = F.count_if(F.col("recommended_order_qty") > 0)
    return decisions.agg(
        product_count.alias("products"),
        F.count_if(F.col("status") == LOW_STOCK).alias("low_stock_products"),
        restock_count.alias("need_restock_products"),
        total("recommended_order_qty").alias("total_order_qty"),
        F.try_divide(100 * restock_count, product_count).alias("pct_need_restock"),
    )


def summary_history(daily: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Compute point-in-time ``summary`` KPIs for every sale date, using only the sales up to that date.

    A product's decision changes only when a sale enters or leaves its window. These deltas are summed by day and
    accumulated into running totals, which avoids a cross join of products and dates.
    """
    metrics = {
        "products": F.lit(1),
        "low_stock_products": (F.col("status") == LOW_STOCK).cast("int"),
        "need_restock_products": (F.col("recommended_order_qty") > 0).cast("int"),
        "total_order_qty": F.col("recommended_order_qty"),
    }
    product_window = Window.partitionBy("product_id").orderBy("date")
    intervals = apply_restock_rules(
        build_timeline(daily, policy.rolling_days), policy
    ).withColumns(metrics)
    deltas = intervals.withColumns(
        {name: F.col(name) - F.lag(name, 1, 0).over(product_window) for name in metrics}
    )
    per_day = deltas.groupBy(F.col("date").alias("run_date")).agg(
        F.sum("qty_sold").alias("qty_sold"),
        *(F.sum(name).alias(f"{name}_change") for name in metrics),
    )
    running_totals = add_global_rank(
        per_day, ["run_date"], **{name: F.col(f"{name}_change") for name in metrics}
    )
    pct_need_restock = (100 * F.col("need_restock_products") / F.col("products")).alias(
        "pct_need_restock"
    )
    return running_totals.filter(F.col("qty_sold") > 0).select(
        "run_date", *metrics, pct_need_restock
    )


def status_distribution(decisions: DataFrame) -> DataFrame:
    """Return the product count, units in stock and share of all products for each status present."""
    per_status = decisions.groupBy("status").agg(
        F.count("*").alias("products"), F.sum("current_stock").alias("units_in_stock")
    )
    collected = per_status.agg(
        F.collect_list(F.struct("*")).alias("statuses"), F.sum("products").alias("all")
    )
    shares = collected.select(F.inline("statuses"), "all").withColumn(
        "share", F.col("products") / F.col("all")
    )
    return shares.drop("all")


def top_urgent_products(
    decisions: DataFrame, catalog: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` most urgent products, ranked. Only each partition's top rows are shuffled."""
    top_products = (
        with_category(decisions, catalog).orderBy(*urgency_sort_order()).limit(top_n)
    )
    output_cols = (
        "product_id",
        "category",
        "recommended_order_qty",
        "avg_daily_sales_30d",
        "current_stock",
    )
    sorted_products = F.sort_array(
        F.collect_list(
            F.struct(
                -F.col("recommended_order_qty"),
                -F.col("avg_daily_sales_30d"),
                *output_cols,
            )
        )
    )
    ranked = top_products.select(
        F.posexplode(sorted_products).alias("offset", "product")
    )
    return ranked.select(
        (F.col("offset") + 1).alias("rank"),
        *(f"product.{name}" for name in output_cols),
    )


def rank_by_urgency(decisions: DataFrame) -> DataFrame:
    """Rank all products by urgency."""
    output_cols = (
        "product_id",
        "recommended_order_qty",
        "avg_daily_sales_30d",
        "status",
    )
    return add_global_rank(decisions.select(*output_cols), urgency_sort_order()).select(
        "rank", *output_cols
    )


def summarize_by_category(decisions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each category's product counts by status, recent units sold and total order quantity."""
    categories = with_category(decisions, catalog).groupBy("category")
    return categories.agg(
        F.count("*").alias("products"),
        *(
            F.count_if(F.col("status") == status).alias(status.lower())
            for status in _STATUSES
        ),
        F.sum("window_units").alias("units_30d"),
        F.sum("recommended_order_qty").alias("total_order_qty"),
    )


def status_mix_per_category(decisions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the product count and total order quantity for each category and status combination present."""
    groups = with_category(decisions, catalog).groupBy("category", "status")
    return groups.agg(
        F.count("*").alias("products"),
        F.sum("recommended_order_qty").alias("total_order_qty"),
    )


def top_urgent_per_category(
    decisions: DataFrame, catalog: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each category's ``top_n`` most urgent products among those that need restocking.

    Spark also applies the rank limit before the shuffle, so a dominant category does not cause skew.
    """
    to_restock = with_category(
        decisions.filter(F.col("recommended_order_qty") > 0), catalog
    )
    rank = (
        F.row_number()
        .over(Window.partitionBy("category").orderBy(*urgency_sort_order()))
        .alias("rank")
    )
    ranked = to_restock.select(
        "category", rank, "product_id", "recommended_order_qty", "current_stock"
    )
    return ranked.filter(F.col("rank") <= top_n)


def daily_prices(sales: DataFrame) -> DataFrame:
    """Materialize daily units per product from ``sold_items``, with aggregates over positively priced items.

    These are ``priced_units``, ``priced_revenue`` and the ``latest`` offer with a non-null seller.
    """
    is_priced = F.col("price") > 0
    offer = F.struct("purchase_ts", "price", "seller_id")
    daily = sales.groupBy("date", "product_id").agg(
        F.sum("units").alias("qty_sold"),
        total("units", is_priced).alias("priced_units"),
        total(F.col("price") * F.col("units"), is_priced)
        .cast(MONEY_TOTAL_TYPE)
        .alias("priced_revenue"),
        F.max(F.when(is_priced & F.col("seller_id").isNotNull(), offer)).alias(
            "latest"
        ),
    )
    return materialize(daily, "daily-prices")


def draft_purchase_orders(
    daily: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Build one draft purchase order per seller, with product counts, units and value at the latest sale price.

    Each product is assigned to the seller of its latest offer in ``daily_prices``. Products without an offer are
    grouped under a null seller.
    """
    products = with_age(daily).groupBy("product_id")
    products = products.agg(
        F.sum("qty_sold").alias("total_units"),
        total("qty_sold", F.col("age") < policy.rolling_days).alias("window_units"),
        F.max("latest").alias("latest"),
    )
    to_restock = apply_restock_rules(products, policy).filter(
        F.col("recommended_order_qty") > 0
    )
    sellers = to_restock.groupBy(F.col("latest.seller_id").alias("seller_id"))
    return sellers.agg(
        F.count("*").alias("products"),
        F.count_if(F.col("current_stock") == 0).alias("sold_out_products"),
        F.sum("recommended_order_qty").alias("order_qty"),
        F.sum(F.col("recommended_order_qty") * F.col("latest.price"))
        .cast(MONEY_TOTAL_TYPE)
        .alias("order_value"),
    )


def revenue_at_risk(
    daily: DataFrame, catalog: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate each category's revenue lost to stockouts during the lead time, even if everything is reordered today.

    A product's shortfall is its lead-time demand, rounded up, minus its stock. It is valued at the mean positive price
    from ``daily_prices`` in the demand window, truncated to whole cents. Products with no such price add no revenue.
    """
    window_days = policy.rolling_days
    is_recent = F.col("age") < policy.rolling_days
    products = with_age(daily).groupBy("product_id")
    products = products.agg(
        remaining_stock(F.sum("qty_sold"), policy).alias("current_stock"),
        total("qty_sold", is_recent).alias("window_units"),
        total("priced_units", is_recent).alias("priced_units"),
        total("priced_revenue", is_recent).alias("priced_revenue"),
    )
    lead_time_demand = F.expr(
        f"({policy.lead_time_days} * window_units + {window_days - 1}) DIV {window_days}"
    )
    shortfalls = products.withColumn(
        "units_short", lead_time_demand - F.col("current_stock")
    ).filter(F.col("units_short") > 0)
    at_risk_cents = F.expr(
        "CAST(100 * priced_revenue AS decimal(30,0)) * units_short DIV greatest(priced_units, 1)"
    )
    categories = with_category(shortfalls, catalog).groupBy("category")
    return categories.agg(
        F.count("*").alias("products"),
        F.sum("units_short").alias("units_short"),
        (F.sum(at_risk_cents.cast(MONEY_TOTAL_TYPE)) / 100)
        .cast(MONEY_TOTAL_TYPE)
        .alias("revenue_at_risk"),
    )


def assign_abc_classes(
    sales: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign ABC classes from ``sold_items``: A if higher-ranked products account for under ``a_percent`` of revenue.

    Only positive revenue counts toward the total; products without it get class C and a null share.
    """
    revenue = F.col("revenue")
    products = sales.groupBy("product_id").agg(
        total(F.col("price") * F.col("units")).cast(MONEY_TOTAL_TYPE).alias("revenue")
    )
    positive_revenue = F.greatest(revenue, F.lit(0))
    ranked = add_global_rank(
        products, [revenue.desc(), F.asc("product_id")], held=positive_revenue
    )
    total_revenue = ranked.select(F.sum(positive_revenue)).scalar()
    scaled_preceding_revenue = (F.col("held") - revenue) * 100
    return ranked.select(
        "product_id",
        "revenue",
        "rank",
        F.when(
            revenue > 0, F.col("held").cast("double") / total_revenue.cast("double")
        ).alias("cumulative_share"),
        F.when(revenue <= 0, "C")
        .when(scaled_preceding_revenue < total_revenue * a_percent, "A")
        .when(scaled_preceding_revenue < total_revenue * b_percent, "B")
        .otherwise("C")
        .alias("abc_class"),
    )
