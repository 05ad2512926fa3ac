"""Product categories and sales aggregates by category.

Lookups have no broadcast hint: the catalogue grows with the shop, so Spark picks the join strategy by measured size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.functions.numbers import MONEY_TOTAL_TYPE, total
from stocktide.operators.sales import amount_sold

UNKNOWN_CATEGORY = "unknown"


def categorize(products: DataFrame, translations: DataFrame) -> DataFrame:
    """Set each product's ``category`` to the English name, falling back to the original name, then 'unknown'."""
    english_name = F.col("product_category_name_english")
    return products.join(translations, "product_category_name", "left").select(
        "product_id",
        "product_category_name",
        F.coalesce(
            english_name, "product_category_name", F.lit(UNKNOWN_CATEGORY)
        ).alias("category"),
        english_name.isNotNull().alias("translated"),
    )


def with_category(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``category`` from the output of ``categorize``, defaulting to 'unknown' for unmatched products."""
    joined = df.join(catalog.select("product_id", "category"), "product_id", "left")
    return joined.fillna({"category": UNKNOWN_CATEGORY})


def sales_rollup(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate units, distinct orders and amounts of ``sold_items`` by category and month, with subtotals and a total.

    Each order belongs to one month, so order counts are additive across months but not across categories. Item rows
    are therefore expanded to only two grouping sets; the other two levels are summed from the small monthly result.

    The category join leaves a best seller's rows in one partition. To remove this skew before aggregating per order,
    rows are repartitioned by order and source partition id. The latter keeps a very large order split across tasks.
    """
    line_items = with_category(
        sales.withColumn("month", F.trunc("date", "month")), catalog
    )
    num_partitions = int(sales.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    line_items = line_items.select(
        "order_id", "month", "category", "units", "price", "freight_value"
    )
    line_items = line_items.repartition(
        num_partitions, "order_id", F.spark_partition_id()
    )
    per_order = line_items.groupingSets(
        [("order_id", "month", "category"), ("order_id", "month")],
        "order_id",
        "month",
        "category",
    ).agg(
        F.sum("units").alias("qty_sold"),
        F.lit(1).alias("order_count"),
        amount_sold("price").alias("revenue"),
        amount_sold("freight_value").alias("freight_total"),
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("qty_sold", "order_count")]
    sum_exprs += [
        F.sum(name).cast(MONEY_TOTAL_TYPE).alias(name)
        for name in ("revenue", "freight_total")
    ]
    monthly = per_order.groupBy("category", "month").agg(*sum_exprs)
    rollup = monthly.groupingSets(
        [("category", "month"), ("category",)], "category", "month"
    ).agg(*sum_exprs)
    has_category = F.col("category").isNotNull()
    has_month = F.col("month").isNotNull()
    level = (
        F.when(has_category & has_month, "category_month")
        .when(has_category, "category")
        .when(has_month, "month")
    )
    return rollup.select(level.otherwise("total").alias("rollup_level"), "*")


def weekday_seasonality(daily: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return units sold per category and weekday, 1 (Monday) to 7, and their ratio to a uniform distribution."""
    weekdays = range(1, 8)
    per_product = daily.groupBy("product_id").agg(
        *(
            total("qty_sold", F.weekday("date") == day - 1).alias(f"day_{day}")
            for day in weekdays
        )
    )
    weekday_totals = F.array(*(F.sum(f"day_{day}") for day in weekdays)).alias("week")
    per_category = (
        with_category(per_product, catalog).groupBy("category").agg(weekday_totals)
    )
    week_total = sum(F.col("week")[day - 1] for day in weekdays)
    return per_category.select(
        "*", F.posexplode("week").alias("offset", "qty_sold")
    ).select(
        "category",
        (F.col("offset") + 1).alias("weekday"),
        "qty_sold",
        (7 * F.col("qty_sold") / week_total).alias("weekday_index"),
    )
