"""Data quality checks on the raw tables: duplicates, nulls, orphan keys and their impact on sales."""

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.functions.numbers import MONEY_TOTAL_TYPE, total
from stocktide.functions.rules import is_sale
from stocktide.operators.sales import amount_sold, fact_changes
from stocktide.policy import SALE_STATUSES


def find_duplicate_keys(
    df: DataFrame, table_name: str, key_columns: Sequence[str]
) -> DataFrame:
    """Return keys that occur more than once, with their row count in ``copies``."""
    counts = df.groupBy(*key_columns).agg(F.count("*").alias("copies"))
    return counts.filter(F.col("copies") > 1).select(
        F.lit(table_name).alias("table_name"), "*"
    )


def count_nulls(
    df: DataFrame, table_name: str, required: Collection[str] = ()
) -> DataFrame:
    """Count rows and nulls for every column in a single pass. A null in a ``required`` column blocks the load."""
    null_counts = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(F.col(name).isNull()).alias("null_rows"),
        )
        for name in df.columns
    )
    counts = df.agg(
        F.count("*").alias("total_rows"), F.array(*null_counts).alias("columns")
    )
    return counts.select("total_rows", F.inline("columns")).select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        "total_rows",
        "null_rows",
        (F.col("column_name").isin(list(required)) & (F.col("null_rows") > 0)).alias(
            "blocks_load"
        ),
    )


def unvalidated_daily_sales(
    orders: DataFrame, items: DataFrame, statuses: Sequence[str] = SALE_STATUSES
) -> DataFrame:
    """Build the daily sales fact without filtering out rows with a null purchase timestamp or product ID."""
    purchase_date = F.col("order_purchase_timestamp").cast("date").alias("date")
    order_counts = (
        orders.filter(is_sale(statuses))
        .groupBy("order_id", purchase_date)
        .agg(F.count("*").alias("units"))
    )
    by_day = items.join(order_counts, "order_id").groupBy("date", "product_id")
    return by_day.agg(
        F.sum("units").alias("qty_sold"),
        amount_sold("price").alias("revenue"),
        amount_sold("freight_value").alias("freight_total"),
    )


def _find_unmatched_keys(
    key: str,
    left: DataFrame,
    right: DataFrame,
    left_label: str,
    right_label: str | None = None,
) -> DataFrame:
    """Return ``key`` values found on only one side, labelled by side. Aggregates instead of joining to avoid skew."""
    combined = left.select(key, F.lit(True).alias("is_left")).union(
        right.select(key, F.lit(False))
    )
    by_key = combined.filter(F.col(key).isNotNull()).groupBy(
        F.col(key).alias("unmatched_value")
    )
    problem = F.when(F.every("is_left"), left_label).when(
        ~F.some("is_left"), F.lit(right_label)
    )
    labelled = by_key.agg(problem.alias("problem"), F.count("*").alias("row_count"))
    return labelled.filter(F.col("problem").isNotNull()).select(
        "problem", "unmatched_value", "row_count"
    )


def find_orphan_keys(
    orders: DataFrame, items: DataFrame, products: DataFrame, translations: DataFrame
) -> DataFrame:
    """Return IDs and category names with no match in the related table, with a row count for each."""
    translated = translations.filter(F.col("product_category_name_english").isNotNull())
    checks = (
        _find_unmatched_keys(
            "order_id", items, orders, "item_without_order", "order_without_items"
        ),
        _find_unmatched_keys("product_id", items, products, "unknown_product"),
        _find_unmatched_keys(
            "product_category_name", products, translated, "untranslated_category"
        ),
    )
    return reduce(DataFrame.unionByName, checks)


def reconcile_items(
    orders: DataFrame, items: DataFrame, statuses: Sequence[str] = SALE_STATUSES
) -> DataFrame:
    """Compute control totals for all item rows by outcome: counted in the sales fact, or the first exclusion reason."""
    has_purchase_ts = F.col("order_purchase_timestamp").isNotNull().alias("dated")
    order_counts = orders.groupBy("order_id", "order_status", has_purchase_ts).agg(
        F.count("*").alias("copies")
    )
    outcome = (
        F.when(F.col("copies").isNull(), "no_order")
        .when(~is_sale(statuses).eqNullSafe(True), "not_a_sale")
        .when(~F.col("dated"), "no_purchase_time")
        .when(F.col("product_id").isNull(), "no_product")
        .otherwise("counted")
    )
    outcomes = items.join(order_counts, "order_id", "left").withColumn(
        "outcome", outcome
    )
    return outcomes.groupBy("outcome", "order_status").agg(
        F.count("*").alias("item_rows"),
        total("price").cast(MONEY_TOTAL_TYPE).alias("price_total"),
        total("copies", F.col("outcome") == "counted").alias("fact_units"),
    )


def detect_fact_drift(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Return the dates that need reprocessing because the stored sales fact differs from a full rebuild."""
    changes = fact_changes(stored, rebuilt).groupBy("date")
    return changes.agg(
        F.count("*").alias("products"),
        F.sum(F.col("new_qty") - F.col("old_qty")).alias("missing_units"),
        (total("new_revenue") - total("old_revenue"))
        .cast(MONEY_TOTAL_TYPE)
        .alias("missing_revenue"),
    )
