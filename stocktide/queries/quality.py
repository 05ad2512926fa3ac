"""Data quality checks on the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from stocktide.mart.tables import SALES_FACT
from stocktide.operators import quality
from stocktide.queries.common import IS_SALE, MEASURES
from stocktide.sources.shop import (
    ITEMS,
    ORDERS,
    PRODUCTS,
    TRANSLATIONS,
    orders_and_items,
)


def check_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in orders and order items, since duplicates inflate sales."""
    orders, items = orders_and_items(spark, data_dir)
    duplicate_item_keys = quality.find_duplicate_keys(
        items, ITEMS.name, ["order_id", "order_item_id"]
    )
    duplicate_order_keys = quality.find_duplicate_keys(
        orders, ORDERS.name, ["order_id"]
    )
    return duplicate_item_keys.unionByName(
        duplicate_order_keys, allowMissingColumns=True
    )


CHECK_DUPLICATE_KEYS_SQL = """
SELECT 'shop_orders' AS table_name, order_id, NULL::INT AS order_item_id, count(*) AS copies
FROM shop_orders GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'order_items', order_id, order_item_id, count(*) FROM order_items GROUP BY ALL HAVING count(*) > 1"""

_ORDER_COLUMNS = ("order_id", "order_status", "order_purchase_timestamp")
_ITEM_COLUMNS = ("order_id", "product_id", "price", "freight_value")


def check_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column in the sales fact table and its sources, flagging those that would block the mart load."""
    orders, items = orders_and_items(spark, data_dir)
    return (
        quality.count_nulls(orders.select(*_ORDER_COLUMNS), ORDERS.name)
        .union(quality.count_nulls(items.select(*_ITEM_COLUMNS), ITEMS.name))
        .union(
            quality.count_nulls(
                quality.unvalidated_daily_sales(orders, items),
                SALES_FACT.name,
                SALES_FACT.required,
            )
        )
    )


_NULL_CHECK_COLUMNS = {
    ORDERS.name: _ORDER_COLUMNS,
    ITEMS.name: _ITEM_COLUMNS,
    SALES_FACT.name: SALES_FACT.columns,
}
_NULL_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}', '{column}', count(*), count(*) - count({column}) FROM {table}"
    for table, columns in _NULL_CHECK_COLUMNS.items()
    for column in columns
)

CHECK_NULLS_SQL = f"""
WITH fact_sales_daily AS (
    SELECT order_purchase_timestamp::DATE AS date, product_id, {MEASURES}
    FROM order_items JOIN shop_orders USING (order_id) WHERE {IS_SALE} GROUP BY ALL),
counts (table_name, column_name, total_rows, null_rows) AS ({_NULL_COUNTS})
SELECT *, table_name = 'fact_sales_daily' AND column_name IN ('date', 'product_id', 'qty_sold') AND null_rows > 0
    AS blocks_load
FROM counts"""


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items without order or product, orders without items, and categories without translation."""
    catalog_tables = PRODUCTS.read(spark, data_dir), TRANSLATIONS.read(spark, data_dir)
    return quality.find_orphan_keys(*orders_and_items(spark, data_dir), *catalog_tables)


CHECK_REFERENCES_SQL = """
WITH dangling (problem, unmatched_value) AS (
    SELECT 'item_without_order', order_id FROM order_items ANTI JOIN shop_orders USING (order_id)
    UNION ALL SELECT 'order_without_items', order_id FROM shop_orders ANTI JOIN order_items USING (order_id)
    UNION ALL SELECT 'unknown_product', product_id FROM order_items ANTI JOIN products USING (product_id)
    UNION ALL SELECT 'untranslated_category', product_category_name
    FROM products LEFT JOIN category_translation USING (product_category_name)
    WHERE product_category_name_english IS NULL)
SELECT *, count(*) AS row_count FROM dangling WHERE unmatched_value IS NOT NULL GROUP BY ALL"""


def sales_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw order items with the sales fact table, reporting exclusion reasons and control totals."""
    return quality.reconcile_items(*orders_and_items(spark, data_dir))


SALES_RECONCILIATION_SQL = f"""
WITH distinct_orders AS (
    SELECT order_id, order_status, order_purchase_timestamp, count(*) AS copies FROM shop_orders GROUP BY ALL),
judged AS (
    SELECT *, CASE WHEN copies IS NULL THEN 'no_order' WHEN ({IS_SALE}) IS NOT TRUE THEN 'not_a_sale'
        WHEN order_purchase_timestamp IS NULL THEN 'no_purchase_time' WHEN product_id IS NULL THEN 'no_product'
        ELSE 'counted' END AS outcome
    FROM order_items LEFT JOIN distinct_orders USING (order_id))
SELECT outcome, order_status, count(*) AS item_rows, coalesce(sum(price), 0)::DECIMAL(28, 2) AS price_total,
    sum(if(outcome = 'counted', copies, 0))::BIGINT AS fact_units
FROM judged GROUP BY ALL"""
