"""Queries for the daily sales fact table, the silver layer and sales by category."""

from pyspark.sql import DataFrame, SparkSession

from stocktide.mart.tables import SALES_FACT
from stocktide.mart.warehouse import Warehouse
from stocktide.operators import catalog, kpis, sales
from stocktide.operators.ordering import add_file_order_row_number
from stocktide.plans import stages
from stocktide.queries.common import (
    MEASURES,
    WITH_SALES,
    read_catalog,
    read_daily_sales,
    read_sold_items,
    read_sold_units,
)
from stocktide.sources.shop import orders_and_items


def sales_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, write and export the daily sales fact table: units, revenue and freight per product and day."""
    return stages.write_sales_fact(
        Warehouse.temporary(spark), *orders_and_items(spark, data_dir), csv=True
    )


SALES_DAILY_SQL = f"{WITH_SALES} SELECT * FROM daily"


def sales_daily_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the sales fact table as sorted CSV and read it back; ``row_no`` is each row's position in the files."""
    warehouse = Warehouse.temporary(spark)
    warehouse.write(SALES_FACT, read_daily_sales(spark, data_dir))
    warehouse.export(SALES_FACT, SALES_FACT.key)
    return add_file_order_row_number(warehouse.read_export(SALES_FACT)).select(
        "row_no", *SALES_FACT.columns
    )


SALES_DAILY_CSV_EXPORT_SQL = f"""{WITH_SALES}
SELECT row_number() OVER (ORDER BY date, product_id) AS row_no, * FROM daily"""


def sales_daily_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily sales from deduplicated orders and items, and report the units that duplicates would add."""
    return sales.build_deduplicated_daily_sales(*orders_and_items(spark, data_dir))


SALES_DAILY_DEDUPLICATED_SQL = f"""{WITH_SALES},
once AS (SELECT date, product_id, {MEASURES} FROM (SELECT DISTINCT * FROM units) GROUP BY ALL)
SELECT once.*, daily.qty_sold - once.qty_sold AS surplus_units FROM once JOIN daily USING (date, product_id)"""


def silver_sale_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per unit sold to the silver layer, with its purchase timestamp, amounts and category."""
    orders, items = orders_and_items(spark, data_dir)
    return stages.write_sale_lines(
        Warehouse.temporary(spark), orders, items, read_catalog(spark, data_dir)
    )


SILVER_SALE_LINES_SQL = f"""{WITH_SALES}
SELECT order_id, order_item_id, product_id, purchase_ts, date, price, freight_value, category
FROM units JOIN categories USING (product_id)"""


def products_with_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every catalog product with its English category name, falling back to the original name."""
    return read_catalog(spark, data_dir)


PRODUCTS_WITH_CATEGORY_SQL = """
SELECT product_id, product_category_name,
    coalesce(product_category_name_english, product_category_name, 'unknown') AS category,
    product_category_name_english IS NOT NULL AS translated
FROM products LEFT JOIN category_translation USING (product_category_name)"""


def category_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units, orders, revenue and freight by category and month, with subtotals and a grand total."""
    return catalog.sales_rollup(
        read_sold_items(spark, data_dir), read_catalog(spark, data_dir)
    )


CATEGORY_SALES_ROLLUP_SQL = f"""{WITH_SALES},
lines AS (SELECT *, date_trunc('month', date)::DATE AS month FROM units JOIN categories USING (product_id))
SELECT ['category_month', 'category', 'month', 'total'][grouping(category, month) + 1] AS rollup_level,
    category, month, count(*) AS qty_sold, count(DISTINCT order_id) AS order_count,
    sum(price)::DECIMAL(28, 2) AS revenue, sum(freight_value)::DECIMAL(28, 2) AS freight_total
FROM lines GROUP BY CUBE (category, month) HAVING count(*) > 0"""


def weekday_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's day-of-week demand seasonality, to help schedule deliveries."""
    return catalog.weekday_seasonality(
        read_sold_units(spark, data_dir), read_catalog(spark, data_dir)
    )


WEEKDAY_DEMAND_PROFILE_SQL = f"""{WITH_SALES},
lines AS (SELECT category, date, unnest(range(1, 8))::INT AS weekday FROM units JOIN categories USING (product_id))
SELECT category, weekday, count(*) FILTER (isodow(date) = weekday) AS qty_sold, 7 * qty_sold / count(*) AS weekday_index
FROM lines GROUP BY category, weekday"""


def abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative revenue share, to prioritize high-revenue products."""
    return kpis.assign_abc_classes(read_sold_items(spark, data_dir))


ABC_CLASSES_SQL = f"""{WITH_SALES},
revenues AS (SELECT product_id, coalesce(sum(price), 0)::DECIMAL(28, 2) AS revenue FROM units GROUP BY 1),
ranked AS (
    SELECT *, row_number() OVER best AS rank, sum(revenue) OVER best AS held, sum(greatest(revenue, 0)) OVER () AS whole
    FROM revenues WINDOW best AS (ORDER BY revenue DESC, product_id))
SELECT product_id, revenue, rank, CASE WHEN revenue > 0 THEN held::DOUBLE / whole::DOUBLE END AS cumulative_share,
    CASE WHEN revenue <= 0 THEN 'C' WHEN (held - revenue) * 100 < whole * 80 THEN 'A'
        WHEN (held - revenue) * 100 < whole * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked"""
