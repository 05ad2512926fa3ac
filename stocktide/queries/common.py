"""Input readers, run timestamps and SQL fragments shared across queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stocktide.operators import restock, sales
from stocktide.operators.catalog import categorize
from stocktide.sources.scratch import materialize
from stocktide.sources.shop import PRODUCTS, TRANSLATIONS, orders_and_items

# Timestamp of the first run after the end of the shop's order history.
RUN_TS = datetime(2018, 9, 1, 3)


def read_sold_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.sold_items(*orders_and_items(spark, data_dir))


def read_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.daily_sales(*orders_and_items(spark, data_dir))


def read_daily_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.daily_units(*orders_and_items(spark, data_dir))


def read_sold_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read units sold without the daily aggregation, saving a shuffle for queries that aggregate at another grain."""
    return read_sold_items(spark, data_dir).selectExpr(
        "date", "product_id", "units AS qty_sold"
    )


def materialize_daily_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize daily units in scratch space for queries that first scan them for the last sale date."""
    return materialize(read_daily_units(spark, data_dir), "daily-units")


def read_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return restock.decisions(materialize_daily_units(spark, data_dir))


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return categorize(
        PRODUCTS.read(spark, data_dir), TRANSLATIONS.read(spark, data_dir)
    )


IS_SALE = (
    "order_status IN ('delivered', 'shipped', 'invoiced', 'processing', 'approved')"
)

MEASURES = """count(*) AS qty_sold, sum(price)::DECIMAL(18, 2) AS revenue,
    sum(freight_value)::DECIMAL(18, 2) AS freight_total"""


def build_sold_units_sql(orders_table: str, items_table: str, *extra_cols: str) -> str:
    """Build SQL that returns one row per unit sold, with ``extra_cols`` from its order."""
    return f"""
    SELECT i.*, o.order_purchase_timestamp AS purchase_ts, o.order_purchase_timestamp::DATE AS date,
        {", ".join(["o.landed_at AS order_landed_at", *extra_cols])}
    FROM {items_table} i JOIN {orders_table} o ON o.order_id = i.order_id
    WHERE {IS_SALE} AND i.product_id IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL"""


def build_decisions_sql(
    totals_sql: str,
    stock: str = "100",
    days: str = "30",
    lead: str = "7",
    factor: str = "0.3",
    threshold: str = "60",
) -> str:
    """Build SQL that applies the restock rules to a query with the columns ``total_units`` and ``window_units``."""
    return f"""
    SELECT *, greatest({stock} - total_units, 0)::BIGINT AS current_stock, window_units::DOUBLE / {days} AS demand,
        ceil(demand * {lead} * ({factor})::DOUBLE)::BIGINT AS safety_stock,
        ceil(demand * {lead} + safety_stock)::BIGINT AS reorder_point,
        greatest(reorder_point - current_stock, 0) AS recommended_order_qty,
        current_stock / nullif(demand, 0) AS cover,
        CASE WHEN demand = 0 THEN 'NO_SALES' WHEN current_stock <= reorder_point THEN 'LOW_STOCK'
            WHEN cover > {threshold} THEN 'OVERSTOCK' ELSE 'OK' END AS status
    FROM ({totals_sql})"""


def build_totals_sql(units_table: str) -> str:
    """Build SQL for each product's total units and its units in the 30 days ending on the last date in ``units_table``."""
    return f"""
    SELECT product_id, count(*) AS total_units,
        count(*) FILTER (date > (SELECT max(date) FROM {units_table}) - 30) AS window_units
    FROM {units_table} GROUP BY product_id"""


def build_totals_per_step_sql(units_table: str) -> str:
    """Build SQL for the same totals as ``build_totals_sql``, computed per ``step`` of ``units_table``."""
    return f"""
    SELECT step, product_id, count(*) AS total_units, count(*) FILTER (date > last_date - 30) AS window_units
    FROM (SELECT *, max(date) OVER (PARTITION BY step) AS last_date FROM {units_table}) GROUP BY ALL"""


def build_totals_as_of_sql(run_ts: datetime | str) -> str:
    """Build SQL for each product's total units and its units in the demand window as of ``run_ts``."""
    return f"""
    SELECT product_id, count(*) AS total_units,
        count(*) FILTER (least(TIMESTAMP '{run_ts}'::DATE, last_day) - date BETWEEN 0 AND 29) AS window_units
    FROM units JOIN spans USING (product_id) GROUP BY 1"""


def round_half_up_sql(expr: str, scale: int) -> str:
    """Build SQL that rounds a double half up using its shortest decimal representation, matching Spark."""
    return f"round(({expr})::VARCHAR::DECIMAL(38, 20), {scale})::DECIMAL(18, {scale})"


WITH_SALES = f"""
WITH RECURSIVE units AS ({build_sold_units_sql("shop_orders", "order_items")}),
daily AS (SELECT date, product_id, {MEASURES} FROM units GROUP BY ALL),
spans AS (SELECT product_id, min(date) AS first_day, (SELECT max(date) FROM units) AS last_day FROM units GROUP BY 1),
decisions AS ({build_decisions_sql(build_totals_sql("units"))}),
categories AS (
    SELECT product_id, coalesce(product_category_name_english, product_category_name, 'unknown') AS category
    FROM spans LEFT JOIN products USING (product_id) LEFT JOIN category_translation USING (product_category_name)),
calendar AS (
    SELECT product_id, last_day, first_day + unnest(range(last_day - first_day + 1))::INT AS date FROM spans),
every_day AS (
    SELECT product_id, date, last_day, coalesce(qty_sold, 0) AS qty,
        sum(qty) OVER days::BIGINT AS total_units, sum(qty) OVER (days ROWS 29 PRECEDING)::BIGINT AS window_units
    FROM calendar LEFT JOIN daily USING (product_id, date)
    WINDOW days AS (PARTITION BY product_id ORDER BY date))"""
