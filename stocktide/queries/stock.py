"""Inventory queries: current snapshot, daily history, stockout dates and idle stock."""

from pyspark.sql import DataFrame, SparkSession

from stocktide.mart.tables import SALES_FACT
from stocktide.mart.warehouse import Warehouse
from stocktide.operators import inventory
from stocktide.plans import stages
from stocktide.queries.common import (
    WITH_SALES,
    read_daily_sales,
    read_daily_units,
    read_sold_items,
    materialize_daily_units,
)
from stocktide.sources.shop import PRODUCTS


def inventory_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sold product's remaining stock from the sales fact, then store and export the snapshot."""
    warehouse = Warehouse.temporary(spark)
    warehouse.write(SALES_FACT, read_daily_sales(spark, data_dir))
    return stages.store_inventory(warehouse, csv=True)


INVENTORY_SNAPSHOT_SQL = f"""{WITH_SALES}
SELECT last_day AS run_date, product_id, 100::BIGINT AS starting_stock, total_units AS cumulative_qty_sold,
    current_stock
FROM decisions JOIN spans USING (product_id)"""


def inventory_daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closing stock and the units sold beyond the assumed stock, per product and sale date."""
    return inventory.daily_stock_history(read_daily_units(spark, data_dir))


INVENTORY_DAILY_HISTORY_SQL = f"""{WITH_SALES}
SELECT product_id, date, qty AS qty_sold, total_units AS cumulative_qty_sold,
    greatest(100 - total_units, 0) AS current_stock,
    greatest(total_units - 100, 0) - greatest(total_units - qty - 100, 0) AS units_beyond_stock
FROM every_day WHERE qty > 0"""


def stockout_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's stockout date, actual or projected from recent demand, and its reorder deadline."""
    return inventory.project_stockouts(materialize_daily_units(spark, data_dir))


STOCKOUT_DATES_SQL = f"""{WITH_SALES},
ran_out AS (SELECT product_id, min(date) AS ran_out_on FROM every_day WHERE total_units >= 100 GROUP BY 1)
SELECT product_id, if(current_stock = 0, 'past', 'projected') AS kind, current_stock,
    coalesce(ran_out_on, last_day + ceil(30 * current_stock / nullif(window_units, 0))::INT) AS stockout_date,
    stockout_date - 7 AS order_by_date, order_by_date <= last_day AS overdue
FROM decisions JOIN spans USING (product_id) LEFT JOIN ran_out USING (product_id)
WHERE current_stock = 0 OR window_units > 0"""


def idle_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return idle stock, including catalogue products that never sold and are therefore missing from snapshots."""
    return inventory.idle(
        read_sold_items(spark, data_dir), PRODUCTS.read(spark, data_dir)
    )


IDLE_STOCK_SQL = f"""{WITH_SALES},
sold AS (
    SELECT product_id, count(*) AS total_units, max(date) AS last_sale_date,
        first(price ORDER BY purchase_ts DESC, price DESC) FILTER (price IS NOT NULL) AS last_price
    FROM units GROUP BY 1),
stocked AS (
    SELECT product_id, 100 - coalesce(total_units, 0) AS current_stock, last_sale_date,
        ((SELECT max(date) FROM units) - last_sale_date)::INT AS idle_days, last_price
    FROM sold FULL JOIN products USING (product_id))
SELECT *, (current_stock * last_price::DECIMAL(28, 2))::DECIMAL(28, 2) AS stock_value
FROM stocked WHERE current_stock > 0 AND coalesce(idle_days >= 30, true)"""
