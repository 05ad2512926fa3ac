"""Queries that run the streaming jobs until all available source files are processed."""

from pyspark.sql import DataFrame, SparkSession

from stocktide.mart.warehouse import Warehouse
from stocktide.operators.restock import DECISION_COLUMNS
from stocktide.queries.common import IS_SALE, WITH_SALES
from stocktide.queries.ingest import WITH_CSV
from stocktide.queries.statuses import LATEST_UPDATES
from stocktide.sources.shop import CSV_DROPS, ITEMS, ORDERS, UPDATES
from stocktide.streaming import ingest, matching, orders, sales
from stocktide.streaming.batches import arrivals


def stream_sales_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the mart's daily sales fact from a stream of orders."""
    mart = Warehouse.temporary(spark).mart
    return sales.keep_sales_fact(
        mart, arrivals(spark, ORDERS, data_dir), ITEMS.read(spark, data_dir)
    )


STREAM_SALES_DAILY_SQL = f"{WITH_SALES} SELECT * FROM daily"


def stream_restock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each product's restock decision from a stream of order items."""
    mart = Warehouse.temporary(spark).mart
    recommendations = sales.keep_restock(
        mart, ORDERS.read(spark, data_dir), arrivals(spark, ITEMS, data_dir)
    )
    return recommendations.select("product_id", *DECISION_COLUMNS)


STREAM_RESTOCK_SQL = f"""{WITH_SALES}
SELECT product_id, current_stock, reorder_point, recommended_order_qty, status FROM decisions"""


def stream_rolling_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate a stream of order items into demand per product over 30-day windows that slide by one day."""
    mart = Warehouse.temporary(spark).mart
    return sales.keep_demand_windows(
        mart, ORDERS.read(spark, data_dir), arrivals(spark, ITEMS, data_dir)
    )


STREAM_ROLLING_DEMAND_SQL = f"""{WITH_SALES}
SELECT product_id, window_end, count(*) AS units_30d, count(*) / 30 AS avg_daily_sales_30d
FROM (SELECT product_id, date + unnest(range(30))::INT AS window_end FROM units) GROUP BY ALL"""


def stream_stockout_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per product when its stock is depleted, processing items in arrival order."""
    mart = Warehouse.temporary(spark).mart
    items = arrivals(spark, ITEMS, data_dir, bytes_per_batch=None)
    return sales.raise_stockout_alerts(mart, ORDERS.read(spark, data_dir), items)


STREAM_STOCKOUT_ALERTS_SQL = f"""{WITH_SALES}
SELECT product_id, min(landed_at) AS alert_at, min(landed) AS units_at_alert
FROM (SELECT *, count(*) OVER (PARTITION BY product_id ORDER BY landed_at) AS landed FROM units)
WHERE landed >= 100 GROUP BY 1"""


def stream_order_item_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the item and order streams in arrival order, flagging items whose order did not land within 24 hours."""
    mart = Warehouse.temporary(spark).mart
    matching.match_items(
        mart,
        *(
            arrivals(spark, table, data_dir, bytes_per_batch=None)
            for table in (ORDERS, ITEMS)
        ),
    )
    return matching.flush_waiting_items(mart)


STREAM_ORDER_ITEM_MATCH_SQL = """
SELECT DISTINCT i.order_id, order_item_id, product_id, o.order_id IS NOT NULL AS matched, order_status,
    order_purchase_timestamp, (epoch_us(o.landed_at) - epoch_us(i.landed_at)) // 1000000 AS wait_seconds
FROM order_items i LEFT JOIN shop_orders o ON o.order_id = i.order_id
    AND o.landed_at BETWEEN i.landed_at - INTERVAL 24 HOUR AND i.landed_at + INTERVAL 24 HOUR"""


def stream_hourly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deduplicated streaming orders per purchase hour, reporting late arrivals separately."""
    return orders.count_hourly_orders(
        Warehouse.temporary(spark).mart, arrivals(spark, ORDERS, data_dir)
    )


STREAM_HOURLY_ORDERS_SQL = f"""
WITH placed AS (
    SELECT DISTINCT order_id, order_status,
        date_trunc('hour', order_purchase_timestamp + INTERVAL 1 HOUR - to_microseconds(1)) AS hour_end,
        landed_at > hour_end + INTERVAL 24 HOUR AS late
    FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL)
SELECT hour_end, count(*) FILTER (NOT late) AS on_time_orders,
    count(*) FILTER (NOT late AND {IS_SALE}) AS on_time_sales, count(*) FILTER (late) AS late_orders
FROM placed GROUP BY 1"""


def stream_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each order's latest status from a stream with duplicate and out-of-order updates."""
    return orders.track_order_statuses(
        Warehouse.temporary(spark).mart, arrivals(spark, UPDATES, data_dir)
    )


STREAM_ORDER_STATUS_SQL = f"""
SELECT order_id, order_status, changed_at, updates, {IS_SALE} AS is_sale FROM ({LATEST_UPDATES})"""


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each order file once as it lands and return the ledger of accepted and rejected line counts."""
    return ingest.ingest_order_files(
        Warehouse.temporary(spark).mart, arrivals(spark, CSV_DROPS, data_dir)
    )


STREAM_CSV_INGEST_SQL = f"""{WITH_CSV}
SELECT file_name, count(line) - count(reason) AS accepted, count(reason) AS rejected
FROM csv_drops LEFT JOIN judged USING (file_name) WHERE csv_drops.dataset = 'orders' GROUP BY 1"""
