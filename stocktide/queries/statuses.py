"""Queries for order status updates received after the export and their effect on historical sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktide.functions.rules import is_sale
from stocktide.mart.tables import SALES_FACT
from stocktide.mart.warehouse import Warehouse
from stocktide.operators import order_status, restock, sales, what_if
from stocktide.plans import corrections
from stocktide.queries.common import (
    MEASURES,
    WITH_SALES,
    build_decisions_sql,
    read_daily_sales,
    build_totals_sql,
    build_sold_units_sql,
)
from stocktide.sources.scratch import materialize
from stocktide.sources.shop import ORDERS, UPDATES, orders_and_items

USABLE_UPDATES = """
    SELECT DISTINCT order_id, order_status, changed_at, update_id FROM order_updates
    WHERE order_id IS NOT NULL AND order_status IS NOT NULL AND changed_at IS NOT NULL"""

LATEST_UPDATES = f"""
    SELECT *, count(*) OVER (PARTITION BY order_id) AS updates FROM ({USABLE_UPDATES})
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1"""


def orders_current_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the status change feed into the stored orders and return the result."""
    orders = ORDERS.read(spark, data_dir)
    updates = UPDATES.read(spark, data_dir)
    return corrections.apply_status_feed(Warehouse.temporary(spark), orders, updates)


ORDERS_CURRENT_STATUS_SQL = f"""
SELECT DISTINCT order_id, order_purchase_timestamp, o.order_status AS exported_status,
    coalesce(u.order_status, o.order_status) AS order_status, changed_at, update_id
FROM shop_orders o LEFT JOIN ({LATEST_UPDATES}) u USING (order_id)"""


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each order's status history with validity ranges (SCD Type 2) so that past runs can be audited."""
    orders = ORDERS.read(spark, data_dir)
    updates = UPDATES.read(spark, data_dir)
    return corrections.write_status_history(Warehouse.temporary(spark), orders, updates)


ORDER_STATUS_HISTORY_SQL = f"""
WITH steps (order_id, order_status, valid_from, update_id, is_update) AS (
    SELECT order_id, order_status, order_purchase_timestamp, 0, false FROM shop_orders
    UNION SELECT *, true FROM ({USABLE_UPDATES}) SEMI JOIN shop_orders USING (order_id)),
opening AS (
    SELECT * FROM steps WINDOW turns AS (PARTITION BY order_id ORDER BY is_update, valid_from, update_id)
    QUALIFY NOT is_update OR order_status IS DISTINCT FROM lag(order_status) OVER turns)
SELECT order_id, row_number() OVER turns::INT AS version, order_status, valid_from,
    lead(valid_from) OVER turns AS valid_to
FROM opening WINDOW turns AS (PARTITION BY order_id ORDER BY is_update, valid_from, update_id)"""


def sales_daily_restated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate the sales fact for later status changes and return the inserted, updated and deleted keys."""
    warehouse = Warehouse.temporary(spark)
    with warehouse.mart.load() as load:
        load.replace(SALES_FACT, read_daily_sales(spark, data_dir))
    return corrections.restate_sales(
        warehouse, *orders_and_items(spark, data_dir), UPDATES.read(spark, data_dir)
    )


_WITH_RESTATED = f"""{WITH_SALES},
current_orders AS (
    SELECT o.* REPLACE (coalesce(u.order_status, o.order_status) AS order_status)
    FROM shop_orders o LEFT JOIN ({LATEST_UPDATES}) u USING (order_id)),
current_units AS ({build_sold_units_sql("current_orders", "order_items")}),
restated AS (SELECT date, product_id, {MEASURES} FROM current_units GROUP BY ALL)"""

SALES_DAILY_RESTATED_SQL = f"""{_WITH_RESTATED}
SELECT date, product_id,
    CASE WHEN o.qty_sold IS NULL THEN 'insert' WHEN n.qty_sold IS NULL THEN 'delete' ELSE 'update' END AS change_type,
    coalesce(o.qty_sold, 0) AS old_qty, coalesce(n.qty_sold, 0) AS new_qty, o.revenue AS old_revenue,
    n.revenue AS new_revenue
FROM daily o FULL JOIN restated n USING (date, product_id)
WHERE o.qty_sold IS DISTINCT FROM n.qty_sold OR o.revenue IS DISTINCT FROM n.revenue"""


def restock_after_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the restock decisions that change after applying later cancellations and approvals."""
    orders, items = orders_and_items(spark, data_dir)
    latest_updates = materialize(
        order_status.latest_updates(UPDATES.read(spark, data_dir)), "latest-updates"
    )
    current_orders = order_status.with_current_status(
        orders.withColumn("was_sale", is_sale()), latest_updates
    )
    old_and_new_units = sales.daily_units_by_conditions(
        current_orders, items, F.col("was_sale"), is_sale()
    )
    return what_if.diff_decisions(*map(restock.decisions, old_and_new_units))


RESTOCK_AFTER_STATUS_CHANGES_SQL = f"""{_WITH_RESTATED}
SELECT product_id, o.status AS old_status, coalesce(o.recommended_order_qty, 0) AS old_order_qty,
    n.status AS new_status, coalesce(n.recommended_order_qty, 0) AS new_order_qty
FROM decisions o FULL JOIN ({build_decisions_sql(build_totals_sql("current_units"))}) n USING (product_id)
WHERE old_status IS DISTINCT FROM new_status OR old_order_qty <> new_order_qty"""
