"""Dashboard KPIs and prioritized restock lists for buyers."""

from pyspark.sql import DataFrame, SparkSession

from stocktide.operators import kpis
from stocktide.queries.common import (
    WITH_SALES,
    build_decisions_sql,
    read_catalog,
    read_daily_units,
    read_decisions,
    read_sold_items,
)

_ORDER_BY_URGENCY = "ORDER BY recommended_order_qty DESC, demand DESC, product_id"


def kpi_restock_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the low-stock product count, total order quantity and percentage of products that need restocking."""
    return kpis.summary(read_decisions(spark, data_dir))


_SUMMARY_KPIS = """count(*) AS products, count(*) FILTER (status = 'LOW_STOCK') AS low_stock_products,
    count(*) FILTER (recommended_order_qty > 0) AS need_restock_products,
    coalesce(sum(recommended_order_qty), 0)::BIGINT AS total_order_qty,
    100 * need_restock_products / nullif(count(*), 0) AS pct_need_restock"""

KPI_RESTOCK_SUMMARY_SQL = f"{WITH_SALES} SELECT {_SUMMARY_KPIS} FROM decisions"


def kpi_restock_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the summary KPIs as of each day with sales, to show whether restocking keeps up with sales."""
    return kpis.summary_history(read_daily_units(spark, data_dir))


KPI_RESTOCK_HISTORY_SQL = f"""{WITH_SALES}
SELECT date AS run_date, {_SUMMARY_KPIS}
FROM ({build_decisions_sql("SELECT * FROM every_day")}) GROUP BY 1 HAVING sum(qty) > 0"""


def kpi_status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of sold products across the four stock statuses."""
    return kpis.status_distribution(read_decisions(spark, data_dir))


KPI_STATUS_DISTRIBUTION_SQL = f"""{WITH_SALES}
SELECT status, count(*) AS products, sum(current_stock)::BIGINT AS units_in_stock,
    count(*) / (SELECT count(*) FROM decisions) AS share
FROM decisions GROUP BY status"""


def kpi_top_ten_restock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by recommended order quantity, with their category."""
    return kpis.top_urgent_products(
        read_decisions(spark, data_dir), read_catalog(spark, data_dir)
    )


KPI_TOP_TEN_RESTOCK_SQL = f"""{WITH_SALES}
SELECT row_number() OVER ({_ORDER_BY_URGENCY})::INT AS rank, product_id, category, recommended_order_qty,
    demand AS avg_daily_sales_30d, current_stock
FROM decisions JOIN categories USING (product_id) QUALIFY rank <= 10"""


def restock_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sold products by restock urgency to produce the buyers' full work list."""
    return kpis.rank_by_urgency(read_decisions(spark, data_dir))


RESTOCK_RANKED_SQL = f"""{WITH_SALES}
SELECT row_number() OVER ({_ORDER_BY_URGENCY}) AS rank, product_id, recommended_order_qty, demand AS avg_daily_sales_30d,
    status
FROM decisions"""


def restock_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate recent sales, stock status counts and order quantities by category."""
    return kpis.summarize_by_category(
        read_decisions(spark, data_dir), read_catalog(spark, data_dir)
    )


RESTOCK_BY_CATEGORY_SQL = f"""{WITH_SALES}
SELECT category, count(*) AS products, count(*) FILTER (status = 'LOW_STOCK') AS low_stock,
    count(*) FILTER (status = 'OVERSTOCK') AS overstock, count(*) FILTER (status = 'OK') AS ok,
    count(*) FILTER (status = 'NO_SALES') AS no_sales, sum(window_units)::BIGINT AS units_30d,
    sum(recommended_order_qty)::BIGINT AS total_order_qty
FROM decisions JOIN categories USING (product_id) GROUP BY category"""


def top_restock_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five products that most urgently need restocking in each category."""
    return kpis.top_urgent_per_category(
        read_decisions(spark, data_dir), read_catalog(spark, data_dir)
    )


TOP_RESTOCK_PER_CATEGORY_SQL = f"""{WITH_SALES}
SELECT category, row_number() OVER (PARTITION BY category {_ORDER_BY_URGENCY})::INT AS rank, product_id,
    recommended_order_qty, current_stock
FROM decisions JOIN categories USING (product_id) WHERE recommended_order_qty > 0 QUALIFY rank <= 5"""


def purchase_orders_by_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate recommendations into one draft purchase order per seller, since buyers order by seller."""
    return kpis.draft_purchase_orders(
        kpis.daily_prices(read_sold_items(spark, data_dir))
    )


PURCHASE_ORDERS_BY_SELLER_SQL = f"""{WITH_SALES},
latest AS (
    SELECT product_id, seller_id, price FROM units WHERE seller_id IS NOT NULL AND price > 0
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY purchase_ts DESC, price DESC, seller_id DESC) = 1)
SELECT seller_id, count(*) AS products, count(*) FILTER (current_stock = 0) AS sold_out_products,
    sum(recommended_order_qty)::BIGINT AS order_qty,
    sum(recommended_order_qty * price::DECIMAL(28, 2))::DECIMAL(28, 2) AS order_value
FROM decisions LEFT JOIN latest USING (product_id) WHERE recommended_order_qty > 0 GROUP BY 1"""


def revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate revenue lost to stockouts during the lead time per category, to show where to expedite orders."""
    return kpis.revenue_at_risk(
        kpis.daily_prices(read_sold_items(spark, data_dir)),
        read_catalog(spark, data_dir),
    )


REVENUE_AT_RISK_SQL = f"""{WITH_SALES},
recent AS (
    SELECT product_id, (100 * coalesce(sum(price) FILTER (price > 0), 0))::HUGEINT AS cents,
        greatest(count(*) FILTER (price > 0), 1) AS priced
    FROM units JOIN spans USING (product_id) WHERE date > last_day - 30 GROUP BY 1),
short AS (
    SELECT *, ceil(7 * window_units / 30)::BIGINT - current_stock AS missing
    FROM decisions JOIN recent USING (product_id) JOIN categories USING (product_id))
SELECT category, count(*) AS products, sum(missing)::BIGINT AS units_short,
    (sum(cents * missing // priced)::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 2) AS revenue_at_risk
FROM short WHERE missing > 0 GROUP BY 1"""
