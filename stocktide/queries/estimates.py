"""Approximate dashboard metrics. Tests check that they stay within error bounds of the exact values."""

from pyspark.sql import DataFrame, SparkSession

from stocktide.operators import sketches
from stocktide.queries.common import (
    WITH_SALES,
    read_catalog,
    read_decisions,
    read_sold_items,
)
from stocktide.sources.shop import ORDERS


def approx_active_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct product and order counts over the trailing 30 days for each day with sales."""
    return sketches.estimate_rolling_activity(read_sold_items(spark, data_dir))


def approx_stock_cover_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lower, median and upper quantiles of days of stock cover for each category's active products."""
    return sketches.estimate_stock_cover_quantiles(
        read_decisions(spark, data_dir), read_catalog(spark, data_dir)
    )


def approx_landing_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly quantiles of order landing delay, to size the lookback window for incremental runs."""
    return sketches.estimate_landing_delay_quantiles(ORDERS.read(spark, data_dir))


def approx_top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that account for at least 5% of their category's units sold in a month."""
    return sketches.find_top_sellers(
        read_sold_items(spark, data_dir), read_catalog(spark, data_dir)
    )


APPROX_TOP_SELLERS_SQL = f"""{WITH_SALES},
monthly AS (
    SELECT category, date_trunc('month', date)::DATE AS month, product_id, count(*) AS estimated_units
    FROM units JOIN categories USING (product_id) GROUP BY ALL)
SELECT *, sum(estimated_units) OVER (PARTITION BY category, month)::BIGINT AS group_units
FROM monthly QUALIFY 20 * estimated_units >= group_units"""
