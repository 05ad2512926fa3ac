"""Watermarks, incremental loads and audits of late-arriving data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktide.functions.times import date_literal, time_literal
from stocktide.mart.tables import WATERMARKS
from stocktide.mart.warehouse import Warehouse
from stocktide.operators import run_log
from stocktide.operators.quality import detect_fact_drift
from stocktide.operators.restock import DECISION_COLUMNS
from stocktide.operators.sales import filter_by_purchase_window
from stocktide.plans import incremental, watermarks
from stocktide.plans.stages import upsert_all
from stocktide.queries.common import (
    MEASURES,
    RUN_TS,
    WITH_SALES,
    build_decisions_sql,
    read_daily_sales,
    build_totals_sql,
)
from stocktide.sources.shop import JOB_RUNS, JOB_WATERMARKS, ORDERS, orders_and_items

_END_OF_JULY = datetime(2018, 7, 31, 13)
_MID_AUGUST = datetime(2018, 8, 15, 13)
_END_OF_AUGUST = datetime(2018, 8, 31, 13)
_LOOKBACK_RUNS = (
    datetime(2018, 8, 1),
    datetime(2018, 8, 12),
    datetime(2018, 8, 23),
    datetime(2018, 9, 3),
)

_INITIAL_WATERMARK = "TIMESTAMP '2016-01-01 00:00:00'"
_WATERMARK = f"coalesce((SELECT last_watermark_ts FROM etl_metadata WHERE job_name = 'restock_hourly'), {_INITIAL_WATERMARK})"


def _create_warehouse_with_watermarks(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    upsert_all(warehouse.mart, {WATERMARKS: JOB_WATERMARKS.read(spark, data_dir)})
    return warehouse


def watermark_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert an initial watermark for every job that lacks one, leaving existing watermarks unchanged."""
    mart = _create_warehouse_with_watermarks(spark, data_dir).mart
    return watermarks.seed_watermarks(mart, JOB_RUNS.read(spark, data_dir), RUN_TS)


WATERMARK_SEED_SQL = f"""
SELECT job_name, coalesce(last_watermark_ts, {_INITIAL_WATERMARK}) AS last_watermark_ts,
    coalesce(m.updated_at, TIMESTAMP '{RUN_TS}') AS updated_at, m.updated_at IS NULL AS seeded
FROM etl_metadata m FULL JOIN (SELECT job_name FROM etl_runs UNION SELECT 'restock_hourly') USING (job_name)"""


def watermark_advance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance each job's stored watermark to its latest successful run. Watermarks never move backward."""
    mart = _create_warehouse_with_watermarks(spark, data_dir).mart
    return watermarks.advance_watermarks(mart, JOB_RUNS.read(spark, data_dir), RUN_TS)


WATERMARK_ADVANCE_SQL = f"""
WITH jobs AS (
    SELECT job_name, updated_at, coalesce(last_watermark_ts, {_INITIAL_WATERMARK}) AS before, greatest(before, success) AS after
    FROM etl_metadata
    FULL JOIN (SELECT job_name, max(run_ts) FILTER (status = 'success') AS success FROM etl_runs GROUP BY 1)
    USING (job_name))
SELECT job_name, before AS previous_watermark_ts, after AS last_watermark_ts,
    if(after > before OR updated_at IS NULL, TIMESTAMP '{RUN_TS}', updated_at) AS updated_at, after > before AS advanced
FROM jobs"""


def incremental_orders(
    spark: SparkSession, data_dir: str, run_ts: datetime = _MID_AUGUST
) -> DataFrame:
    """Return orders placed after the restock job's watermark, up to and including ``run_ts``."""
    stored_watermark = watermarks.watermark_of(
        JOB_WATERMARKS.read(spark, data_dir), run_log.RESTOCK_JOB
    )
    window_start = stored_watermark or run_log.INITIAL_WATERMARK
    window_orders = filter_by_purchase_window(
        ORDERS.read(spark, data_dir), window_start, run_ts
    )
    return window_orders.drop("landed_at").withColumn(
        "window_start", time_literal(window_start)
    )


INCREMENTAL_ORDERS_SQL = f"""
SELECT order_id, order_status, order_purchase_timestamp, {_WATERMARK} AS window_start FROM shop_orders
WHERE order_purchase_timestamp > {_WATERMARK} AND order_purchase_timestamp <= TIMESTAMP '{_MID_AUGUST}'"""


def incremental_sales_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales fact table after two incremental loads, each reading only purchases after the watermark."""
    warehouse = _create_warehouse_with_watermarks(spark, data_dir)
    sources = orders_and_items(spark, data_dir)
    incremental.run_sales_increment(warehouse, *sources, _MID_AUGUST, run_no=1)
    return incremental.run_sales_increment(
        warehouse, *sources, _END_OF_AUGUST, run_no=2
    )


INCREMENTAL_SALES_DAILY_SQL = f"""{WITH_SALES},
taken AS (
    SELECT *, CASE WHEN purchase_ts <= {_WATERMARK} THEN 0 WHEN purchase_ts <= TIMESTAMP '{_MID_AUGUST}' THEN 1
        WHEN purchase_ts <= TIMESTAMP '{_END_OF_AUGUST}' THEN 2 END AS run_no
    FROM units)
SELECT date, product_id, {MEASURES}, max(run_no) AS last_run FROM taken WHERE run_no IS NOT NULL GROUP BY ALL"""


def incremental_restock_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return restock decisions after three incremental runs of the full hourly job, starting from empty tables."""
    warehouse = Warehouse.temporary(spark)
    sources = orders_and_items(spark, data_dir)
    for run_ts in (_END_OF_JULY, _MID_AUGUST, _END_OF_AUGUST):
        recommendations = incremental.run_restock_increment(warehouse, *sources, run_ts)
    return recommendations.select("product_id", *DECISION_COLUMNS)


INCREMENTAL_RESTOCK_RUN_SQL = f"""{WITH_SALES},
taken AS (SELECT * FROM units WHERE purchase_ts > {_INITIAL_WATERMARK} AND purchase_ts <= TIMESTAMP '{_END_OF_AUGUST}')
SELECT product_id, current_stock, reorder_point, recommended_order_qty, status FROM ({build_decisions_sql(build_totals_sql("taken"))})"""


def incremental_sales_lookback(
    spark: SparkSession, data_dir: str, lookback_days: int = 3
) -> DataFrame:
    """Return the sales fact table after four runs that each reprocess a lookback window for late-arriving rows."""
    warehouse = Warehouse.temporary(spark)
    sources = orders_and_items(spark, data_dir)
    for run_no, run_ts in enumerate(_LOOKBACK_RUNS, start=1):
        sales_fact = incremental.run_sales_lookback(
            warehouse, *sources, run_ts, run_no=run_no, lookback_days=lookback_days
        )
    return sales_fact


INCREMENTAL_SALES_LOOKBACK_SQL = f"""{WITH_SALES},
runs (last_run, first_day, run_day) AS (VALUES
    (1, DATE '-infinity', DATE '2018-08-01'), (2, DATE '2018-07-29', DATE '2018-08-12'),
    (3, DATE '2018-08-09', DATE '2018-08-23'), (4, DATE '2018-08-20', DATE '2018-09-03')),
built AS (
    SELECT * FROM units JOIN runs ON date >= first_day AND date < run_day
    QUALIFY last_run = max(last_run) OVER (PARTITION BY date))
SELECT date, product_id, {MEASURES}, last_run FROM built WHERE greatest(landed_at, order_landed_at) <= run_day
GROUP BY ALL"""


def sales_fact_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates left incomplete in the sales fact table because rows arrived after the lookback window."""
    stored_fact = incremental_sales_lookback(spark, data_dir)
    is_processed_date = F.col("date") < date_literal(_LOOKBACK_RUNS[-1].date())
    return detect_fact_drift(
        stored_fact, read_daily_sales(spark, data_dir).filter(is_processed_date)
    )


SALES_FACT_DRIFT_SQL = f"""{WITH_SALES}
SELECT date, count(*) AS products, sum(daily.qty_sold - coalesce(kept.qty_sold, 0))::BIGINT AS missing_units,
    (coalesce(sum(daily.revenue), 0) - coalesce(sum(kept.revenue), 0))::DECIMAL(28, 2) AS missing_revenue
FROM daily LEFT JOIN ({INCREMENTAL_SALES_LOOKBACK_SQL}) kept USING (date, product_id)
WHERE date < DATE '2018-09-03' AND daily.qty_sold IS DISTINCT FROM kept.qty_sold GROUP BY 1"""


def run_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize attempts, failures, recoveries and reported row counts per job and day."""
    return run_log.daily_health(JOB_RUNS.read(spark, data_dir))


RUN_HEALTH_DAILY_SQL = """
WITH marked AS (
    SELECT *, max(run_id) FILTER (status = 'success') OVER (PARTITION BY job_name, run_ts) AS winner FROM etl_runs)
SELECT job_name, run_ts::DATE AS run_date, count(*) AS attempts, count(*) FILTER (status = 'success') AS successes,
    count(*) FILTER (status = 'failed') AS failures,
    count(DISTINCT run_ts) FILTER (status = 'failed' AND winner IS NOT NULL) AS recovered_slots,
    count(DISTINCT run_ts) FILTER (winner IS NULL) AS open_slots,
    coalesce(sum(row_count) FILTER (run_id = winner), 0)::BIGINT AS rows_reported
FROM marked GROUP BY ALL"""


def late_orders_by_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late-arriving orders that hourly runs would miss for each lookback window length."""
    return run_log.count_missed_by_lookback(ORDERS.read(spark, data_dir))


_DATED_ORDERS = """
    SELECT DISTINCT order_id, order_purchase_timestamp AS purchased, landed_at FROM shop_orders
    WHERE order_purchase_timestamp IS NOT NULL"""

LATE_ORDERS_BY_LOOKBACK_SQL = f"""
SELECT lookback_hours, count(order_id) AS order_count,
    count(*) FILTER (landed_at > date_trunc('hour', purchased + to_hours(lookback_hours + 1) - to_microseconds(1)))
        AS missed_orders,
    missed_orders / nullif(order_count, 0) AS missed_share
FROM (SELECT unnest([0, 1, 6, 24, 72, 168, 720]) AS lookback_hours) LEFT JOIN ({_DATED_ORDERS}) ON true GROUP BY 1"""


def run_window_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders in each successful hourly run's window, and how many of them arrived after the run."""
    return run_log.audit_windows(
        ORDERS.read(spark, data_dir), JOB_RUNS.read(spark, data_dir)
    )


RUN_WINDOW_AUDIT_SQL = f"""
WITH windows AS (
    SELECT run_ts, lag(run_ts, 1, {_INITIAL_WATERMARK}) OVER (ORDER BY run_ts) AS window_start FROM etl_runs
    WHERE job_name = 'restock_hourly' AND status = 'success' AND run_ts > {_INITIAL_WATERMARK} GROUP BY run_ts)
SELECT run_ts, window_start, count(order_id) AS orders_due, count(*) FILTER (landed_at <= run_ts) AS orders_seen,
    count(*) FILTER (landed_at > run_ts) AS orders_missed
FROM windows LEFT JOIN ({_DATED_ORDERS}) ON purchased > window_start AND purchased <= run_ts GROUP BY ALL"""
