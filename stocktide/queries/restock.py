"""Current, historical and what-if restock decisions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stocktide.mart.tables import SALES_FACT
from stocktide.mart.warehouse import Warehouse
from stocktide.operators import restock, what_if
from stocktide.plans import stages
from stocktide.plans.corrections import backfill_restock_history
from stocktide.queries.common import (
    WITH_SALES,
    build_decisions_sql,
    round_half_up_sql,
    read_daily_sales,
    read_decisions,
    read_sold_units,
    materialize_daily_units,
    build_totals_as_of_sql,
    build_totals_sql,
)
from stocktide.sources.shop import SCENARIOS, SETTINGS


def _create_warehouse_with_inventory(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    warehouse.write(SALES_FACT, read_daily_sales(spark, data_dir))
    stages.store_inventory(warehouse)
    return warehouse


def _build_recommendation_sql(run_ts: str) -> str:
    return f"""{WITH_SALES}
SELECT TIMESTAMP '{run_ts}' AS run_date, run_date::DATE AS run_date_day, product_id,
    {round_half_up_sql("demand", 4)}::DOUBLE AS avg_daily_sales_30d, 7 AS lead_time_days, 0.3::DOUBLE AS safety_factor,
    safety_stock, reorder_point, current_stock, {round_half_up_sql("cover", 2)}::DOUBLE AS stock_days_left,
    recommended_order_qty, status, 100::BIGINT AS starting_stock, total_units AS cumulative_qty_sold
FROM ({build_decisions_sql(build_totals_as_of_sql(run_ts))})"""


def restock_recommendation(
    spark: SparkSession, data_dir: str, run_ts: str = "2026-01-17 03:10:00"
) -> DataFrame:
    """Compute, write and export the reorder point, order quantity and stock status for every sold product."""
    return stages.write_recommendations(
        _create_warehouse_with_inventory(spark, data_dir), run_ts, csv=True
    )


RESTOCK_RECOMMENDATION_SQL = _build_recommendation_sql("2026-01-17 03:10:00")


def restock_backdated(
    spark: SparkSession, data_dir: str, run_ts: str = "2018-06-15T00:30:00"
) -> DataFrame:
    """Write recommendations for a past run time, using the demand window as of that time but current stock."""
    return stages.write_recommendations(
        _create_warehouse_with_inventory(spark, data_dir), run_ts
    )


RESTOCK_BACKDATED_SQL = _build_recommendation_sql("2018-06-15 00:30:00")


def restock_history_backfill(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2018, 8, 1),
    end_date: date = date(2018, 8, 31),
) -> DataFrame:
    """Backfill point-in-time restock decisions for each day in a date range, excluding sales after that day."""
    return backfill_restock_history(
        Warehouse.temporary(spark),
        read_sold_units(spark, data_dir),
        start_date,
        end_date,
    )


_AUGUST_TOTALS = """
    SELECT run_date, product_id, sum(qty_sold) AS total_units,
        coalesce(sum(qty_sold) FILTER (date > run_date - 30), 0) AS window_units
    FROM daily JOIN (SELECT DATE '2018-08-01' + range::INT AS run_date FROM range(31)) ON date <= run_date
    GROUP BY ALL"""

RESTOCK_HISTORY_BACKFILL_SQL = f"""{WITH_SALES}
SELECT run_date, product_id, demand AS avg_daily_sales_30d, current_stock, reorder_point, recommended_order_qty, status
FROM ({build_decisions_sql(_AUGUST_TOTALS)})"""


def restock_status_changes(
    spark: SparkSession, data_dir: str, days_back: int = 7
) -> DataFrame:
    """Return products whose stock status differs from ``days_back`` days earlier, so buyers see only changes."""
    daily_units = materialize_daily_units(spark, data_dir)
    return restock.find_status_changes(daily_units, days_back=days_back)


RESTOCK_STATUS_CHANGES_SQL = f"""{WITH_SALES},
earlier AS ({build_decisions_sql("SELECT * FROM every_day WHERE date = last_day - 7")})
SELECT product_id, coalesce(earlier.status, 'NEW') AS old_status, d.status AS new_status, d.current_stock,
    d.recommended_order_qty
FROM decisions d LEFT JOIN earlier USING (product_id) WHERE earlier.status IS DISTINCT FROM d.status"""


def low_stock_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's periods of consecutive low-stock days across the full history."""
    return restock.find_low_stock_periods(materialize_daily_units(spark, data_dir))


LOW_STOCK_EPISODES_SQL = f"""{WITH_SALES},
low_days AS (
    SELECT *, date - row_number() OVER (PARTITION BY product_id ORDER BY date)::INT AS episode
    FROM ({build_decisions_sql("SELECT * FROM every_day")}) WHERE status = 'LOW_STOCK')
SELECT product_id, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS days,
    sum(qty)::BIGINT AS units_sold, bool_or(date = last_day) AS ongoing
FROM low_days GROUP BY product_id, episode"""


def restock_scenario_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stock status distribution and order quantities for each planner-defined scenario."""
    return what_if.run_scenario_sweep(
        materialize_daily_units(spark, data_dir), SCENARIOS.read(spark, data_dir)
    )


_PARAMETER_OVERRIDES = {
    "stock": "coalesce(starting_stock, 100)",
    "lead": "coalesce(lead_time_days, 7)",
    "factor": "coalesce(safety_factor, 0.3)",
}
_SCENARIO_TOTALS = """
    SELECT s.*, product_id, sum(qty_sold) AS total_units,
        coalesce(sum(qty_sold) FILTER (last_day - date < days), 0) AS window_units
    FROM daily JOIN spans USING (product_id)
    JOIN (SELECT *, coalesce(rolling_days, 30) AS days FROM restock_scenarios) s ON days >= 1
    GROUP BY ALL"""

RESTOCK_SCENARIO_SWEEP_SQL = f"""{WITH_SALES}
SELECT scenario_id, status, count(*) AS products, sum(recommended_order_qty)::BIGINT AS total_order_qty
FROM ({build_decisions_sql(_SCENARIO_TOTALS, days="days", threshold="coalesce(overstock_threshold_days, 60)", **_PARAMETER_OVERRIDES)})
GROUP BY ALL"""


def restock_with_product_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute restock decisions with any per-product overrides of starting stock, lead time and safety factor."""
    return what_if.compute_decisions_with_overrides(
        materialize_daily_units(spark, data_dir), SETTINGS.read(spark, data_dir)
    )


RESTOCK_WITH_PRODUCT_SETTINGS_SQL = f"""{WITH_SALES},
in_force AS (
    SELECT * FROM product_settings WHERE valid_from <= (SELECT max(date) FROM units)
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY valid_from DESC, setting_id DESC) = 1)
SELECT product_id, setting_id, current_stock, reorder_point, recommended_order_qty, status
FROM ({build_decisions_sql(f"SELECT * FROM ({build_totals_sql('units')}) LEFT JOIN in_force USING (product_id)", **_PARAMETER_OVERRIDES)})"""


def restock_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the implemented restock rules with the simpler documented rules."""
    return what_if.compare_restock_rules(read_decisions(spark, data_dir))


RESTOCK_RULE_COMPARISON_SQL = f"""{WITH_SALES}
SELECT status, CASE WHEN cover < 7 THEN 'LOW_STOCK' WHEN cover > 60 THEN 'OVERSTOCK' ELSE 'OK' END AS documented_status,
    count(*) AS products, sum(recommended_order_qty)::BIGINT AS order_qty,
    sum(greatest(ceil(demand * 7 + ceil(demand * 0.3::DOUBLE)) - current_stock, 0))::BIGINT AS documented_order_qty
FROM decisions GROUP BY ALL"""


def restock_service_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size safety stock for a 95% service level from each product's demand variability.

    Includes the results of the flat safety factor for comparison.
    """
    return what_if.compute_service_level_orders(
        materialize_daily_units(spark, data_dir)
    )


RESTOCK_SERVICE_LEVEL_SQL = f"""{WITH_SALES},
days AS (SELECT product_id, last_day - unnest(range(30))::INT AS date FROM spans),
swings AS (
    SELECT product_id, stddev_pop(coalesce(qty_sold, 0)) AS daily_sd
    FROM days LEFT JOIN daily USING (product_id, date) GROUP BY 1)
SELECT product_id, daily_sd, safety_stock, recommended_order_qty,
    ceil(daily_sd * 1.6448536269514722 * sqrt(7))::BIGINT AS service_safety_stock,
    greatest(ceil(demand * 7 + service_safety_stock) - current_stock, 0)::BIGINT AS service_order_qty
FROM decisions JOIN swings USING (product_id) WHERE window_units > 0"""
