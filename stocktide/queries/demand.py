"""Demand analysis and backtests of the restock rules."""

from pyspark.sql import DataFrame, SparkSession

from stocktide.operators import backtests, demand, replay
from stocktide.queries.common import (
    WITH_SALES,
    build_decisions_sql,
    read_catalog,
    read_daily_units,
    materialize_daily_units,
)

_PRODUCT_DATE_WINDOW = "PARTITION BY product_id ORDER BY date"
_NEXT_WEEK_UNITS = (
    f"sum(qty) OVER ({_PRODUCT_DATE_WINDOW} ROWS BETWEEN 1 FOLLOWING AND 7 FOLLOWING)"
)
_IS_BACKTEST_DAY = "isodow(date) = 7 AND date <= last_day - 7"


def rolling_avg_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's trailing 30-day average sales for every day it sold."""
    return demand.rolling_average(read_daily_units(spark, data_dir))


ROLLING_AVG_30D_SQL = f"""{WITH_SALES}
SELECT product_id, date, qty AS qty_sold, window_units AS units_30d, window_units / 30 AS avg_daily_sales_30d
FROM every_day WHERE qty > 0"""


def demand_pattern_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify demand as smooth, erratic, intermittent or lumpy, to show where an average is reliable."""
    return demand.classify_demand_patterns(materialize_daily_units(spark, data_dir))


DEMAND_PATTERN_CLASSES_SQL = f"""{WITH_SALES},
sums AS (
    SELECT product_id, count(*) AS selling_days, max(last_day - first_day + 1) AS span,
        sum(qty_sold) * sum(qty_sold) AS squared, count(*) * sum(qty_sold * qty_sold) - squared AS spread
    FROM daily JOIN spans USING (product_id) GROUP BY 1)
SELECT product_id, selling_days, span / selling_days AS mean_interval, spread / squared AS cv2,
    CASE WHEN 100 * span < 132 * selling_days THEN if(100 * spread < 49 * squared, 'smooth', 'erratic')
        ELSE if(100 * spread < 49 * squared, 'intermittent', 'lumpy') END AS pattern
FROM sums"""


def demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's demand trend, to show where the trailing average lags actual demand."""
    return demand.compute_trend(materialize_daily_units(spark, data_dir))


DEMAND_TREND_SQL = f"""{WITH_SALES},
days AS (SELECT product_id, last_day, unnest(range(60))::INT AS age FROM spans),
series AS (
    SELECT days.product_id, age, coalesce(qty_sold, 0) AS qty
    FROM days LEFT JOIN daily ON daily.product_id = days.product_id AND date = last_day - age)
SELECT product_id, sum(qty) FILTER (age < 30)::BIGINT AS units_last_30d,
    sum(qty) FILTER (age >= 30)::BIGINT AS units_prior_30d,
    (units_last_30d - units_prior_30d) / nullif(units_prior_30d, 0) AS growth, regr_slope(qty, -age) AS slope
FROM series GROUP BY 1 HAVING sum(qty) > 0"""


def demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect single-day demand spikes, which inflate the average and subsequent order quantities."""
    return demand.detect_spikes(read_daily_units(spark, data_dir))


DEMAND_SPIKES_SQL = f"""{WITH_SALES},
baselines AS (
    SELECT *, coalesce(sum(qty) OVER before, 0) AS sold,
        30 * coalesce(sum(qty * qty) OVER before, 0) - sold * sold AS spread
    FROM every_day WINDOW before AS ({_PRODUCT_DATE_WINDOW} ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING))
SELECT product_id, date, qty AS qty_sold, sold / 30 AS baseline_avg, sqrt(spread) / 30 AS baseline_sd
FROM baselines WHERE qty >= 5 AND 30 * qty - sold > 3 * sqrt(spread)"""


def demand_exponential_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily demand with exponential smoothing, which reacts faster than the 30-day average."""
    return demand.exponential_smoothing(materialize_daily_units(spark, data_dir))


def _build_smoothing_sql(column: str) -> str:
    return f"list_reduce(list({column}::DOUBLE ORDER BY date), lambda level, latest: 0.1 * latest + 0.9 * level)"


DEMAND_EXPONENTIAL_SMOOTHING_SQL = f"""{WITH_SALES},
levels AS (SELECT product_id, count(*)::INT AS days, {_build_smoothing_sql("qty")} AS final_level FROM every_day GROUP BY 1)
SELECT product_id, days, if(final_level < 1e-9, 0, final_level) AS smoothed_daily_sales,
    7 * smoothed_daily_sales AS lead_time_demand
FROM levels"""


def demand_croston(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast intermittent daily demand with Croston's method, using smoothed demand sizes and intervals."""
    return demand.croston_forecast(read_daily_units(spark, data_dir))


DEMAND_CROSTON_SQL = f"""{WITH_SALES},
gaps AS (SELECT *, date - lag(date) OVER ({_PRODUCT_DATE_WINDOW}) AS gap FROM daily)
SELECT product_id, count(*) + 1 AS selling_days, {_build_smoothing_sql("qty_sold")} AS smoothed_size,
    {_build_smoothing_sql("gap")} AS smoothed_gap, smoothed_size / smoothed_gap AS daily_forecast
FROM gaps WHERE gap IS NOT NULL GROUP BY 1"""


def rolling_window_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rolling window lengths by lead-time demand forecast error, backtested on each historical Sunday."""
    return backtests.compute_window_errors(materialize_daily_units(spark, data_dir))


ROLLING_WINDOW_BACKTEST_SQL = f"""{WITH_SALES},
sundays AS (SELECT *, {_NEXT_WEEK_UNITS} AS actual FROM every_day QUALIFY {_IS_BACKTEST_DAY}),
trials AS (
    SELECT window_days, actual, 7 * (t.total_units - coalesce(earlier.total_units, 0)) / window_days AS forecast
    FROM (SELECT *, unnest([7, 14, 30, 60, 90]) AS window_days FROM sundays) t
    LEFT JOIN every_day earlier ON earlier.product_id = t.product_id AND earlier.date = t.date - window_days)
SELECT window_days, count(*) AS trials, sum(actual)::BIGINT AS actual_units, sum(forecast) AS forecast_units,
    avg(abs(forecast - actual)) AS mean_abs_error
FROM trials GROUP BY 1"""


def safety_factor_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the smallest safety factor per category that would have covered lead-time demand 95% of the time."""
    return backtests.calibrate_safety_factor(
        materialize_daily_units(spark, data_dir), read_catalog(spark, data_dir)
    )


SAFETY_FACTOR_CALIBRATION_SQL = f"""{WITH_SALES},
sundays AS (SELECT *, {_NEXT_WEEK_UNITS} AS actual FROM every_day QUALIFY {_IS_BACKTEST_DAY} AND window_units > 0),
tried AS ({build_decisions_sql("SELECT *, unnest(range(101)) AS k FROM sundays", factor="k / 10")}),
coverage AS (
    SELECT category, k, count(*) AS tries, count(*) FILTER (actual <= reorder_point) AS covered
    FROM tried JOIN categories USING (product_id) GROUP BY ALL)
SELECT category, max(tries) AS trials, max(covered / tries) FILTER (k = 3) AS default_coverage,
    (min(k) FILTER (100 * covered >= 95 * tries) * 0.1)::DECIMAL(5, 2) AS safety_factor
FROM coverage GROUP BY 1"""


def reorder_policy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the reorder policy to measure lost sales, with deliveries arriving after the lead time."""
    return replay.policy_backtest(materialize_daily_units(spark, data_dir))


REORDER_POLICY_BACKTEST_SQL = f"""{WITH_SALES},
days AS MATERIALIZED ({build_decisions_sql("SELECT * FROM every_day")}),
replayed AS (
    SELECT product_id, first_day - 1 AS date, 0::BIGINT AS lost, 100::BIGINT AS stock, 0::BIGINT AS ordered,
        [0, 0, 0, 0, 0, 0, 0]::BIGINT[] AS due
    FROM spans
    UNION ALL
    SELECT d.product_id, d.date, greatest(qty - r.stock - r.due[1], 0),
        greatest(r.stock + r.due[1] - qty, 0) AS closing,
        greatest(reorder_point - closing - list_sum(r.due[2:]), 0)::BIGINT AS placed, list_append(r.due[2:], placed)
    FROM replayed r JOIN days d ON d.product_id = r.product_id AND d.date = r.date + 1)
SELECT product_id, sum(lost)::BIGINT AS lost_units, count(*) FILTER (lost > 0) AS stockout_days,
    count(*) FILTER (ordered > 0) AS orders_placed, sum(ordered)::BIGINT AS units_ordered,
    arg_max(stock, date) AS on_hand, arg_max(list_sum(due), date)::BIGINT AS on_order
FROM replayed GROUP BY 1"""
