"""Evaluate the models on post-cutoff holdout data and check that it does not leak into their predictions."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from stocktide import Policy
from stocktide.models.examples import examples
from stocktide.models.forecast import forecast_demand
from stocktide.models.segments import segment_products
from stocktide.models.stockout import stockout_risk
from stocktide.models.tuning import Costs, tune_parameters
from stocktide.operators.replay import ReorderRule
from stocktide.queries import models
from stocktide.queries.common import (
    WITH_SALES,
    read_daily_units,
    materialize_daily_units,
)
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.shops import make_daily_df

FORECAST_REFERENCE_SQL = f"""{WITH_SALES}
SELECT product_id, 7 * count(*) FILTER (DATE '2018-08-24' - date BETWEEN 0 AND 29) / 30 AS baseline_units,
    count(*) FILTER (date BETWEEN '2018-08-25' AND '2018-08-31') AS actual_units
FROM units GROUP BY 1 HAVING min(date) <= '2018-08-24'"""

STOCKOUT_REFERENCE_SQL = f"""{WITH_SALES}
SELECT product_id, 100 - count(*) FILTER (date <= '2018-08-01') AS stock_at_cutoff,
    count(*) FILTER (date <= '2018-08-31') >= 100 AS sold_out
FROM units GROUP BY 1 HAVING stock_at_cutoff BETWEEN 1 AND 99"""

SEGMENT_REFERENCE_SQL = f"""{WITH_SALES}
SELECT product_id, count(*) AS total_units, count(*) FILTER (last_day - date < 30) AS units_30d,
    min(last_day - date)::INT AS idle_days
FROM units JOIN spans USING (product_id) GROUP BY 1"""


def poisson_deviance(actual, forecast):
    forecast = np.maximum(forecast, 0.05)
    return 2 * np.sum(
        actual * np.log(np.maximum(actual, 1) / forecast) - actual + forecast
    )


@pytest.mark.parametrize(
    ("query", "learned", "in_range", "facts"),
    [
        (
            models.demand_forecast_model,
            "predicted_units",
            "BETWEEN 0 AND 1e6",
            FORECAST_REFERENCE_SQL,
        ),
        (models.stockout_risk_model, "risk", "BETWEEN 0 AND 1", STOCKOUT_REFERENCE_SQL),
        (models.demand_segments, "segment", "BETWEEN 0 AND 4", SEGMENT_REFERENCE_SQL),
    ],
    ids=["forecast", "stockout", "segments"],
)
def test_edge_cases_match_reference_sql_with_predictions_in_range(
    spark, odd_shop, query, learned, in_range, facts
):
    result_df = query(spark, odd_shop)
    assert_matches_sql(
        result_df.where(f"{learned} {in_range}").drop(learned), facts, odd_shop
    )


def test_forecast_beats_30_day_average_baseline(spark, large_shop):
    forecast_pdf = models.demand_forecast_model(spark, large_shop).toPandas()
    model_deviance = poisson_deviance(
        forecast_pdf.actual_units, forecast_pdf.predicted_units
    )
    baseline_deviance = poisson_deviance(
        forecast_pdf.actual_units, forecast_pdf.baseline_units
    )
    assert model_deviance <= 0.95 * baseline_deviance


@pytest.mark.parametrize("whole_shop", [False, True])
def test_forecast_is_robust_to_historical_sales_spike(spark, large_shop, whole_shop):
    daily_df = materialize_daily_units(spark, large_shop)
    product_col = (
        F.col("product_id")
        if whole_shop
        else F.lit(daily_df.select(F.min("product_id")).first()[0])
    )
    spike_df = daily_df.where("day(date) <= 15").select(
        F.lit(date(2018, 2, 7)), product_col, "qty_sold"
    )
    daily_with_spike_df = (
        daily_df.union(spike_df)
        .groupBy("date", "product_id")
        .agg(F.sum("qty_sold").alias("qty_sold"))
    )
    forecast_pdf = forecast_demand(daily_with_spike_df, date(2018, 8, 24)).toPandas()
    assert (
        len(forecast_pdf)
        == daily_with_spike_df.where("date <= '2018-08-24'")
        .select("product_id")
        .distinct()
        .count()
    )
    model_deviance = poisson_deviance(
        forecast_pdf.actual_units, forecast_pdf.predicted_units
    )
    assert model_deviance <= 0.95 * poisson_deviance(
        forecast_pdf.actual_units, forecast_pdf.baseline_units
    )


def test_stockout_risk_has_high_auc_and_beats_constant_baseline(spark, large_shop):
    risk_pdf = models.stockout_risk_model(spark, large_shop).toPandas()
    risk = risk_pdf.risk.to_numpy()
    sold_out = risk_pdf.sold_out.to_numpy()
    assert np.mean(risk[sold_out, None] > risk[~sold_out]) >= 0.98
    assert np.mean((risk - sold_out) ** 2) < 0.7 * np.var(sold_out)


@pytest.mark.parametrize(
    ("model", "learned"),
    [(forecast_demand, "predicted_units"), (stockout_risk, "risk")],
)
def test_sales_after_cutoff_do_not_leak_into_predictions(
    spark, medium_shop, model, learned
):
    daily_df = read_daily_units(spark, medium_shop)
    cutoff = date(2018, 7, 1)
    with_future, without_future = (
        dict(collect_sorted_rows(model(df, cutoff).select("product_id", learned)))
        for df in (daily_df, daily_df.where(F.col("date") <= cutoff))
    )
    assert with_future == pytest.approx(without_future, abs=1e-4)


def test_segments_converge_with_low_within_cluster_variance(spark, large_shop):
    segments_pdf = models.demand_segments(spark, large_shop).toPandas()
    features = np.log1p(
        segments_pdf[["total_units", "units_30d", "idle_days"]].to_numpy()
    )
    labels = segments_pdf.segment.to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == labels) >= 0.99
    assert ((features - centroids[labels]) ** 2).sum() <= 0.3 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()


def test_new_product_forecast_increases_with_sales_volume(spark, medium_shop):
    cutoff = date(2018, 8, 24)
    units_by_product = {"few": 5, "many": 500}
    new_sales_df = make_daily_df(
        spark,
        [
            (cutoff - timedelta(days_ago), product_id, units_by_product[product_id])
            for days_ago in (0, 1)
            for product_id in units_by_product
        ],
    )
    forecast_df = forecast_demand(
        read_daily_units(spark, medium_shop).union(new_sales_df), cutoff
    )
    predictions = dict(forecast_df.select("product_id", "predicted_units").collect())
    assert predictions["many"] > 10 * predictions["few"]


def test_training_examples_cover_all_weeks_since_first_sale_including_inactive_weeks(
    spark,
):
    cutoff = date(2018, 8, 24)
    daily_df = make_daily_df(
        spark, [(cutoff - timedelta(weeks=weeks_ago), "a", 1) for weeks_ago in (60, 30)]
    )
    training_df = examples(daily_df, cutoff, horizon=7).past
    week_counts_df = training_df.groupBy("total_units", "units_90d", "units_ahead").sum(
        "weeks"
    )
    assert collect_sorted_rows(week_counts_df) == [
        (1, 0, 0, 16),
        (1, 0, 1, 1),
        (1, 1, 0, 13),
        (2, 0, 0, 17),
        (2, 1, 0, 13),
    ]


def test_risk_model_fits_with_single_historical_stockout(spark, caplog):
    days = [date(2018, 1, 1) + timedelta(offset) for offset in range(90)]
    sales_patterns = [
        ("sold out", days[:40], 3),
        ("slow", days[::10], 1),
        ("fast", days[-25:], 3),
    ]
    daily_df = make_daily_df(
        spark,
        [
            (day, product_id, units)
            for product_id, sale_days, units in sales_patterns
            for day in sale_days
        ],
    )
    risks = dict(
        stockout_risk(daily_df, days[-1]).select("product_id", "risk").collect()
    )
    assert risks["fast"] > 0.5 > risks["slow"]
    assert "observed rate" not in caplog.text


def test_single_day_history_uses_smoothed_rates_and_logs_fallback(spark, caplog):
    day = date(2018, 1, 1)
    daily_df = make_daily_df(spark, [(day, "a", 30), (day, "b", 30)])
    assert [
        row.predicted_units for row in forecast_demand(daily_df, day).collect()
    ] == [7 * 30.5 / 30] * 2
    assert [row.risk for row in stockout_risk(daily_df, day).collect()] == [0.5, 0.5]
    assert caplog.text.count("using the observed rate") == 2
    assert [row.segment for row in segment_products(daily_df).collect()] == [0, 0]


def test_tuning_adds_safety_stock_only_for_intermittent_demand(spark):
    days = [date(2018, 1, 1) + timedelta(offset) for offset in range(300)]
    daily_df = make_daily_df(
        spark,
        [(day, "even", 2) for day in days]
        + [(day, "bursts", 30) for day in days[::15]],
    )
    catalog_df = daily_df.select(
        "product_id", F.col("product_id").alias("category")
    ).distinct()
    param_grid = [
        ReorderRule(30, safety_factor, 60) for safety_factor in (0.0, 1.2, 6.0)
    ]
    tuned_df = tune_parameters(daily_df, catalog_df, Policy(), param_grid, Costs())
    assert {row.category: float(row.safety_factor) for row in tuned_df.collect()} == {
        "even": 0.0,
        "bursts": 1.2,
    }


def test_tuned_parameters_reduce_holdout_cost(spark, large_shop):
    tuned_pdf = models.restock_parameter_tuning(spark, large_shop).toPandas()
    assert (tuned_pdf.search_cost <= tuned_pdf.default_search_cost).all()
    assert tuned_pdf.holdout_cost.sum() < tuned_pdf.default_holdout_cost.sum()
