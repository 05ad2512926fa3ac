"""Models for demand forecasts, stockout risk, segmentation and tuning. Tests evaluate them on held-out days."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stocktide.models.forecast import forecast_demand
from stocktide.models.segments import segment_products
from stocktide.models.stockout import stockout_risk
from stocktide.models.tuning import tune_parameters
from stocktide.queries.common import (
    read_catalog,
    read_daily_units,
    materialize_daily_units,
)


def demand_forecast_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2018, 8, 24)
) -> DataFrame:
    """Forecast each product's lead-time demand after the cutoff, alongside the moving-average baseline and actuals."""
    return forecast_demand(read_daily_units(spark, data_dir), cutoff)


def stockout_risk_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2018, 8, 1)
) -> DataFrame:
    """Predict each product's 30-day stockout probability, to warn earlier than the reorder point does."""
    return stockout_risk(read_daily_units(spark, data_dir), cutoff)


def demand_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products by volume, recent demand and recency, so that parameters can be set per segment."""
    return segment_products(materialize_daily_units(spark, data_dir))


def restock_parameter_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each category's window, safety factor and overstock threshold to balance lost sales and excess stock."""
    return tune_parameters(
        read_daily_units(spark, data_dir), read_catalog(spark, data_dir)
    )
