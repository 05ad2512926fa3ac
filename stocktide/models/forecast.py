"""Per-product lead-time demand forecasting."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.models.examples import (
    SELLING_WINDOWS,
    WINDOWS,
    Examples,
    examples,
    decay_weight,
    fit_predict,
    assemble_features,
)
from stocktide.policy import DEFAULT_POLICY, Policy

# Added to a count before the log transform. Using two lets the model rely more on large counts than on small ones.
_PSEUDO_COUNTS = (0.5, 8.0)
# An example gets half weight if its trailing and actual demand differ by this factor plus this many units.
_BURST_FACTOR, _BURST_UNITS = 5, 20


def _build_features() -> Column:
    counts = [F.col(f"units_{days}d") for days in WINDOWS] + [F.col("total_units")]
    # Many units on few days indicate a bulk order, which is less predictive than the same volume sold steadily.
    frequency = [
        F.log(F.col(f"selling_days_{days}d") + 0.5) for days in SELLING_WINDOWS
    ]
    # A new product's history covers only part of a window, so the window's average understates its sales rate.
    is_new = [F.col(f"units_{days}d") == F.col("total_units") for days in WINDOWS[:3]]
    return assemble_features(
        *(F.log(count + offset) for count in counts for offset in _PSEUDO_COUNTS),
        *frequency,
        *is_new,
    )


def _outlier_weight(lead_time: int) -> Column:
    """Return a sample weight that stops a one-day spike, before or after the origin, from dominating the fit."""
    baseline_30d, baseline_90d = (
        lead_time * F.col(f"units_{days}d") / days for days in (30, 90)
    )
    high = F.greatest("units_ahead", baseline_30d, baseline_90d)
    low = F.least("units_ahead", baseline_30d)
    return decay_weight(high / (_BURST_UNITS + _BURST_FACTOR * low))


def forecast_demand(
    daily: DataFrame, cutoff: date, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Forecast ``predicted_units`` over the lead time after ``cutoff`` for every product sold by then.

    A single Poisson regression is trained across all products and earlier weeks, using only actual sales through the
    cutoff. ``baseline_units``, from the 30-day average, and ``actual_units`` are included for comparison.
    """
    lead_time = policy.lead_time_days
    training, scoring = examples(daily, cutoff, lead_time)
    weighted = Examples(
        training.withColumn("weight", F.col("weight") * _outlier_weight(lead_time)),
        scoring,
    )
    smoothed_baseline = lead_time * (F.col("units_30d") + 0.5) / 30
    return fit_predict(
        "poisson", weighted, _build_features(), F.col("units_ahead"), smoothed_baseline
    ).select(
        "product_id",
        F.col("prediction").alias("predicted_units"),
        (lead_time * F.col("units_30d") / 30).alias("baseline_units"),
        F.col("units_ahead").alias("actual_units"),
    )
