"""Point-in-time training examples, with no leakage from after the cutoff."""

import logging
from datetime import date
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktide.functions.numbers import total
from stocktide.functions.times import date_literal
from stocktide.operators.backtests import weekly_origins
from stocktide.sources.scratch import materialize

log = logging.getLogger(__name__)

WINDOWS = (7, 14, 30, 60, 90)
SELLING_WINDOWS = (30, 90)
_WINDOW_COLUMNS = (
    *(f"units_{days}d" for days in WINDOWS),
    *(f"selling_days_{days}d" for days in SELLING_WINDOWS),
)
# A week gets half weight if a single day accounts for this share of the shop-wide sales around it.
_SHOP_BURST_SHARE = 0.1
# The ridge penalty is scaled down by the weighted event count, so it only matters when there is little data.
_PRIOR_STRENGTH = 0.1


class Examples(NamedTuple):
    """Training and scoring rows with ``units_<w>d``, ``selling_days_<w>d``, ``total_units`` and ``units_ahead``.

    ``past`` is the training set, with a sample ``weight``. It covers every week since a product's first sale whose
    horizon ends by the cutoff. ``present`` is the scoring set, with one row per product sold by the cutoff; its
    ``units_ahead`` is for evaluation only and must never be a model input.
    """

    past: DataFrame
    present: DataFrame


def examples(daily: DataFrame, cutoff: date, horizon: int) -> Examples:
    """Build each product's demand features as of the cutoff and as of the same weekday in every earlier week."""
    daily = materialize(daily.select("date", "product_id", "qty_sold"), "daily-units")
    as_of = date_literal(cutoff)
    age = F.datediff(as_of, "date")
    scoring = daily.groupBy("product_id").agg(
        *(
            total("qty_sold", age.between(0, days - 1)).alias(f"units_{days}d")
            for days in WINDOWS
        ),
        *_count_selling_days(age),
        total("qty_sold", age.between(-horizon, -1)).alias("units_ahead"),
        total("qty_sold", age >= 0).alias("total_units"),
    )
    history = daily.filter(F.col("date") <= as_of)
    weeks = weekly_origins(
        history,
        cutoff,
        WINDOWS,
        horizon,
        *_count_selling_days(F.datediff("origin", "date")),
    )
    weeks = weeks.withColumn(
        "weeks_left", F.floor((F.datediff(as_of, "origin") - horizon) / 7)
    )
    training = _with_dormant_weeks(weeks.filter("total_units > 0 AND weeks_left >= 0"))
    training = training.join(
        _compute_burst_weights(history, cutoff, horizon), "origin", "left"
    )
    return Examples(
        training.withColumn("weight", F.expr("weeks * coalesce(calm, 1)")),
        scoring.filter("total_units > 0"),
    )


def decay_weight(ratio: Column) -> Column:
    """Return a smooth weight that is near 1 for a small ``ratio``, 0.5 at 1, and then decays quickly toward 0."""
    return 1 / (1 + F.pow(ratio, 4))


def assemble_features(*features: Column) -> Column:
    """Assemble numeric columns into the ``features`` vector that MLlib expects."""
    return array_to_vector(
        F.array(*(feature.cast("double") for feature in features))
    ).alias("features")


def fit_predict(
    family: str,
    data: Examples,
    features: Column,
    label: Column,
    fallback: Column | None = None,
) -> DataFrame:
    """Fit a Poisson or binomial ridge regression on ``data.past`` and return ``data.present`` with a ``prediction``.

    Examples with the same history are aggregated into one row with their weighted mean label and total weight. This
    gives the same model with far fewer rows per iteration, because most products sell very little. Fitting is skipped
    only if there are fewer than two distinct labels. A warning is then logged, and the prediction is a smoothed
    observed rate: the per-row ``fallback`` if given, otherwise the overall label rate.
    """
    weight = F.col("weight")
    aggregated = data.past.groupBy("total_units", *_WINDOW_COLUMNS).agg(
        (F.sum(weight * label) / F.sum(weight)).alias("label"),
        F.sum(weight).alias("weight"),
        F.min(label).alias("least"),
        F.max(label).alias("most"),
    )
    training = (
        materialize(aggregated, "examples")
        .select(features, "label", "weight", "least", "most")
        .persist()
    )
    try:
        summary = (
            total(weight),
            total(weight * F.col("label")),
            F.min("least") < F.max("most"),
        )
        total_weight, events, has_distinct_labels = training.select(*summary).first()
        if not has_distinct_labels:
            log.warning(
                "no %s model is fitted, as the past shows at most one outcome; using the observed rate",
                family,
            )
            rate = F.lit((events + 0.5) / (total_weight + 1))
            return data.present.withColumn(
                "prediction", rate if fallback is None else fallback
            )
        penalty = _PRIOR_STRENGTH / (events + 1)
        regression = GeneralizedLinearRegression(
            family=family, weightCol="weight", regParam=penalty, tol=1e-2
        )
        return regression.fit(training).transform(data.present.select("*", features))
    finally:
        training.unpersist()


def _count_selling_days(age: Column) -> list[Column]:
    return [
        F.count_if(age.between(0, days - 1)).alias(f"selling_days_{days}d")
        for days in SELLING_WINDOWS
    ]


def _with_dormant_weeks(weeks: DataFrame) -> DataFrame:
    """Fill in the weeks with no sales in any window or the horizon: one row per gap, with its length in ``weeks``."""
    next_weeks_left = F.lead("weeks_left", default=-1).over(
        Window.partitionBy("product_id").orderBy("origin")
    )
    active = F.struct(
        F.lit(1).alias("weeks"), "origin", *_WINDOW_COLUMNS, "units_ahead"
    )
    zeros = (F.lit(0).alias(name) for name in (*_WINDOW_COLUMNS, "units_ahead"))
    dormant = F.struct(
        F.expr("weeks_left - next_left - 1").alias("weeks"),
        F.lit(None).alias("origin"),
        *zeros,
    )
    filled = weeks.withColumn("next_left", next_weeks_left).select(
        "total_units", F.inline(F.array(active, dormant))
    )
    return filled.filter("weeks > 0")


def _compute_burst_weights(daily: DataFrame, cutoff: date, horizon: int) -> DataFrame:
    """Compute a ``calm`` weight that discounts origins near a one-day spike in shop sales, e.g. from duplicate files."""
    shop_sales = (
        daily.groupBy("date")
        .agg(F.sum("qty_sold").alias("qty_sold"))
        .withColumn("product_id", F.lit("all"))
    )
    peak_share = (F.max("qty_sold") / F.sum("qty_sold")).alias("share")
    weeks = weekly_origins(shop_sales, cutoff, WINDOWS, horizon, peak_share)
    # Safe to broadcast: there is at most one row per calendar week.
    return F.broadcast(
        weeks.select(
            "origin", decay_weight(F.col("share") / _SHOP_BURST_SHARE).alias("calm")
        )
    )
