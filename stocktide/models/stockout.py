"""Per-product stockout risk prediction."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.models.examples import (
    WINDOWS,
    Examples,
    examples,
    fit_predict,
    assemble_features,
)
from stocktide.policy import DEFAULT_POLICY, Policy


def _shortfall_z_score(stock: Column, window_days: int, horizon: int) -> Column:
    """Estimate by how many standard deviations demand at a window's sales rate would exceed ``stock``.

    This is a variance-stabilizing transform: twice the square root of a Poisson count has a variance near 1.
    """
    return 2 * (
        F.sqrt(F.col(f"units_{window_days}d") * horizon / window_days) - F.sqrt(stock)
    )


def stockout_risk(
    daily: DataFrame, cutoff: date, policy: Policy = DEFAULT_POLICY, horizon: int = 30
) -> DataFrame:
    """Predict the ``risk`` of a stockout within ``horizon`` days for every sold product still in stock at ``cutoff``.

    A logistic regression is trained on all earlier weeks whose horizon ended by the cutoff. ``sold_out`` is the
    actual outcome, included for comparison.
    """
    stock = policy.starting_stock - F.col("total_units")
    sold_out = F.col("units_ahead") >= stock
    in_stock = Examples(
        *(df.filter(stock > 0) for df in examples(daily, cutoff, horizon))
    )
    features = assemble_features(
        *(_shortfall_z_score(stock, days, horizon) for days in WINDOWS), F.log(stock)
    )
    scored = fit_predict(
        "binomial", in_stock, features, sold_out.cast("int")
    ).withColumnRenamed("prediction", "risk")
    return scored.select(
        "product_id", stock.alias("stock_at_cutoff"), "risk", sold_out.alias("sold_out")
    )
