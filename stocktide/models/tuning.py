"""Grid search for the restock parameters that best trade off lost sales against excess inventory."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.functions.numbers import total
from stocktide.operators.catalog import with_category
from stocktide.operators.replay import ReorderRule, replay
from stocktide.policy import DEFAULT_POLICY, Policy
from stocktide.sources.scratch import materialize

# Every combination of these window lengths, safety factors and overstock thresholds.
DEFAULT_GRID = tuple(
    ReorderRule(*values)
    for values in product((14, 30, 60, 90), (0.0, 0.3, 1.0, 2.0, 4.0), (30, 60, 180))
)


@dataclass(frozen=True)
class Costs:
    """Lost-sale and clearance costs, as multiples of the cost of holding one unit for one day."""

    lost_sale: int = 120
    cleared_unit: int = 40

    def of_outcome(self, prefix: str = "") -> Column:
        unit_days, lost, cleared = (
            F.col(prefix + name)
            for name in ("unit_days", "lost_units", "cleared_units")
        )
        return unit_days + self.lost_sale * lost + self.cleared_unit * cleared


def tune_parameters(
    daily: DataFrame,
    catalog: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    grid: Sequence[ReorderRule] = DEFAULT_GRID,
    costs: Costs = Costs(),
    holdout_days: int = 90,
) -> DataFrame:
    """Find each category's lowest-cost window length, safety factor and overstock threshold, and compare to ``policy``.

    Every candidate is replayed over every product's history. Stock above the overstock threshold is cleared, so both
    high and low thresholds have a cost. The last ``holdout_days`` are excluded from selection; the ``holdout``
    columns report the selected rule's performance on those days. Ties go to the policy's current rule.
    """
    current_rule = ReorderRule(
        policy.rolling_days, policy.safety_factor, policy.overstock_threshold_days
    )
    rules = list(dict.fromkeys([current_rule, *grid]))
    daily = materialize(
        with_category(daily.select("date", "product_id", "qty_sold"), catalog),
        "categorized-sales",
    )
    outcomes = replay(
        daily, rules, policy, holdout_days, keys=("product_id", "category")
    )
    scored = outcomes.groupBy("category", "rule").agg(
        F.count("*").alias("products"),
        total(costs.of_outcome("earlier_")).alias("search_cost"),
        total(costs.of_outcome() - costs.of_outcome("earlier_")).alias("holdout_cost"),
        total(F.col("lost_units") - F.col("earlier_lost_units")).alias(
            "holdout_lost_units"
        ),
    )
    score = F.struct("search_cost", "rule", "holdout_cost", "holdout_lost_units")
    selected = scored.groupBy("category").agg(
        F.max("products").alias("products"),
        F.min(score).alias("best"),
        F.min_by(score, "rule").alias("current"),
    )
    best_index = F.col("best.rule")
    windows, factors, thresholds = (
        F.lit([float(value) for value in values])[best_index] for values in zip(*rules)
    )
    metrics = ("search_cost", "holdout_cost", "holdout_lost_units")
    return selected.select(
        "category",
        "products",
        windows.cast("int").alias("rolling_days"),
        factors.cast("decimal(5,2)").alias("safety_factor"),
        thresholds.try_cast("int").alias("overstock_threshold_days"),
        *(F.col(f"best.{name}") for name in metrics),
        *(F.col(f"current.{name}").alias(f"default_{name}") for name in metrics),
    )
