"""Backtesting of reorder rules against historical sales.

Each day, deliveries arrive, demand is either fulfilled from stock or lost, and the inventory position (on hand plus
on order) is replenished to the reorder point. On a day without sales the reorder point cannot rise and the position
does not fall, so no order is placed. Only days with sales need to be simulated.

Each day depends on the previous day's state, which window functions cannot express. Spark therefore collects each
product's sales history, with at most one entry per day, and NumPy vectorizes the simulation over products and rules.
"""

import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.operators.sales import last_sale_date
from stocktide.policy import DEFAULT_POLICY, Policy

# Pickle this module by value so executors need NumPy and Arrow installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_OUTCOMES = (
    "demand_units",
    "lost_units",
    "stockout_days",
    "orders_placed",
    "units_ordered",
    "cleared_units",
    "unit_days",
    "on_hand",
    "on_order",
    "earlier_lost_units",
    "earlier_cleared_units",
    "earlier_unit_days",
)


class ReorderRule(NamedTuple):
    """Parameters of a reorder rule.

    If ``clear_above_days`` is set, stock exceeding both that many days of demand and the reorder point is cleared
    at the end of each day with sales. Cleared stock is returned or marked down and no longer counts as on hand.
    """

    rolling_days: int
    safety_factor: float
    clear_above_days: float = np.inf


def replay(
    daily: DataFrame,
    rules: Sequence[ReorderRule],
    policy: Policy = DEFAULT_POLICY,
    holdout_days: int = 0,
    keys: Sequence[str] = ("product_id",),
) -> DataFrame:
    """Simulate each product under each rule, from its first sale through the last sale date.

    Each row has the product's ``keys``, the ``rule`` index, the final ``on_hand`` and ``on_order``, and totals:
    ``demand_units``, ``lost_units``, ``stockout_days``, ``orders_placed``, ``units_ordered``, ``cleared_units``,
    and ``unit_days`` (closing stock summed over all days). The ``earlier_`` totals exclude the last
    ``holdout_days``, so a single replay supports both rule selection and holdout evaluation.
    """
    day_offset = F.datediff("date", last_sale_date(daily))
    sale = F.struct(day_offset.alias("day"), F.col("qty_sold").alias("units"))
    histories = daily.repartition("product_id").groupBy(*keys)
    histories = histories.agg(F.sort_array(F.collect_list(sale)).alias("sales"))
    starting_stock = policy.starting_stock
    lead_time = policy.lead_time_days

    def replay_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            days, units = (
                values.to_numpy().astype(np.int64)
                for values in batch["sales"].flatten().flatten()
            )
            lengths = batch["sales"].value_lengths().to_numpy()
            outcomes = replay_histories(
                lengths, days, units, rules, starting_stock, lead_time, holdout_days
            )
            for rule_idx in range(len(rules)):
                key_columns = {key: batch[key] for key in keys} | {
                    "rule": np.full(len(lengths), rule_idx, np.int32)
                }
                yield pa.record_batch(
                    key_columns
                    | {name: outcomes[name][:, rule_idx] for name in _OUTCOMES}
                )

    fields = [
        daily.select(*keys).schema.toNullable().toDDL(),
        "rule int",
        *(f"{name} bigint" for name in _OUTCOMES),
    ]
    return histories.mapInArrow(replay_batches, ", ".join(fields))


def replay_histories(
    lengths: np.ndarray,
    days: np.ndarray,
    units: np.ndarray,
    rules: Sequence[ReorderRule],
    starting_stock: int,
    lead_time: int,
    holdout_days: int = 0,
) -> dict[str, np.ndarray]:
    """Simulate the sales histories concatenated in ``days`` and ``units``. Each must be sorted and end by day 0.

    Returns each outcome as an array with one row per history and one column per rule.
    """
    windows, safety_factors, clear_above_days = (
        np.array(values) for values in zip(*rules)
    )
    offsets = np.cumsum(lengths) - lengths
    # An order placed after the day's deliveries arrives the next morning at the earliest.
    delay = max(lead_time, 1)
    # Give each history a disjoint range of sort keys so one binary search can find the start of any window.
    sort_keys = days + (np.repeat(np.arange(len(lengths)), lengths) << 33)
    prefix_sums = np.concatenate([[0], np.cumsum(units)])
    distinct_windows, window_idx = np.unique(windows, return_inverse=True)

    shape = (len(lengths), len(rules))
    result = {name: np.zeros(shape, np.int64) for name in _OUTCOMES}
    position = np.full(shape, starting_stock, np.int64)
    # Ring buffer of cumulative units ordered before each recent step; at most ``delay`` orders can be in transit.
    ordered_before = np.zeros((delay, *shape), np.int64)
    excluded_days_by_prefix = {"": 0, "earlier_": holdout_days}
    for prefix, excluded_days in excluded_days_by_prefix.items():
        result[f"{prefix}unit_days"] += starting_stock * np.maximum(
            1 - days[offsets, None] - excluded_days, 0
        )

    for step in range(lengths.max(initial=0)):
        active = np.flatnonzero(lengths > step)
        sale_idx = offsets[active] + step
        demand = units[sale_idx, None]
        days_left = 1 - days[sale_idx, None]

        ordered_before[step % delay, active] = result["units_ordered"][active]
        oldest_in_transit = (
            np.searchsorted(sort_keys, sort_keys[sale_idx] - delay, "right")
            - offsets[active]
        )
        on_hand = (
            position[active]
            - result["units_ordered"][active]
            + ordered_before[oldest_in_transit % delay, active]
        )
        sold = np.minimum(on_hand, demand)

        window_starts = np.searchsorted(
            sort_keys, sort_keys[sale_idx, None] - distinct_windows, "right"
        )
        avg_demand = (
            (prefix_sums[sale_idx + 1, None] - prefix_sums[window_starts])
            / distinct_windows
        )[:, window_idx]
        reorder_point = np.ceil(
            avg_demand * lead_time + np.ceil(avg_demand * lead_time * safety_factors)
        )
        max_stock = np.maximum(np.ceil(avg_demand * clear_above_days), reorder_point)
        cleared = np.maximum(on_hand - sold - max_stock, 0).astype(np.int64)
        order_qty = np.maximum(
            reorder_point.astype(np.int64) - (position[active] - sold - cleared), 0
        )

        position[active] += order_qty - sold - cleared
        result["demand_units"][active] += demand
        result["stockout_days"][active] += sold < demand
        result["orders_placed"][active] += order_qty > 0
        result["units_ordered"][active] += order_qty
        result["on_order"][active] += order_qty * (days_left <= delay)
        for prefix, excluded_days in excluded_days_by_prefix.items():
            horizon = np.maximum(days_left - excluded_days, 0)
            result[f"{prefix}lost_units"][active] += (demand - sold) * (horizon > 0)
            result[f"{prefix}cleared_units"][active] += cleared * (horizon > 0)
            result[f"{prefix}unit_days"][active] += (
                order_qty * np.maximum(horizon - delay, 0) - (sold + cleared) * horizon
            )

    result["on_hand"] = position - result["on_order"]
    return result


def policy_backtest(daily: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return the simulated lost sales and replenishment orders per product under ``policy``."""
    outcomes = replay(
        daily, [ReorderRule(policy.rolling_days, policy.safety_factor)], policy
    )
    return outcomes.select(
        "product_id",
        "lost_units",
        "stockout_days",
        "orders_placed",
        "units_ordered",
        "on_hand",
        "on_order",
    )
