from collections import Counter
from math import ceil, inf

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from stocktide.operators.replay import ReorderRule, replay_histories

HISTORIES = st.lists(
    st.dictionaries(st.integers(-70, 0), st.integers(1, 120), min_size=1),
    min_size=1,
    max_size=4,
)
RULES = st.builds(
    ReorderRule,
    st.integers(1, 40),
    st.sampled_from([0.0, 0.3, 2.0]),
    st.sampled_from([0, 10, 60, inf]),
)


def run_reference_simulation(
    sales: dict[int, int],
    rule: ReorderRule,
    stock: int,
    lead_time: int,
    recent_days: int,
) -> Counter:
    totals, pending_deliveries = Counter(), {}
    for day in range(min(sales), 1):
        stock += sum(
            pending_deliveries.pop(arrival_day)
            for arrival_day in list(pending_deliveries)
            if arrival_day <= day
        )
        demand = sales.get(day, 0)
        lost_units = max(demand - stock, 0)
        stock = max(stock - demand, 0)
        avg_demand = (
            sum(sales.get(day - days_ago, 0) for days_ago in range(rule.rolling_days))
            / rule.rolling_days
        )
        reorder_point = ceil(
            avg_demand * lead_time + ceil(avg_demand * lead_time * rule.safety_factor)
        )
        cleared_units = 0
        if demand and rule.clear_above_days < inf:
            cleared_units = max(
                stock - max(ceil(avg_demand * rule.clear_above_days), reorder_point), 0
            )
        stock -= cleared_units
        pending_deliveries[day + lead_time] = order_qty = max(
            reorder_point - stock - sum(pending_deliveries.values()), 0
        )
        totals.update(
            demand_units=demand,
            lost_units=lost_units,
            stockout_days=int(lost_units > 0),
            cleared_units=cleared_units,
        )
        totals.update(
            orders_placed=int(order_qty > 0), units_ordered=order_qty, unit_days=stock
        )
        cost_metrics = {
            "lost_units": lost_units,
            "cleared_units": cleared_units,
            "unit_days": stock,
        }
        totals.update(
            {
                f"earlier_{name}": count * (day <= -recent_days)
                for name, count in cost_metrics.items()
            }
        )
    totals.update(on_hand=stock, on_order=sum(pending_deliveries.values()))
    return totals


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    HISTORIES,
    st.lists(RULES, min_size=1, max_size=3),
    st.integers(0, 150),
    st.integers(0, 10),
    st.integers(0, 80),
)
def test_sparse_replay_matches_daily_reference_simulation(
    histories, rules, stock, lead_time, recent_days
):
    days, units = np.array(
        [sale for history in histories for sale in sorted(history.items())]
    ).T
    lengths = np.array([len(history) for history in histories])
    metrics = replay_histories(
        lengths, days, units, rules, stock, lead_time, recent_days
    )
    for history_idx, history in enumerate(histories):
        for rule_idx, rule in enumerate(rules):
            actual = {
                name: values[history_idx, rule_idx] for name, values in metrics.items()
            }
            assert actual == dict(
                run_reference_simulation(history, rule, stock, lead_time, recent_days)
            )
