from datetime import date, datetime, timedelta

import pytest

from stocktide import Policy
from stocktide.functions.times import utc_now, resolve_run_time
from stocktide.operators import demand, inventory, restock, what_if
from tests.compare import collect_sorted_rows
from tests.shops import make_daily_df, make_df

LAST_DAY = date(2018, 8, 31)
METRIC_COLUMNS = (
    "avg_daily_sales_30d",
    "safety_stock",
    "reorder_point",
    "current_stock",
    "stock_days_left",
    "recommended_order_qty",
    "status",
)

# Expected METRIC_COLUMNS values, keyed by a product's (units sold in the rolling window, total units sold).
WORKED_EXAMPLES = {
    (0, 10): (0.0, 0, 0, 90, None, 0, "NO_SALES"),
    (0, 150): (0.0, 0, 0, 0, None, 0, "NO_SALES"),
    (1, 1): (0.0333, 1, 2, 99, 2970.0, 0, "OVERSTOCK"),
    (7, 20): (0.2333, 1, 3, 80, 342.86, 0, "OVERSTOCK"),
    (30, 91): (1.0, 3, 10, 9, 9.0, 1, "LOW_STOCK"),
    (30, 90): (1.0, 3, 10, 10, 10.0, 0, "LOW_STOCK"),
    (30, 89): (1.0, 3, 10, 11, 11.0, 0, "OK"),
    (30, 40): (1.0, 3, 10, 60, 60.0, 0, "OK"),
    (30, 39): (1.0, 3, 10, 61, 61.0, 0, "OVERSTOCK"),
    (100, 100): (3.3333, 8, 32, 0, 0.0, 32, "LOW_STOCK"),
    (200, 230): (6.6667, 15, 62, 0, 0.0, 62, "LOW_STOCK"),
}


def recommend(daily_df, run_ts=datetime(2026, 1, 17, 3, 10), policy=Policy()):
    return restock.build_recommendations(
        daily_df, inventory.build_snapshot(daily_df, policy), run_ts, policy
    )


def test_recommendations_match_worked_examples_for_all_statuses_and_boundaries(spark):
    sales_rows = [
        (day, f"{window_units}/{total_units}", units)
        for window_units, total_units in WORKED_EXAMPLES
        for day, units in (
            (LAST_DAY, window_units),
            (LAST_DAY - timedelta(30), total_units - window_units),
        )
        if units
    ]
    actual = {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            recommend(make_daily_df(spark, sales_rows)).select(
                "product_id", *METRIC_COLUMNS
            )
        )
    }
    assert actual == {
        f"{window_units}/{total_units}": metrics
        for (window_units, total_units), metrics in WORKED_EXAMPLES.items()
    }


@pytest.mark.parametrize(
    ("run_ts", "average"),
    [
        (datetime(2026, 1, 17, 3, 10), 1.6),
        (datetime(2018, 6, 15, 0, 30), 0.3),
        (datetime(2015, 1, 1), 0.0),
    ],
)
def test_window_ends_at_earlier_of_run_date_and_last_sale_while_stock_uses_all_sales(
    spark, run_ts, average
):
    units_by_day = {
        date(2018, 5, 16): 1,
        date(2018, 5, 17): 3,
        date(2018, 6, 15): 6,
        date(2018, 6, 16): 12,
        LAST_DAY: 48,
    }
    row = recommend(
        make_daily_df(
            spark, [(day, "A", units) for day, units in units_by_day.items()]
        ),
        run_ts,
    ).first()
    assert (row.run_date, row.avg_daily_sales_30d, row.current_stock) == (
        run_ts,
        average,
        30,
    )


def test_recommendations_use_custom_policy_parameters(spark):
    daily_df = make_daily_df(
        spark, [(LAST_DAY, "A", 20), (LAST_DAY - timedelta(10), "A", 400)]
    )
    policy = Policy(
        starting_stock=500,
        rolling_days=10,
        lead_time_days=14,
        safety_factor=1,
        overstock_threshold_days=39,
    )
    assert collect_sorted_rows(
        recommend(daily_df, policy=policy).select(*METRIC_COLUMNS)
    ) == [(2.0, 28, 56, 80, 40.0, 0, "OVERSTOCK")]


def test_rolling_average_and_history_match_decision_on_last_day(spark):
    daily_df = make_daily_df(
        spark,
        [
            (LAST_DAY - timedelta(days_ago), "A", days_ago + 1)
            for days_ago in (0, 3, 9, 10, 40)
        ],
    )
    policy = Policy(rolling_days=10)
    result_dfs = (
        restock.decisions(daily_df, policy),
        restock.build_decision_history(daily_df, LAST_DAY, LAST_DAY, policy),
        demand.rolling_average(daily_df, policy).orderBy("date", ascending=False),
    )
    assert [df.first().avg_daily_sales_30d for df in result_dfs] == [1.5] * 3


def test_scenario_sweep_handles_window_lengths_requiring_multiple_passes(spark):
    window_lengths = range(1, what_if.WINDOWS_PER_PASS + 5)
    scenarios_df = make_df(
        spark, "restock_scenarios", [(days, 0, 1, 0, days) for days in window_lengths]
    )
    result_df = what_if.run_scenario_sweep(
        make_daily_df(spark, [(LAST_DAY, "A", 97)]), scenarios_df
    )
    assert sorted(collect_sorted_rows(result_df)) == [
        (days, "LOW_STOCK", 1, -(-97 // days)) for days in window_lengths
    ]


@pytest.mark.parametrize(
    "wrong",
    [{"rolling_days": 0}, {"lead_time_days": -1}, {"safety_factor": float("nan")}],
)
def test_policy_rejects_invalid_parameters(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        Policy(**wrong)


def test_resolve_run_time_prefers_argument_then_env_var_then_current_time(monkeypatch):
    monkeypatch.setenv("RUN_TS", "2018-06-15 00:30:00")
    assert resolve_run_time("2026-01-17T03:10:00") == datetime(2026, 1, 17, 3, 10)
    assert resolve_run_time("2026-01-17T03:10:00+02:00") == datetime(2026, 1, 17, 1, 10)
    assert resolve_run_time(" ") == datetime(2018, 6, 15, 0, 30)
    monkeypatch.delenv("RUN_TS")
    assert abs(resolve_run_time() - utc_now()) < timedelta(minutes=1)
    with pytest.raises(ValueError, match="yesterday"):
        resolve_run_time("yesterday")
