"""Test queries against small synthetic datasets with hand-calculated results, covering each rule's boundary values."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from decimal import Decimal
from typing import NamedTuple

import pytest

from stocktide.cli import ready_made_queries
from tests.compare import collect_sorted_rows
from tests.shops import ONE_MICROSECOND, write_shop

SUNDAY = datetime(2018, 7, 1, 10)
JUNE, JULY = date(2018, 6, 1), date(2018, 7, 1)
CATALOGUE = {
    "products": [("a", "casa"), ("c", "raro")],
    "category_translation": [("casa", "home")],
}


class Sale(NamedTuple):
    """A product sale ``age`` days before ``SUNDAY``. Each sale gets a unique order ID unless ``order`` is set."""

    product: str
    age: int
    units: int
    price: int | None = 1
    seller: str = "s"
    order: str | None = None


def shop(*sales: tuple) -> dict[str, list[tuple]]:
    orders, items = {}, []
    for index, sale in enumerate(Sale(*fields) for fields in sales):
        order_id, sold_at = sale.order or f"o{index}", SUNDAY - timedelta(sale.age)
        orders[order_id] = (order_id, "delivered", sold_at, sold_at)
        items += [
            (
                order_id,
                len(items) + i,
                sale.product,
                sale.seller,
                sale.price,
                1,
                sold_at,
            )
            for i in range(sale.units)
        ]
    return {"shop_orders": list(orders.values()), "order_items": items}


def day(offset: int) -> date:
    return SUNDAY.date() + timedelta(offset)


def timestamp_at_hour_offset(offset: int) -> datetime:
    return SUNDAY + timedelta(hours=offset)


# Selling 76 units leaves 24, exactly the reorder point. Selling 40, with 30 in the demand window, leaves 60 days of cover.
ALL_STATUSES_SHOP = shop(
    ("a", 0, 100),
    ("at", 0, 76),
    ("above", 0, 75),
    ("over", 0, 33),
    ("60", 29, 30),
    ("60", 30, 10),
    ("old", 30, 1),
)
INVALID_DATA_SHOP = {
    "shop_orders": [("o", "shipped", None, SUNDAY)] * 2
    + [("o ", None, SUNDAY, SUNDAY)],
    "order_items": [("o", 1, "a", "s", None, 1, SUNDAY)] * 3
    + [("O", 1, "", "s", 1, 1, SUNDAY)],
    **CATALOGUE,
}

EXAMPLES = {
    "abc_classes": (
        shop(
            ("a", 0, 1, 80),
            ("b", 0, 1, 15),
            ("c", 0, 1, 5),
            ("d", 0, 1, None),
            ("e", 0, 1, -3),
        ),
        [("a", 80, 1, 0.8, "A"), ("b", 15, 2, 0.95, "B"), ("c", 5, 3, 1.0, "C")]
        + [("d", 0, 4, None, "C"), ("e", -3, 5, None, "C")],
    ),
    "category_sales_rollup": (
        shop(
            ("a", 0, 1, 2, "s", "both"), ("b", 0, 1, 3, "s", "both"), ("a", 1, 1, None)
        )
        | CATALOGUE,
        [
            ("category", "home", None, 2, 2, 2, 2),
            ("category", "unknown", None, 1, 1, 3, 1),
            ("category_month", "home", JUNE, 1, 1, None, 1),
            ("category_month", "home", JULY, 1, 1, 2, 1),
            ("category_month", "unknown", JULY, 1, 1, 3, 1),
            ("month", None, JUNE, 1, 1, None, 1),
            ("month", None, JULY, 2, 1, 5, 2),
            ("total", None, None, 3, 2, 5, 3),
        ],
    ),
    "weekday_demand_profile": (
        shop(("a", 0, 3), ("a", 6, 4)),
        [
            ("unknown", weekday, units, float(units))
            for weekday, units in enumerate([4, 0, 0, 0, 0, 0, 3], start=1)
        ],
    ),
    "idle_stock": (
        shop(
            ("a", 0, 1),
            ("recent", 29, 1),
            ("idle", 30, 1, 2),
            ("idle", 30, 1, 3),
            ("gone", 40, 100),
        )
        | CATALOGUE,
        [("c", 100, None, None, None, None), ("idle", 98, day(-30), 30, 3, 294)],
    ),
    "stockout_dates": (
        shop(
            ("a", 10, 99),
            ("a", 5, 1),
            ("a", 4, 1),
            ("b", 0, 82),
            ("c", 0, 80),
            ("d", 29, 75),
            ("e", 30, 1),
        ),
        [
            ("a", "past", 0, day(-5), day(-12), True),
            ("b", "projected", 18, day(7), day(0), True),
            ("c", "projected", 20, day(8), day(1), False),
            ("d", "projected", 25, day(10), day(3), False),
        ],
    ),
    "low_stock_episodes": (
        shop(("a", 40, 76), ("b", 0, 75), ("c", 1, 100)),
        [
            ("a", day(-40), day(-11), 30, 76, False),
            ("c", day(-1), day(0), 2, 100, True),
        ],
    ),
    "demand_trend": (
        # The sum of squared deviations from the mean for 60 day indices is 17,995.
        shop(
            ("flat", 59, 1),
            ("flat", 0, 1),
            ("new", 0, 2),
            ("up", 60, 9),
            ("up", 30, 2),
            ("up", 29, 3),
        ),
        [
            ("flat", 1, 1, 0.0, 0.0),
            ("new", 2, 0, None, 59 / 17_995),
            ("up", 3, 2, 0.5, 0.5 / 17_995),
        ],
    ),
    "demand_spikes": (
        # Selling four units every other day gives a mean and standard deviation of 2, so the 3-sigma threshold is 8.
        shop(
            *(
                (product, age, 4)
                for product in ("at", "above")
                for age in range(2, 31, 2)
            ),
            *[("at", 0, 8), ("above", 0, 9), ("five", 0, 5), ("four", 0, 4)],
        ),
        [("above", day(0), 9, 2.0, 2.0), ("five", day(0), 5, 0.0, 0.0)],
    ),
    "demand_croston": (
        shop(("a", 12, 9), ("a", 8, 2), ("a", 2, 12), ("once", 0, 5)),
        [("a", 3, 3.0, 4.2, 3 / 4.2)],
    ),
    "demand_exponential_smoothing": (
        shop(("a", 2, 10), ("a", 0, 20), ("faint", 196, 1), ("gone", 197, 1)),
        [
            ("a", 3, 10.1, 70.7),
            ("faint", 197, 0.9**196, 7 * 0.9**196),
            ("gone", 198, 0.0, 0.0),
        ],
    ),
    "demand_pattern_classes": (
        shop(
            *[("a", 0, 2), ("b", 1, 3), ("b", 0, 17), ("d", 3, 3), ("d", 0, 17)],
            *(("c", age, 1) for age in range(8, 33)),
        ),
        [
            ("a", 1, 1.0, 0.0, "smooth"),
            ("b", 2, 1.0, 0.49, "erratic"),
            ("c", 25, 1.32, 0.0, "intermittent"),
            ("d", 2, 2.0, 0.49, "lumpy"),
        ],
    ),
    "rolling_window_backtest": (
        shop(("a", 14, 14), ("a", 0, 7)),
        [(14, 2, 7, 14.0, 3.5), (30, 2, 7, 196 / 30, 3.5), (60, 2, 7, 196 / 60, 3.5)]
        + [(7, 2, 7, 14.0, 10.5), (90, 2, 7, 196 / 90, 3.5)],
    ),
    "safety_factor_calibration": (
        shop(
            ("a", 7, 30),
            ("a", 0, 11),
            ("b", 7, 30),
            ("b", 0, 10),
            ("c", 7, 1),
            ("c", 0, 50),
        )
        | CATALOGUE,
        [
            ("home", 1, 0.0, Decimal("0.5")),
            ("raro", 1, 0.0, None),
            ("unknown", 1, 1.0, Decimal("0.3")),
        ],
    ),
    "run_window_audit": (
        {
            "shop_orders": [
                ("a", "x", timestamp_at_hour_offset(0), timestamp_at_hour_offset(0))
            ]
            * 2
            + [
                (
                    "b",
                    None,
                    timestamp_at_hour_offset(0) + ONE_MICROSECOND,
                    timestamp_at_hour_offset(2) + ONE_MICROSECOND,
                ),
                ("c", "x", None, timestamp_at_hour_offset(0)),
            ],
            "etl_runs": [
                (run_id, "restock_hourly", timestamp_at_hour_offset(offset), status)
                for run_id, (offset, status) in enumerate(
                    [
                        (0, "success"),
                        (1, "failed"),
                        (1, "SUCCESS"),
                        (2, "success"),
                        (2, "success"),
                        (3, "success"),
                    ]
                )
            ],
        },
        [
            (timestamp_at_hour_offset(0), datetime(2016, 1, 1), 1, 1, 0),
            (timestamp_at_hour_offset(2), timestamp_at_hour_offset(0), 1, 0, 1),
            (timestamp_at_hour_offset(3), timestamp_at_hour_offset(2), 0, 0, 0),
        ],
    ),
    "late_orders_by_lookback": (
        {
            "shop_orders": [
                (str(ts), None, timestamp_at_hour_offset(0), ts)
                for ts in (
                    timestamp_at_hour_offset(0),
                    timestamp_at_hour_offset(0),
                    timestamp_at_hour_offset(1),
                    timestamp_at_hour_offset(6),
                    timestamp_at_hour_offset(6) + ONE_MICROSECOND,
                )
            ]
        },
        [(0, 4, 3, 0.75), (1, 4, 2, 0.5), (168, 4, 0, 0.0), (24, 4, 0, 0.0)]
        + [(6, 4, 1, 0.25), (72, 4, 0, 0.0), (720, 4, 0, 0.0)],
    ),
    "check_duplicate_keys": (
        INVALID_DATA_SHOP,
        [("order_items", "o", 1, 3), ("shop_orders", "o", None, 2)],
    ),
    "check_nulls": (
        INVALID_DATA_SHOP,
        [
            ("fact_sales_daily", "date", 1, 1, True),
            ("fact_sales_daily", "freight_total", 1, 0, False),
            ("fact_sales_daily", "product_id", 1, 0, False),
            ("fact_sales_daily", "qty_sold", 1, 0, False),
            ("fact_sales_daily", "revenue", 1, 1, False),
            ("order_items", "freight_value", 4, 0, False),
            ("order_items", "order_id", 4, 0, False),
            ("order_items", "price", 4, 3, False),
            ("order_items", "product_id", 4, 0, False),
            ("shop_orders", "order_id", 3, 0, False),
            ("shop_orders", "order_purchase_timestamp", 3, 2, False),
            ("shop_orders", "order_status", 3, 1, False),
        ],
    ),
    "check_references": (
        INVALID_DATA_SHOP,
        [
            ("item_without_order", "O", 1),
            ("order_without_items", "o ", 1),
            ("unknown_product", "", 1),
            ("untranslated_category", "raro", 1),
        ],
    ),
    "kpi_restock_summary": (ALL_STATUSES_SHOP, [(6, 2, 1, 32, 100 / 6)]),
    "kpi_status_distribution": (
        ALL_STATUSES_SHOP,
        [
            ("LOW_STOCK", 2, 24, 1 / 3),
            ("NO_SALES", 1, 99, 1 / 6),
            ("OK", 2, 85, 1 / 3),
            ("OVERSTOCK", 1, 67, 1 / 6),
        ],
    ),
    "kpi_top_ten_restock": (
        shop(
            ("a", 40, 99),
            ("a", 0, 1),
            ("fast", 0, 6),
            *((product, 0, 3) for product in "ZYXWVUTSR"),
        )
        | CATALOGUE,
        [
            (1, "a", "home", 2, 1 / 30, 0),
            (10, "Y", "unknown", 0, 0.1, 97),
            (2, "fast", "unknown", 0, 0.2, 94),
        ]
        + [
            (rank, product, "unknown", 0, 0.1, 97)
            for rank, product in enumerate("RSTUVWX", start=3)
        ],
    ),
    "kpi_restock_history": (
        shop(("a", 31, 100), ("b", 2, 1), ("b", 1, 1)),
        [
            (day(-31), 1, 1, 1, 32, 100.0),
            (day(-2), 2, 1, 1, 32, 50.0),
            (day(-1), 2, 0, 0, 0, 0.0),
        ],
    ),
    "purchase_orders_by_seller": (
        shop(
            ("a", 2, 97, 9, "old"),
            ("a", 1, 1, 3, "new"),
            ("a", 0, 1, 0),
            ("a", 0, 1, -1),
            ("b", 0, 100, None),
        ),
        [("new", 1, 1, 32, 96), (None, 1, 1, 32, None)],
    ),
    "revenue_at_risk": (
        shop(
            ("a", 0, 50, 3),
            ("a", 0, 49, None),
            ("a", 0, 1, -5),
            ("b", 0, 100, None),
            ("c", 0, 81),
        )
        | CATALOGUE,
        [("home", 1, 24, 72), ("unknown", 1, 24, 0)],
    ),
    "restock_service_level": (
        shop(
            *(("a", age, 4) for age in range(15)),
            ("a", 30, 30),
            *(("b", age, 3) for age in range(30)),
        ),
        [("a", 2.0, 5, 9, 9, 13), ("b", 0.0, 7, 18, 0, 11)],
    ),
    "restock_after_status_changes": (
        shop(("a", 0, 100), ("b", 0, 1), ("c", 0, 1), ("a", 0, 1))
        | {
            "order_updates": [
                (i, f"o{i}", "canceled" if i < 2 else "shipped", SUNDAY, SUNDAY)
                for i in range(3)
            ]
        },
        [("a", "LOW_STOCK", 32, "OVERSTOCK", 0), ("b", "OVERSTOCK", 0, None, 0)],
    ),
    "sales_fact_drift": (
        {
            "shop_orders": [("o", "shipped", SUNDAY, SUNDAY)],
            "order_items": [
                ("o", i, "a", "s", 5 + i, 1, datetime(2018, 8, 1) + i * ONE_MICROSECOND)
                for i in range(2)
            ],
        },
        [(day(0), 1, 1, 6)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the example queries in a thread pool and yield futures of their sorted rows, keyed by query name."""
    queries = ready_made_queries()
    data_dirs = {
        name: write_shop(tmp_path_factory.mktemp(name), tables)
        for name, (tables, _) in EXAMPLES.items()
    }
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(
                lambda name: collect_sorted_rows(queries[name](spark, data_dirs[name])),
                name,
            )
            for name in EXAMPLES
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    expected = [
        tuple(pytest.approx(x) if isinstance(x, float) else x for x in row)
        for row in EXAMPLES[name][1]
    ]
    assert results[name].result() == expected
