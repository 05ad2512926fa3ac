from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stocktide.operators import restock, sales
from stocktide.plans import stages
from tests.compare import collect_sorted_rows
from tests.shops import make_df

NEW_YEAR = date(2018, 1, 1)
NEXT_DAY = date(2018, 1, 2)


@pytest.fixture
def orders(spark):
    rows = [
        ("o1", "delivered", datetime(2018, 1, 1, 10)),
        ("o2", "shipped", datetime(2018, 1, 1, 23, 59, 59)),
        ("o3", "canceled", datetime(2018, 1, 2, 8)),
        ("o4", "approved", datetime(2018, 1, 2)),
        ("o5", None, datetime(2018, 1, 2)),
        ("o6", "Delivered", datetime(2018, 1, 2)),
        ("without items", "invoiced", datetime(2018, 1, 3)),
        ("undated", "delivered", None),
    ]
    return make_df(spark, "shop_orders", rows)


@pytest.fixture
def items(spark):
    rows = [
        ("o1", 1, "A", "10.10", "1.00"),
        ("o1", 2, "A", "10.10", "1.00"),
        ("o1", 3, None, "3.00", "0.30"),
        ("o2", 1, "A", "9.90", "0.50"),
        ("o2", 2, "B", "5.00", None),
        ("o3", 1, "A", "99.00", "9.00"),
        *(
            (order_id, 1, "B", "5.00", "0.25")
            for order_id in ("o4", "o5", "o6", "undated", "no such order")
        ),
    ]
    typed_rows = [
        (*ids, None, Decimal(price), freight and Decimal(freight))
        for *ids, price, freight in rows
    ]
    return make_df(spark, "order_items", typed_rows)


def test_daily_sales_counts_only_sales_with_date_and_product_id(orders, items):
    assert collect_sorted_rows(sales.daily_sales(orders, items)) == [
        (NEW_YEAR, "A", 3, Decimal("30.10"), Decimal("2.50")),
        (NEW_YEAR, "B", 1, Decimal("5.00"), None),
        (NEXT_DAY, "B", 1, Decimal("5.00"), Decimal("0.25")),
    ]


def test_sale_statuses_are_configurable(orders, items):
    assert [
        row[:3]
        for row in collect_sorted_rows(sales.daily_sales(orders, items, ["canceled"]))
    ] == [(NEXT_DAY, "A", 1)]


def test_quantity_column_multiplies_units_and_amounts(orders, items):
    fact_df = sales.daily_sales(
        orders,
        items.withColumn("quantity", F.col("order_item_id")),
        quantity="quantity",
    )
    assert collect_sorted_rows(fact_df)[0] == (
        NEW_YEAR,
        "A",
        4,
        Decimal("40.20"),
        Decimal("3.50"),
    )


def test_duplicates_inflate_daily_sales_but_only_affect_surplus_when_deduplicated(
    orders, items
):
    duplicated_dfs = orders.union(orders), items.union(items).union(items)
    baseline_rows = collect_sorted_rows(sales.daily_sales(orders, items))
    assert [
        row[2] for row in collect_sorted_rows(sales.daily_sales(*duplicated_dfs))
    ] == [6 * row[2] for row in baseline_rows]
    assert collect_sorted_rows(
        sales.build_deduplicated_daily_sales(*duplicated_dfs)
    ) == [(*row, 5 * row[2]) for row in baseline_rows]


def test_later_order_without_items_does_not_shift_demand_window(spark):
    last_sale_ts = datetime(2018, 6, 1)
    order_rows = [
        (f"o{days_ago}", "shipped", last_sale_ts - timedelta(days_ago))
        for days_ago in range(90)
    ]
    orders = make_df(
        spark,
        "shop_orders",
        [*order_rows, ("without items", "shipped", last_sale_ts + timedelta(500))],
    )
    daily_df = sales.daily_units(
        orders, make_df(spark, "order_items", [(row[0], 1, "A") for row in order_rows])
    )
    assert collect_sorted_rows(restock.compute_sales_totals(daily_df)) == [
        ("A", 90, 30)
    ]


def test_purchase_window_excludes_start_and_includes_end(orders):
    window_orders_df = sales.filter_by_purchase_window(
        orders, datetime(2018, 1, 1, 10), datetime(2018, 1, 2)
    )
    assert [row[0] for row in collect_sorted_rows(window_orders_df)] == [
        "o2",
        "o4",
        "o5",
        "o6",
    ]


def test_sales_stage_quarantines_invalid_rows_and_is_idempotent(
    warehouse, orders, items
):
    first_run_rows = collect_sorted_rows(
        stages.write_sales_fact(warehouse, orders, items)
    )
    assert (
        collect_sorted_rows(stages.write_sales_fact(warehouse, orders, items))
        == first_run_rows
    )
    assert collect_sorted_rows(warehouse.read(stages.UNDATED_ORDERS)) == [
        ("undated", "delivered")
    ]
    assert collect_sorted_rows(warehouse.read(stages.ITEMS_WITHOUT_PRODUCT)) == [
        ("o1", Decimal("3.00"), Decimal("0.30"))
    ]
