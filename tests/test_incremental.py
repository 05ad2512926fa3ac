import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from stocktide.mart.tables import SALES_FACT
from stocktide.operators import order_status, restock, sales
from stocktide.operators.run_log import INITIAL_WATERMARK, RESTOCK_JOB
from stocktide.plans import corrections
from stocktide.plans.stages import upsert_all
from stocktide.queries.statuses import ORDERS_CURRENT_STATUS_SQL
from stocktide.sources.shop import JOB_RUNS, UPDATES, orders_and_items
from tests.compare import assert_matches_sql, collect_sorted_rows

MORNING = datetime(2018, 6, 15, 13)
EVENING = datetime(2018, 6, 15, 23)
END = datetime(2018, 9, 1)


@pytest.fixture
def sources(spark, odd_shop):
    return orders_and_items(spark, odd_shop)


def recompute_daily_sales(sources, end_ts, watermark=INITIAL_WATERMARK):
    orders, items = sources
    return sales.daily_sales(
        sales.filter_by_purchase_window(orders, watermark, end_ts), items
    )


def test_status_feed_handles_out_of_order_and_replayed_batches(
    spark, warehouse, odd_shop, sources
):
    updates = UPDATES.read(spark, odd_shop)
    is_newer = (F.col("changed_at") > "2018-06-16").eqNullSafe(True)
    for batch_filter in (is_newer, ~is_newer, ~is_newer):
        current_orders = corrections.apply_status_feed(
            warehouse, sources[0], updates.filter(batch_filter)
        )
    assert_matches_sql(current_orders, ORDERS_CURRENT_STATUS_SQL, odd_shop)
    rejected = warehouse.mart.read(corrections.REJECTED_UPDATES)
    assert collect_sorted_rows(rejected) == collect_sorted_rows(
        order_status.get_rejected_updates(sources[0], updates).select(*rejected.columns)
    )
    assert {row.reason for row in rejected.collect()} == {"unusable", "unknown_order"}


def test_incremental_restatement_matches_full_rebuild_and_is_idempotent(
    spark, warehouse, odd_shop, sources
):
    (orders, items), updates = sources, UPDATES.read(spark, odd_shop)
    upsert_all(warehouse.mart, {SALES_FACT: sales.daily_sales(orders, items)})
    changes = corrections.restate_sales(
        warehouse, orders, items, sales.filter_landed_as_of(updates, EVENING)
    )
    assert {row.change_type for row in changes.collect()} == {
        "insert",
        "update",
        "delete",
    }
    corrections.restate_sales(warehouse, orders, items, updates, landed_after=EVENING)
    current_orders = order_status.with_current_status(
        orders, order_status.latest_updates(updates)
    )
    assert collect_sorted_rows(warehouse.mart.read(SALES_FACT)) == collect_sorted_rows(
        sales.daily_sales(current_orders, items)
    )
    assert corrections.restate_sales(warehouse, orders, items, updates).isEmpty()


def test_overlapping_backfills_do_not_duplicate_history(warehouse, sources):
    daily_sales = sales.daily_sales(*sources)
    corrections.backfill_restock_history(
        warehouse, daily_sales, date(2018, 6, 1), date(2018, 6, 20)
    )
    history = corrections.backfill_restock_history(
        warehouse, daily_sales, date(2018, 6, 10), date(2018, 7, 20)
    )
    assert collect_sorted_rows(history) == collect_sorted_rows(
        restock.build_decision_history(daily_sales, date(2018, 6, 1), date(2018, 7, 20))
    )
