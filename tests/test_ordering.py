"""Check that range-partitioned operations give the same results regardless of partition boundaries."""

import random
from datetime import datetime, timedelta
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from stocktide.operators.ordering import add_global_rank
from stocktide.queries.sales import SALES_DAILY_CSV_EXPORT_SQL, sales_daily_csv_export
from stocktide.queries.statuses import ORDER_STATUS_HISTORY_SQL, order_status_history
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.shops import write_shop


@pytest.fixture(autouse=True)
def many_ranges(settings):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "37",
        }
    )


def test_ranks_and_running_totals_continue_across_partitions(spark):
    df = spark.range(500).withColumn(
        "size", F.greatest(F.col("id") * 7 % 90, F.lit(60))
    )
    ranked_df = add_global_rank(
        df, [F.desc("size"), "id"], so_far=F.col("size")
    ).select("rank", "id", "so_far")
    sorted_rows = sorted(collect_sorted_rows(df), key=lambda row: (-row[1], row[0]))
    ids, sizes = zip(*sorted_rows)
    assert sorted(collect_sorted_rows(ranked_df)) == list(
        zip(range(1, 501), ids, accumulate(sizes))
    )


def test_export_row_numbers_continue_across_files(spark, odd_shop):
    assert_matches_sql(
        sales_daily_csv_export(spark, odd_shop), SALES_DAILY_CSV_EXPORT_SQL, odd_shop
    )


def test_status_history_handles_orders_spanning_multiple_partitions(spark, tmp_path):
    rng = random.Random(3)
    start = datetime(2018, 1, 1)
    statuses = {
        "restless": [rng.choice("ab") for _ in range(150)],
        "steady": ["a"] * 60 + ["b"] * 60 + ["a"],
        "unknown": [rng.choice("ab") for _ in range(60)],
        **{f"o{i}": [rng.choice("ab") for _ in range(i % 4)] for i in range(40)},
    }
    updates = [
        (order_id, status, start + timedelta(i // 3))
        for order_id in statuses
        for i, status in enumerate(statuses[order_id])
    ]
    known_order_ids = [order_id for order_id in statuses if order_id != "unknown"]
    tables = {
        "shop_orders": [
            (order_id, rng.choice(["a", None]), rng.choice([start, None]))
            for order_id in known_order_ids
        ],
        "order_updates": [
            (update_id, *update) for update_id, update in enumerate(updates)
        ],
    }
    data_dir = write_shop(tmp_path, tables)
    assert_matches_sql(
        order_status_history(spark, data_dir), ORDER_STATUS_HISTORY_SQL, data_dir
    )
