"""Check how many rows the mart jobs shuffle. All test data is synthetic."""

import io
import re
from contextlib import redirect_stdout
from datetime import date, datetime

import pytest
from pyspark.sql import DataFrameWriter

from stocktide.mart.tables import SALES_FACT
from stocktide.operators import candidates, sales
from stocktide.plans.corrections import restate_sales
from stocktide.sources.scratch import materialize
from stocktide.sources.shop import ITEMS, ORDERS
from tests.compare import collect_sorted_rows
from tests.shops import make_df, write_shop

ORDER_COUNT = 6000


@pytest.fixture
def watch_shuffles(monkeypatch, settings):
    """Provide a function that starts recording shuffle row counts for Parquet writes and returns the live list."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    shuffle_row_counts = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, *args, **kwargs):
        writer._df.collect()
        with redirect_stdout(io.StringIO()) as explain_output:
            writer._df.explain("formatted")
        shuffle_row_counts.extend(
            map(
                float,
                re.findall(
                    r"ShuffleQueryStage.*rowCount=([\d.E+]+)", explain_output.getvalue()
                ),
            )
        )
        original_write(writer, *args, **kwargs)

    def run_sequentially(_, *steps):
        return [step() for step in steps]

    def start_recording() -> list[float]:
        monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
        monkeypatch.setattr(
            "stocktide.plans.corrections.side_by_side", run_sequentially
        )
        return shuffle_row_counts

    return start_recording


@pytest.fixture
def counted_shop(spark, warehouse):
    """Load the sales fact and return its orders and items: ten orders a day, each for one unit of a unique product."""
    df = spark.range(ORDER_COUNT, numPartitions=2).selectExpr(
        "string(id) AS order_id",
        "'shipped' AS order_status",
        "CAST(date_add(DATE '2017-01-01', int(id div 10)) AS timestamp_ntz) AS order_purchase_timestamp",
        "concat('p', id) AS product_id",
        "CAST(2 AS decimal(18,2)) AS price",
        "CAST(1 AS decimal(18,2)) AS freight_value",
    )
    orders, items = (
        materialize(df.select("order_id", *columns), "shop")
        for columns in (df.columns[1:3], df.columns[3:])
    )
    with warehouse.mart.load() as load:
        load.replace(SALES_FACT, sales.daily_sales(orders, items))
    return orders, items


@pytest.mark.parametrize("masks", [1, candidates.MASKS])
def test_candidates_include_all_matches_and_non_candidates_are_the_complement(
    spark, monkeypatch, masks
):
    monkeypatch.setattr(candidates, "MASKS", masks)
    df = spark.range(400).selectExpr("nullif(string(id % 200), '0') AS name")
    keys_df = df.filter("name IS NULL OR name LIKE '%7'")
    candidates_df = candidates.candidates(df, keys_df, "name")
    non_candidates_df = candidates.non_candidates(df, keys_df, "name")
    assert keys_df.exceptAll(candidates_df).isEmpty()
    assert collect_sorted_rows(
        candidates_df.union(non_candidates_df)
    ) == collect_sorted_rows(df)


def test_single_cancellation_avoids_full_table_shuffle(
    spark, warehouse, counted_shop, watch_shuffles
):
    update_ts = datetime(2019, 1, 1)
    shuffle_row_counts = watch_shuffles()
    updates_df = make_df(
        spark, "order_updates", [(1, "7", "canceled", update_ts, update_ts)]
    )
    changes_df = restate_sales(warehouse, *counted_shop, updates_df)
    assert collect_sorted_rows(changes_df) == [
        (date(2017, 1, 1), "p7", "delete", 1, 0, 2, None)
    ]
    assert 0 < sum(shuffle_row_counts) < ORDER_COUNT / 4


def test_swap_across_all_partitions_shuffles_unchanged_rows_once(
    warehouse, counted_shop, watch_shuffles
):
    old_df = materialize(
        warehouse.mart.read(SALES_FACT).filter("product_id LIKE '%99'"), "old"
    )
    shuffle_row_counts = watch_shuffles()
    with warehouse.mart.load() as load:
        load.swap(SALES_FACT, old_df, old_df.filter("product_id = 'p99'"))
    assert warehouse.mart.read(SALES_FACT).count() == ORDER_COUNT - old_df.count() + 1
    assert 0 < sum(shuffle_row_counts) < 1.2 * ORDER_COUNT
