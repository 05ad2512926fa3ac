"""Check the physical plan properties that queries need to scale on a large cluster."""

import io
import re
import shutil
from contextlib import redirect_stdout
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from stocktide.cli import ready_made_queries
from stocktide.errors import StocktideError
from stocktide.operators import baskets, catalog, order_status, quality, sales
from stocktide.sources.scratch import (
    bucketed,
    materialize,
    materialized,
    get_scratch_root,
)
from stocktide.sources.shop import (
    ITEMS,
    ORDERS,
    PRODUCTS,
    SCENARIOS,
    SETTINGS,
    TRANSLATIONS,
    UPDATES,
    orders_and_items,
)
from tests.compare import collect_sorted_rows

QUERIES = ready_made_queries()
ONE_PASS_QUERIES = [
    "approx_active_products",
    "approx_top_sellers",
    "category_sales_rollup",
    "demand_exponential_smoothing",
    "demand_pattern_classes",
    "demand_trend",
    "kpi_restock_history",
    "kpi_status_distribution",
    "kpi_top_ten_restock",
    "low_stock_episodes",
    "purchase_orders_by_seller",
    "reorder_policy_backtest",
    "restock_after_status_changes",
    "restock_scenario_sweep",
    "restock_service_level",
    "restock_status_changes",
    "restock_with_product_settings",
    "revenue_at_risk",
    "rolling_window_backtest",
    "safety_factor_calibration",
    "stockout_dates",
    "top_restock_per_category",
]


@pytest.fixture(autouse=True)
def nothing_is_small(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )


def executed_plan(rows) -> str:
    """Run the query and return its physical plan, omitting the initial plans replaced by adaptive query execution."""
    rows.collect()
    with redirect_stdout(io.StringIO()) as explain_output:
        rows.explain()
    plan_lines, initial_plan_depth = [], None
    for line in explain_output.getvalue().splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if initial_plan_depth is None or depth < initial_plan_depth:
            initial_plan_depth = depth if "== Initial Plan ==" in line else None
            plan_lines.append(line)
    return "\n".join(plan_lines)


@pytest.fixture
def plans_of(spark, monkeypatch):
    """Return a function that collects the executed plans of a query's Parquet writes and final result."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    def collect_plans(name: str, data_dir: str) -> str:
        result_df = QUERIES[name](spark, data_dir)
        return "\n".join(map(executed_plan, [*written_dfs, result_df]))

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return collect_plans


@pytest.fixture
def skew_counts_early(settings):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )


@pytest.fixture(scope="module")
def shop_with_a_hot_order(spark, small_shop, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("hot-order"))
    for source in (ORDERS, PRODUCTS, TRANSLATIONS, SCENARIOS, SETTINGS, UPDATES):
        shutil.copyfile(source.path(small_shop), source.path(data_dir))
    orders, items = orders_and_items(spark, small_shop)
    hot_key_columns = {
        "order_id": F.lit(sales.filter_sale_orders(orders).first().order_id),
        "order_item_id": F.expr("int(rand(1) * 1e9)"),
    }
    hot_items_df = (
        items.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(50))))
        .drop("copy")
        .withColumns(hot_key_columns)
    )
    items.union(hot_items_df).repartition(8).write.parquet(ITEMS.path(data_dir))
    return data_dir


@pytest.mark.usefixtures("skew_counts_early")
@pytest.mark.parametrize("name", ONE_PASS_QUERIES)
def test_orders_and_items_are_joined_once_using_skew_join(
    plans_of, shop_with_a_hot_order, name
):
    plan = plans_of(name, shop_with_a_hot_order)
    assert (plan.count("shop_orders.parquet"), plan.count("order_items.parquet")) == (
        1,
        1,
    )
    assert re.findall(r"Join(\(skew=true\))? \[order_id#\d+\], \[order_id", plan) == [
        "(skew=true)"
    ]
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, plans_of, small_shop):
    plan = plans_of("kpi_restock_summary", small_shop)
    assert re.search(r"PushedFilters: \[[^\]]*In\(order_status", plan)
    assert "ReadSchema: struct<order_id:string,product_id:string>" in plan
    incremental_plan = executed_plan(QUERIES["incremental_orders"](spark, small_shop))
    for predicate in ("GreaterThan", "LessThanOrEqual"):
        assert re.search(
            rf"PushedFilters: \[[^\]]*{predicate}\(order_purchase_timestamp",
            incremental_plan,
        )


@pytest.mark.parametrize(
    "name",
    ["top_restock_per_category", "approx_top_sellers", "restock_with_product_settings"],
)
def test_top_n_applies_window_group_limit_before_shuffle(spark, small_shop, name):
    assert re.search(
        "WindowGroupLimit.*Partial", executed_plan(QUERIES[name](spark, small_shop))
    )


@pytest.fixture
def lopsided(spark, settings, skew_counts_early):
    """Return skewed orders and items: half the rows of each share one order ID, whose items are all one product."""
    settings({"spark.sql.shuffle.partitions": "64"})
    skewed_key = F.when(F.col("id") % 2 == 0, "hot").otherwise(
        F.col("id").cast("string")
    )
    df = spark.range(200_000, numPartitions=8).select(
        skewed_key.alias("order_id"),
        skewed_key.alias("product_id"),
        F.lit("shipped").alias("order_status"),
        F.lit(str(datetime(2018, 1, 1)))
        .cast("timestamp_ntz")
        .alias("order_purchase_timestamp"),
        F.col("id").cast("decimal(18,2)").alias("price"),
        F.col("id").cast("decimal(18,2)").alias("freight_value"),
    )
    orders = df.select("order_id", "order_status", "order_purchase_timestamp")
    return orders, df.select("order_id", "product_id", "price", "freight_value")


def test_hot_order_uses_skew_join_without_row_explosion(lopsided):
    fact_df = sales.daily_sales(*lopsided)
    assert "skew=true" in executed_plan(fact_df)
    assert collect_sorted_rows(fact_df.filter("product_id = 'hot'"))[0][:3] == (
        date(2018, 1, 1),
        "hot",
        100_000**2,
    )
    assert "skew=true" in executed_plan(quality.reconcile_items(*lopsided))


def test_hot_order_uses_skew_join_after_status_lookup(lopsided):
    orders, items = lopsided
    latest_status_df = materialize(
        orders.select("order_id", "order_status").distinct(), "winners"
    )
    fact_df = sales.daily_sales(
        order_status.with_current_status(orders, latest_status_df), items
    )
    assert re.search(r"Join\(skew=true\).*Inner", executed_plan(fact_df))


def test_basket_entries_use_skew_join_for_order_with_many_products(lopsided):
    orders, items = lopsided
    entries_df = baskets.basket_entries(
        orders, items.withColumn("product_id", F.col("price").cast("string"))
    )
    assert "skew=true" in executed_plan(entries_df)


def test_order_window_applies_bloom_filter_to_items_before_shuffle(
    spark, small_shop, settings
):
    settings(
        {
            "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0"
        }
    )
    orders, items = orders_and_items(spark, small_shop)
    window_orders_df = sales.filter_by_purchase_window(
        orders, datetime(2018, 8, 1), datetime(2018, 8, 2)
    )
    assert "might_contain" in executed_plan(
        sales.daily_sales(
            window_orders_df, sales.prefilter_items_by_orders(items, window_orders_df)
        )
    )


def test_join_skips_shuffle_on_bucketed_side(spark, small_shop):
    orders, items = orders_and_items(spark, small_shop)
    with bucketed(items, "order_id") as bucketed_df:
        shuffle_counts = [
            executed_plan(sales.daily_sales(orders, df)).count("Exchange hash")
            for df in (items, bucketed_df)
        ]
    assert shuffle_counts[1] == shuffle_counts[0] - 1
    assert not spark.catalog.listTables(pattern="buckets_*")


def test_category_lookup_uses_skew_join_for_hot_product(spark, lopsided):
    products_df = spark.range(1000).selectExpr(
        "string(id) AS product_id", "string(id % 7) AS product_category_name"
    )
    translations_df = spark.range(7).selectExpr(
        "string(id) AS product_category_name", "'x' AS product_category_name_english"
    )
    assert "skew=true" in executed_plan(
        catalog.with_category(
            lopsided[1], catalog.categorize(products_df, translations_df)
        )
    )


def test_rollup_repartitions_hot_product_before_per_order_aggregation(spark, lopsided):
    orders, items = lopsided
    categories_df = spark.range(9).selectExpr(
        "if(id = 0, 'hot', string(id)) AS product_id", "'toys' AS category"
    )
    sold_items_df = sales.sold_items(
        orders.distinct(),
        items.withColumn("product_id", F.expr("if(price < 9, '1', 'hot')")),
    )
    rollup_df = catalog.sales_rollup(sold_items_df, categories_df)
    upstream_exchange = re.search(
        r"Expand \[[^\n]*order_id.*?(Exchange [^\n]*)",
        executed_plan(rollup_df),
        re.DOTALL,
    )[1]
    assert re.match(
        r"Exchange hashpartitioning\(order_id#\d+, .*, 64\), REPARTITION_BY_NUM",
        upstream_exchange,
    )
    assert {(row.qty_sold, row.order_count) for row in rollup_df.collect()} == {
        (200_000, 100_001)
    }


def test_materialize_truncates_lineage_using_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_materialized_context_deletes_scratch_data_on_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with materialized(spark.range(3), "one-batch") as materialized_df:
        assert materialized_df.count() == 3
        assert any(checkpoint_dir.glob("*/one-batch-*"))
    assert not any(checkpoint_dir.glob("*/one-batch-*"))


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(StocktideError, match="spark.checkpoint.dir"):
        get_scratch_root(cluster_session)
