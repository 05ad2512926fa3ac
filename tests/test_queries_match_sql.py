"""Compare the built-in queries with their reference SQL on sample data, edge cases and empty tables."""

import sys

import pytest

from stocktide.cli import ready_made_queries
from stocktide.errors import EmptySalesFactError
from tests import shops
from tests.compare import assert_matches_sql

QUERIES = ready_made_queries()
QUERIES_REQUIRING_SALES = {
    "restock_backdated",
    "restock_recommendation",
}


def check_query(spark, name: str, data_dir: str, has_sales: bool) -> None:
    query = QUERIES[name]
    reference_sql = getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    if name in QUERIES_REQUIRING_SALES and not has_sales:
        with pytest.raises(EmptySalesFactError):
            query(spark, data_dir)
    elif reference_sql:
        assert_matches_sql(query(spark, data_dir), reference_sql, data_dir)
    else:
        assert bool(query(spark, data_dir).collect()) == has_sales


@pytest.mark.parametrize("name", ["run_window_audit", "stream_order_item_match"])
def test_query_handles_extreme_timestamps(spark, tmp_path, name):
    check_query(
        spark,
        name,
        shops.write_shop(
            tmp_path, shops.with_extreme_timestamps(shops.make_edge_case_tables(seed=5))
        ),
        has_sales=True,
    )
