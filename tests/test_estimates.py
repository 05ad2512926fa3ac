"""Compare approximate aggregates with exact results."""

from math import ceil, floor

import pytest

from stocktide.queries import estimates
from stocktide.queries.common import WITH_SALES
from tests.compare import collect_sorted_rows, run_sql, sorted_rows

EXACT_ACTIVITY_SQL = f"""{WITH_SALES}
SELECT d.date, count(*), count(DISTINCT product_id), count(DISTINCT order_id)
FROM (SELECT DISTINCT date FROM units) d JOIN units u ON u.date BETWEEN d.date - 29 AND d.date GROUP BY 1"""

STOCK_COVER_VALUES_SQL = f"""{WITH_SALES}
SELECT category, list(cover ORDER BY cover) FROM decisions JOIN categories USING (product_id)
WHERE window_units > 0 GROUP BY 1"""

LANDING_DELAY_VALUES_SQL = """
SELECT date_trunc('month', order_purchase_timestamp)::DATE,
    list_sort(list((epoch_us(landed_at) - epoch_us(order_purchase_timestamp)) / 1000000))
FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1"""


@pytest.fixture(params=["odd_shop", "large_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


def zip_with_exact_rows(estimated, sql, shop):
    return zip(
        collect_sorted_rows(estimated), sorted_rows(run_sql(sql, shop)), strict=True
    )


def assert_within_rank_error(quantiles, probabilities, sorted_values, relative_error):
    assert quantiles == sorted(quantiles)
    for quantile, probability in zip(quantiles, probabilities, strict=True):
        min_rank = max(
            floor((probability - relative_error) * len(sorted_values)) - 1, 0
        )
        max_rank = min(
            ceil((probability + relative_error) * len(sorted_values)),
            len(sorted_values) - 1,
        )
        assert sorted_values[min_rank] <= quantile <= sorted_values[max_rank]


def test_approx_distinct_counts_are_within_five_percent(spark, shop):
    for estimated, exact in zip_with_exact_rows(
        estimates.approx_active_products(spark, shop), EXACT_ACTIVITY_SQL, shop
    ):
        assert estimated[:2] == exact[:2]
        assert estimated[2:] == pytest.approx(exact[2:], rel=0.05, abs=1)


def test_stock_cover_quantiles_are_within_rank_error_bound(spark, shop):
    for estimated, (category, cover_values) in zip_with_exact_rows(
        estimates.approx_stock_cover_quantiles(spark, shop),
        STOCK_COVER_VALUES_SQL,
        shop,
    ):
        assert estimated[:2] == (category, len(cover_values))
        assert_within_rank_error(
            list(estimated[2:]), [0.1, 0.5, 0.9], cover_values, 0.01
        )


def test_landing_delay_quantiles_are_within_rank_error_bound(spark, shop):
    for estimated, (month, delays) in zip_with_exact_rows(
        estimates.approx_landing_delay(spark, shop), LANDING_DELAY_VALUES_SQL, shop
    ):
        assert (*estimated[:2], estimated[-1]) == (month, len(delays), delays[-1])
        assert_within_rank_error(
            list(estimated[2:-1]), [0.5, 0.95, 0.99], delays, 0.002
        )
