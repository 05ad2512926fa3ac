import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from stocktide.operators.baskets import COMPARED_ORDERS, Baskets
from stocktide.operators.components import connected_components
from tests.compare import collect_sorted_rows
from tests.shops import make_df


def sold(spark, baskets):
    rows = [
        (f"o{i}", 1, product) for i, basket in enumerate(baskets) for product in basket
    ]
    return make_df(spark, "order_items", rows)


@pytest.mark.parametrize(("block_size", "min_orders"), [(2, 3), (6, 3), (5, 1), (4, 5)])
def test_pair_counts_are_exact_for_any_large_order_threshold(
    spark, block_size, min_orders
):
    rng = random.Random(block_size)
    products = [f"p{i}" for i in range(40)]
    baskets = [
        rng.sample(products, rng.choice([1, 2, 2, 3, 5, 8, 20])) for _ in range(45)
    ] + [products]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    actual = Baskets(sold(spark, baskets), block_size).pairs(min_orders)
    assert sorted(row[:3] for row in collect_sorted_rows(actual)) == sorted(
        (*p, n) for p, n in pair_counts.items() if n >= min_orders
    )


def test_counts_full_catalogue_orders_without_enumerating_all_pairs(spark):
    # Enumerating every product pair in the two large orders would produce five billion rows.
    products = [f"p{i}" for i in range(70_000)]
    baskets = [products, products, ["p1", "p2"], *([product] for product in products)]
    assert [
        row[:5] for row in collect_sorted_rows(Baskets(sold(spark, baskets)).pairs())
    ] == [("p1", "p2", 3, 4, 4)]


def compute_groups_brute_force(baskets, min_orders, min_percent):
    order_counts = Counter(product for basket in baskets for product in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    groups = {product: {product} for product in order_counts}
    for (left, right), count in pair_counts.items():
        if count >= min_orders and 100 * count >= min_percent * max(
            order_counts[left], order_counts[right]
        ):
            merged = groups[left] | groups[right]
            groups |= dict.fromkeys(merged, merged)
    return sorted(
        (product, min(group), len(group)) for product, group in groups.items()
    )


@pytest.mark.parametrize(
    ("min_orders", "min_percent", "compared"), [(3, 50, COMPARED_ORDERS), (1, 60, 2)]
)
def test_groups_match_brute_force_despite_pair_pruning(
    spark, monkeypatch, min_orders, min_percent, compared
):
    monkeypatch.setattr("stocktide.operators.baskets.COMPARED_ORDERS", compared)
    rng, baskets = random.Random(min_orders), []
    for cluster in range(150):
        products = [f"p{cluster}-{i}" for i in range(12)]
        baskets += [
            rng.sample(products, rng.randint(5, 11)) for _ in range(rng.randint(2, 5))
        ]
        baskets += [
            rng.sample(products, rng.randint(1, 3)) for _ in range(rng.randint(0, 25))
        ]
    expected = compute_groups_brute_force(baskets, min_orders, min_percent)
    assert len({size for _, _, size in expected}) > 8
    assert (
        sorted(
            collect_sorted_rows(
                Baskets(sold(spark, baskets), 4).groups(min_orders, min_percent)
            )
        )
        == expected
    )


def test_groups_products_in_large_orders_without_enumerating_all_pairs(spark):
    # The group has 450 million edges. The best seller (p6) is excluded because it appears in too many other orders.
    products = [f"p{i}" for i in range(30_000)]
    baskets = [
        [product for i, product in enumerate(products) if i % 7 != skip_offset]
        for skip_offset in range(5)
    ]
    groups = Baskets(sold(spark, [*baskets, *[["p6"]] * 96, *[["p13"]] * 95])).groups()
    sizes = groups.groupBy("group_id", "group_size").count()
    assert sorted(collect_sorted_rows(sizes)) == [("p0", 29_999, 29_999), ("p6", 1, 1)]


def test_connected_components_on_long_path_star_and_cycle_graphs(spark):
    nodes = random.Random(0).sample(range(1500), 1500)
    path = nodes[:1000]
    star = nodes[1000:1450]
    cycle = nodes[1450:]
    edges = [
        *pairwise(path),
        *((star[0], node) for node in star),
        *pairwise([*cycle, *cycle, *reversed(cycle)]),
    ]
    roots = connected_components(spark.createDataFrame(edges, "one int, other int"))
    assert sorted(collect_sorted_rows(roots)) == sorted(
        (node, min(g)) for g in (path, star, cycle) for node in g if node != min(g)
    )
