import random
from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings, strategies

from stocktide.llm import queries
from stocktide.llm.mixing import plan_mix
from stocktide.llm.quotas import (
    COST_STEPS,
    allocate_capped_targets,
    solve_min_cost_flow,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_df,
    with_conflicting_columns,
    words_of,
    write_corpus,
)


def test_caps_targets_and_redistributes_excess_iteratively():
    limits = {"a": 10, "b": 28, "c": 900, None: 900, "d": 5}
    weights = {"a": 1, "b": 1, "c": 1, None: 1}
    assert allocate_capped_targets(limits, weights, 100) == {
        "a": 10,
        "b": 28,
        "c": 31,
        None: 31,
        "d": 0,
    }
    assert allocate_capped_targets({"a": 3, "b": 0}, {"a": 1, "b": 1}, 100) == {
        "a": 3,
        "b": 0,
    }


def compute_word_cost(pattern_size: int, num_words: int) -> int:
    """Return the cost of sampling ``num_words`` words, where each costs the 1-based index of its cost step."""
    return sum(
        -(-position * COST_STEPS // pattern_size)
        for position in range(1, num_words + 1)
    )


@settings(max_examples=40, deadline=None, derandomize=True, database=None)
@given(
    *[
        strategies.tuples(*[strategies.integers(0, max_value)] * 3)
        for max_value in (3, 5)
    ]
)
def test_min_cost_max_flow_matches_brute_force(pattern_sizes, source_quotas):
    sizes = dict(zip([("a",), ("a", "b"), ("b", "c")], pattern_sizes))
    quotas = dict(zip("abc", source_quotas))
    arcs = [(pattern, source) for pattern in sizes for source in pattern]

    def compute_objective(arc_flows):
        outflow, inflow = Counter(), Counter()
        for (pattern, source), num_words in zip(arcs, arc_flows):
            outflow[pattern] += num_words
            inflow[source] += num_words
        if all(outflow[key] <= 2 * sizes[key] for key in sizes) and all(
            inflow[key] <= quotas[key] for key in quotas
        ):
            return sum(arc_flows), -sum(
                compute_word_cost(sizes[key], outflow[key]) for key in sizes
            )

    flow = solve_min_cost_flow(sizes, quotas, max_passes=2)
    optimum = max(
        filter(
            None,
            map(
                compute_objective,
                product(*(range(quotas[source] + 1) for _, source in arcs)),
            ),
        )
    )
    assert (
        compute_objective([flow[pattern][source] for pattern, source in arcs])
        == optimum
    )


def test_assigns_shared_documents_to_constrained_source_to_avoid_repeats(spark):
    memberships = [
        ["web"],
        ["web", "science", "web"],
        ["science", "web"],
        [],
        ["web"],
        None,
    ]
    rows = [
        (doc_id, "five words in each text", memberships[doc_id % 6])
        for doc_id in range(300)
    ]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, text string, topics array<string>"
    )
    mix = plan_mix(docs_df, {"web": 1, "science": 1}, share=2 / 3, source="topics")
    assert (mix.source_sizes, mix.targets["web"]) == (
        {"science": 500, "web": 1000, None: 250},
        500,
    )
    assignments = {
        (row.doc_id % 6, *row.drawn_for) for row in mix.draws(docs_df).collect()
    }
    assert assignments == {
        (0, "web"),
        (1, "science"),
        (2, "science"),
        (3,),
        (4, "web"),
        (5,),
    }


def test_each_source_is_within_half_a_document_of_target(spark, tmp_path):
    rng = random.Random(3)
    sources = ["Z"] * 12 + ["a"] * 4 + ["～"] * 3 + [None] * 3 + ["🧺"] * 3
    rows = [
        (doc_id, "word " * rng.randint(1, 30), rng.choice(sources))
        for doc_id in range(1500)
    ]
    rows += [(None, text, "") for text in EDGE_CASE_TEXTS] + [
        (-1, "word " * 300, "b"),
        (-2, None, "c"),
    ]
    actual = (
        queries.source_mix(spark, write_corpus(tmp_path, documents=rows))
        .toArrow()
        .to_pylist()
    )
    source_sizes = Counter()
    for _, text, source in rows:
        source_sizes[source] += len(words_of(text))
    assert sorted(row["size"] for row in actual) == sorted(
        len(words_of(row[1])) for row in rows
    )
    assert all(
        row["taken"] <= 3 * row["size"]
        and row["source_size"] == source_sizes[row["source"]]
        for row in actual
    )
    words_per_weight = (
        source_sizes.total() - 3 * source_sizes[""] - 3 * source_sizes["b"]
    ) / 11
    weights = {"Z": 2, "a": 3, "～": 3, "🧺": 1, None: 2}
    for source in source_sizes:
        source_rows = [row for row in actual if row["source"] == source]
        target = (
            words_per_weight * weights[source]
            if source in weights
            else 3 * source_sizes[source]
        )
        assert [row["target"] for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert abs(sum(row["taken"] for row in source_rows) - target) <= 16


def test_mix_depends_on_seed_not_partitioning_and_preserves_columns(spark):
    rows = [(doc_id, "a b c", "x") for doc_id in range(200)] + [
        (7, "long " * 200_000, "y")
    ] * 2
    docs_df = with_conflicting_columns(
        make_df(spark, "documents", rows), "pattern ticket turns drawn size"
    )
    mixes = [
        collect_sorted_rows(
            plan_mix(
                docs_df.repartition(num_partitions), {"x": 1, "y": 1000}, seed=seed
            ).apply(docs_df)
        )
        for num_partitions, seed in [(1, 0), (5, 0), (1, 1)]
    ]
    assert mixes[0] == mixes[1] != mixes[2]
    assert set(mixes[0]) <= set(collect_sorted_rows(docs_df))
    assert Counter(row[2] for row in mixes[0]) == {"x": 133, "y": 2}
