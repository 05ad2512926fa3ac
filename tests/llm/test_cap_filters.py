from itertools import product

import numpy as np
import pytest

from stocktide.llm import queries
from stocktide.llm.cap_filters import CapFilters, find_near_duplicate_vectors
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.llm.corpora import (
    INVALID_VECTORS,
    random_vector_at_cosine,
    make_df,
    compute_component_ids,
    with_conflicting_columns,
    write_corpus,
)


def random_unit_vectors(rng, count):
    vectors = rng.normal(size=(count, 64))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.fixture(scope="module")
def vectors():
    """Return unrelated vectors, pairs just above and below the threshold, a chain, a loose cluster and exact duplicates."""
    rng = np.random.default_rng(10)
    samples = list(random_unit_vectors(rng, 400))
    samples += [
        random_vector_at_cosine(rng, samples[i], 0.95 + (-1) ** i * 1e-9)
        for i in range(100)
    ]
    for _ in range(30):
        samples.append(random_vector_at_cosine(rng, samples[-1], 0.96))
    samples += [
        random_vector_at_cosine(rng, samples[200], rng.uniform(0.96, 0.999))
        for _ in range(120)
    ] + [samples[200]] * 40
    return rng.permutation(samples)


def test_list_decoding_finds_exactly_the_filters_above_threshold():
    filters = CapFilters(64, 0.25, lists=3, words=8, codes=2, seed=0)
    unit_vectors = random_unit_vectors(np.random.default_rng(11), 60)
    directions = np.array(
        [
            sum(codewords)
            for code in range(2)
            for codewords in product(*filters.word_lists(code))
        ]
    )
    assert np.linalg.norm(directions, axis=1) == pytest.approx(1)
    pass_matrix = (unit_vectors @ directions.T >= 0.25).astype(int)
    filter_ids = filters.passed_by(unit_vectors).to_pylist()
    assert [
        [len(set(left) & set(right)) for left in filter_ids] for right in filter_ids
    ] == (pass_matrix @ pass_matrix.T).tolist()


@pytest.mark.parametrize("corpus_size", [1000, 10**9])
def test_pairs_at_threshold_share_a_filter_and_unrelated_pairs_do_not(corpus_size):
    rng = np.random.default_rng(12)
    filters = CapFilters.design(corpus_size, 64, 0.95, 1e-3, seed=0)
    anchors = random_unit_vectors(rng, 500)
    neighbours = np.array(
        [random_vector_at_cosine(rng, anchor, 0.95) for anchor in anchors]
    )
    anchor_filters, neighbour_filters = (
        list(map(set, filters.passed_by(batch).to_pylist()))
        for batch in (anchors, neighbours)
    )
    assert sum(map(set.isdisjoint, anchor_filters, neighbour_filters)) <= 3
    assert sum(map(set.isdisjoint, anchor_filters, neighbour_filters[1:])) >= 490


def test_counts_each_edge_once_when_filters_are_tiled(spark, vectors):
    adjacency = (vectors @ vectors.T >= 0.95) & ~np.eye(len(vectors), dtype=bool)
    component_ids = compute_component_ids(adjacency, range(len(vectors)))
    result_df = find_near_duplicate_vectors(
        make_df(spark, "embeddings", enumerate(vectors.tolist())), tile=16
    )
    assert sorted(collect_sorted_rows(result_df)) == [
        (i, adjacency[i].sum(), component_id, i == component_id)
        for i, component_id in enumerate(component_ids)
    ]


def test_embedding_duplicates_query_matches_sql(spark, vectors, tmp_path):
    corpus_dir = write_corpus(
        tmp_path, embeddings=enumerate([*vectors[:300].tolist(), *INVALID_VECTORS * 2])
    )
    assert_matches_sql(
        queries.embedding_duplicates(spark, corpus_dir),
        queries.EMBEDDING_DUPLICATES_SQL,
        corpus_dir,
    )


def test_handles_duplicate_rows_null_ids_mixed_dimensions_and_extreme_magnitudes(spark):
    rows = [
        (5, [1, 0]),
        (5, [1, 0]),
        (None, [1e300]),
        (2, [1e-300, 0, 0]),
        (None, [0, 1]),
        (7, [-1, 0]),
        (8, None),
    ]
    result_df = find_near_duplicate_vectors(
        with_conflicting_columns(
            make_df(spark, "embeddings", rows), "row digest node kept filters"
        )
    )
    duplicates = [
        (2, 3, 2, True),
        (5, 3, 2, False),
        (5, 3, 2, False),
        (None, 3, 2, False),
    ]
    singletons = [(7, 0, 7, True), (8, 0, 8, True), (None, 0, None, False)]
    assert sorted(collect_sorted_rows(result_df), key=repr) == sorted(
        duplicates + singletons, key=repr
    )
