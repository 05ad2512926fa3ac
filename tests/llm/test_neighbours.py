import numpy as np
import pytest

from stocktide.llm import queries
from stocktide.llm.graph_search import find_nearest_neighbours
from stocktide.llm.neighbour_graph import SHORTCUT_EDGES, build_graph
from tests.llm.corpora import (
    INVALID_VECTORS,
    random_vector_at_cosine,
    make_df,
    with_conflicting_columns,
    write_corpus,
)


def test_recall_against_brute_force_with_many_exact_and_near_duplicates(spark):
    rng = np.random.default_rng(9)
    base_vectors = rng.normal(size=(2500, 24))
    vectors = np.vstack(
        [
            base_vectors,
            [base_vectors[0]] * 900,
            [random_vector_at_cosine(rng, base_vectors[1], 0.995) for _ in range(600)],
        ]
    )
    embeddings_df = make_df(spark, "embeddings", enumerate(vectors.tolist()))
    graph = build_graph(embeddings_df, degree=12)
    assert graph.size == graph.nodes.count() == 3100
    assert (
        graph.nodes.selectExpr("max(size(links))").first()[0]
        <= 2 * 12 + 1 + SHORTCUT_EDGES
    )
    result_pdf = find_nearest_neighbours(
        graph, embeddings_df.where("vec_id % 20 = 0"), k=5, beam=48, part_nodes=700
    ).toPandas()

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert result_pdf.score.to_numpy() == pytest.approx(
        (unit_vectors[result_pdf.query_id] * unit_vectors[result_pdf.vec_id]).sum(
            axis=1
        ),
        abs=1e-14,
    )
    hits = 0
    for query_id, ranked_pdf in result_pdf.sort_values("rank").groupby("query_id"):
        cosines = np.where(
            np.arange(len(unit_vectors)) == query_id,
            -2,
            (unit_vectors * unit_vectors[query_id]).sum(axis=1),
        )
        assert list(ranked_pdf["rank"]) == [1, 2, 3, 4, 5]
        assert ranked_pdf.score.is_monotonic_decreasing
        hits += len(
            set(ranked_pdf.vec_id) & set(np.argsort(-cosines, kind="stable")[:5])
        )
    assert hits / (5 * 200) >= 0.95


def test_unindexed_queries_find_correct_cluster_among_many_tight_clusters(spark):
    rng = np.random.default_rng(19)
    centres = rng.normal(size=(100, 16))
    rows = [
        (vec_id, random_vector_at_cosine(rng, centres[vec_id % 100], 0.99).tolist())
        for vec_id in range(2000)
    ]
    graph = build_graph(
        make_df(spark, "embeddings", rows), degree=8, settled_below=0.02
    )
    result_df = find_nearest_neighbours(
        graph, make_df(spark, "embeddings", enumerate(centres.tolist())), beam=64
    )
    assert result_df.where("vec_id % 100 = query_id").count() >= 0.95 * 500


def test_breaks_ties_by_smallest_id_and_excludes_invalid_rows(spark, tmp_path):
    valid_rows = [
        (0, [1, 0]),
        (9, [2, 0]),
        (9, [2, 0]),
        (9, [0, 1]),
        (4, [1e300]),
        (7, [0, 1e-300, 0]),
        (50, [-1, 0]),
    ]
    invalid_rows = [
        (None, [1, 0]),
        *((100 + 50 * i, vector) for i, vector in enumerate(INVALID_VECTORS)),
    ]
    result_df = queries.nearest_embeddings(
        spark, write_corpus(tmp_path, embeddings=valid_rows + invalid_rows)
    )
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    expected = [
        (0, 4, 1),
        (0, 9, 1),
        (0, 7, 0),
        (0, 50, -1),
        (50, 7, 0),
        (50, 9, 0),
        (50, 0, -1),
        (50, 4, -1),
    ]
    assert result_df.orderBy("query_id", "rank").drop("rank").collect() == expected


def test_unindexed_query_finds_single_row_despite_conflicting_columns(spark):
    embeddings_df, query_df = (
        with_conflicting_columns(
            make_df(spark, "embeddings", [row]), "node digest query score rank unit"
        )
        for row in [(1, [3.0, 4.0]), (2, [1.0, 0.0, 0.0])]
    )
    assert find_nearest_neighbours(build_graph(embeddings_df), query_df).collect() == [
        (2, 1, 1, pytest.approx(0.6))
    ]
