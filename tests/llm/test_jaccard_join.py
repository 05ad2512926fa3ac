import random

import numpy as np
import pytest

from stocktide.llm import jaccard_join, queries
from stocktide.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    similar_pairs,
)
from stocktide.llm.totals import TaskSizes
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_df,
    make_random_text,
    compute_component_ids,
    vocabulary,
    with_conflicting_columns,
    words_of,
)

WORDS = vocabulary(3000)


def shingles(text: str | None, width: int) -> frozenset:
    words = words_of(text)
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


@pytest.fixture(scope="module")
def texts():
    """Return incrementally edited texts, combinations of shared passages, and pairs at the similarity thresholds."""
    rng = random.Random(5)
    samples = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "one two three", "x " * 50, "x " * 6]
    for _ in range(12):
        variants = [make_random_text(rng, WORDS, rng.randint(20, 150)).split()]
        for _ in range(14):
            words = list(rng.choice(variants))
            edit_pos = rng.randrange(20)
            words[edit_pos : edit_pos + rng.randint(0, 2)] = rng.choices(
                WORDS, k=rng.randint(0, 2)
            )
            variants.append(words)
        samples += map(" ".join, variants)
    passages = [
        make_random_text(rng, WORDS, length) for length in (5, 8, 12, 40, 60, 90)
    ]
    samples += [" ".join(rng.sample(passages, rng.randint(1, 4))) for _ in range(120)]
    for start, lengths in {0: (23, 20), 100: (23, 19), 200: (24, 20)}.items():
        samples += [" ".join(WORDS[start : start + length]) for length in lengths]
    long_text = make_random_text(rng, WORDS, 60_000)
    samples += [
        long_text,
        f"{long_text} end",
        long_text[: len(long_text) // 2] + make_random_text(rng, WORDS, 30_000),
    ]
    rng.shuffle(samples)
    return samples


def compute_intersection_and_union_sizes(
    sets: list[frozenset],
) -> tuple[np.ndarray, np.ndarray]:
    intersection = np.array([[len(a & b) for a in sets] for b in sets])
    sizes = np.array(list(map(len, sets)))
    return intersection, np.maximum(sizes[:, None] + sizes - intersection, 1)


@pytest.mark.parametrize(
    ("width", "percent", "sizes"),
    [(4, 85, TaskSizes()), (2, 60, TaskSizes(30_000, keys=25_000, fan_in=3))],
)
def test_near_duplicate_groups_match_brute_force(
    spark, texts, monkeypatch, width, percent, sizes
):
    monkeypatch.setattr(jaccard_join, "TILE", 4)
    docs_df = with_conflicting_columns(
        make_df(spark, "documents", enumerate(texts)),
        "size digest set_id component_id row",
    )
    shingle_sets = [shingles(text, width) for text in texts]
    intersection, union = compute_intersection_and_union_sizes(shingle_sets)
    ids = range(len(shingle_sets))
    expected = zip(
        ids,
        map(len, shingle_sets),
        compute_component_ids(100 * intersection >= percent * union, ids),
    )
    assert sorted(
        collect_sorted_rows(
            find_near_duplicate_groups(docs_df, width, percent / 100, sizes)
        )
    ) == list(expected)


def test_lists_each_similar_pair_of_distinct_sets_once(spark, texts):
    pairs_df, members_df = similar_pairs(make_df(spark, "documents", enumerate(texts)))
    shingle_sets = [shingles(text, 5) for text in texts]
    class_ids, (intersection, union) = [
        shingle_sets.index(s) if s else i for i, s in enumerate(shingle_sets)
    ], compute_intersection_and_union_sizes(shingle_sets)
    assert dict(members_df.select("doc_id", "class_id").collect()) == dict(
        enumerate(class_ids)
    )
    expected_pairs = [
        (a, b)
        for a, b in np.argwhere(5 * intersection >= 4 * union).tolist()
        if a == class_ids[a] < b == class_ids[b]
    ]
    assert sorted(collect_sorted_rows(pairs_df)) == [
        (a, b, intersection[a, b] / union[a, b]) for a, b in expected_pairs
    ]


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(6)
    candidate_counts = []
    original_links = jaccard_join._JaccardJoin.links

    def links_spy(join, pairs):
        candidate_counts.append(pairs.count())
        return original_links(join, pairs)

    monkeypatch.setattr(jaccard_join._JaccardJoin, "links", links_spy)
    words = make_random_text(rng, WORDS, 200).split()
    near_duplicates = [
        " ".join([*words[: i % 200], f"own{i}", *words[i % 200 :]]) for i in range(1500)
    ]
    groups_df = find_near_duplicate_groups(
        make_df(spark, "documents", enumerate(near_duplicates))
    )
    assert collect_sorted_rows(groups_df.groupBy("component_id").count()) == [(0, 1500)]
    assert sum(candidate_counts) < 20 * 1500


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    text_a, text_b, text_c = (
        " ".join(WORDS[start : start + 80]) for start in (0, 100, 200)
    )
    expected_rows = [
        (3, text_a),
        (3, text_b),
        (None, text_c),
        (8, None),
        (9, None),
        (10, ""),
    ]
    duplicate_rows = [
        (3, text_a),
        (4, text_a),
        (5, f"{text_a} more"),
        (None, text_b),
        (None, text_c),
        (8, None),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, "documents", duplicate_rows + expected_rows),
        "identity stays copies",
    )
    assert collect_sorted_rows(drop_near_duplicates(docs_df)) == sorted(
        ((*row, None, *["mine"] * 3) for row in expected_rows), key=repr
    )


def test_shingle_components_query_matches_sql(spark, medium_shop):
    assert_matches_sql(
        queries.shingle_components(spark, medium_shop),
        queries.SHINGLE_COMPONENTS_SQL,
        medium_shop,
    )
