import zlib
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest

from stocktide.llm import queries
from stocktide.llm.sharding import Shard, ShardTree, assign_shards, write_shards
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_df,
    with_conflicting_columns,
    write_corpus,
)

KEYS = np.arange(100_000, dtype=np.uint64)
WEIGHTED_SHARDS = [
    Shard(number % 2, number % 3, number, weight=1 + number % 4) for number in range(12)
]


def test_keys_are_distributed_in_proportion_to_shard_weights():
    shards = [*WEIGHTED_SHARDS, Shard(0, 0, 12, weight=9, in_service=False)]
    fractions = np.bincount(ShardTree(shards).place(KEYS), minlength=13) / len(KEYS)
    assert fractions == pytest.approx(
        [shard.weight * shard.in_service / 30 for shard in shards], rel=0.06
    )


@pytest.mark.parametrize("count", [3, 15, 16, 40, 41, 63])
def test_adding_shard_moves_proportional_share_of_keys_only_to_new_shard(count):
    before, after = (
        ShardTree.regular(num_shards).place(KEYS) for num_shards in (count, count + 1)
    )
    assert set(after[before != after]) == {count}
    assert np.mean(after == count) == pytest.approx(1 / (count + 1), rel=0.1)


def test_increasing_shard_weight_moves_keys_only_into_its_ancestor_subtrees():
    paths = np.array([shard.path for shard in WEIGHTED_SHARDS])
    reweighted = [replace(WEIGHTED_SHARDS[0], weight=6), *WEIGHTED_SHARDS[1:]]
    before, after = (
        paths[ShardTree(shards).place(KEYS)] for shards in (WEIGHTED_SHARDS, reweighted)
    )
    moved = (before != after).any(axis=1)
    divergence_levels = (before != after)[moved].argmax(axis=1)
    assert set(divergence_levels) == {0, 1, 2}
    assert (
        (after[moved] == paths[0]) | (np.arange(3) > divergence_levels[:, None])
    ).all()


@pytest.mark.parametrize(
    "shards",
    [[], [Shard(0, 0, 1)] * 2, [Shard(0, 0, 1, weight=0)], [Shard(0, 0, 1, 1, False)]],
)
def test_shard_tree_rejects_invalid_shards(shards):
    with pytest.raises(ValueError, match="shard"):
        ShardTree(shards)


def test_slots_are_contiguous_with_heavily_duplicated_rows(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = (
        [(5, "same")] * 300
        + [(None, text) for text in EDGE_CASE_TEXTS]
        + [(doc_id, "x") for doc_id in range(600)]
    )
    docs = with_conflicting_columns(
        make_df(spark, "documents", rows),
        "Shard slot rank row copy sort_run first_rank",
    )
    sharded = assign_shards(docs, ShardTree.regular(3))
    slots = defaultdict(list)
    assert collect_sorted_rows(sharded.drop("shard", "slot")) == collect_sorted_rows(
        docs.drop("shard", "slot")
    )
    for row in sharded.orderBy("doc_id", "slot").collect():
        slots[row.shard].append(row.slot)
    assert slots == {shard: list(range(len(slots[shard]))) for shard in range(3)}
    assert sharded.select("doc_id", "shard").distinct().count() == 601


def test_document_shards_measures_full_text_and_shards_by_id_only(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "é" * 2_000_000]
    corpus = write_corpus(
        tmp_path,
        documents=[(doc_id, text) for doc_id, text in enumerate(texts)]
        + [(0, "other")],
    )
    actual = queries.document_shards(spark, corpus).orderBy("doc_id", "size").collect()
    assert (actual[0].shard, actual[0].grown_shard) == (
        actual[1].shard,
        actual.pop(1).grown_shard,
    )
    encoded = [(text or "").encode() for text in texts]
    assert [row[1:4] for row in actual] == [
        (len(data) + 16, zlib.crc32(data), "key") for data in encoded
    ]


def test_write_shards_partitions_by_shard_and_sorts_by_slot(spark, tmp_path):
    docs = with_conflicting_columns(
        make_df(
            spark, "documents", [(doc_id, f"text {doc_id}") for doc_id in range(200)]
        ),
        "copy",
    )
    write_shards(docs, ShardTree.regular(3), str(tmp_path / "shards"))
    expected = (
        assign_shards(docs, ShardTree.regular(3)).orderBy("shard", "slot").collect()
    )
    files = sorted((tmp_path / "shards").glob("shard=*/*.parquet"))
    written = [
        (file.parent.name, row["text"])
        for file in files
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert written == [(f"shard={row.shard}", row.text) for row in expected]
