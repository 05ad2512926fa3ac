import subprocess
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given, settings, strategies
from pyspark import TaskContext
from pyspark.sql import functions as F

import stocktide
from stocktide.llm import jaccard_join, steps
from stocktide.llm.blocks import pack_arrays, unpack
from stocktide.llm.hashing import factorize_hashes
from stocktide.llm.steps import IntermediateTables, broadcast_if_small, salted_join
from stocktide.llm.words import split_words, rebatch_by_text_size
from tests.compare import collect_sorted_rows
from tests.llm.corpora import make_df, words_of

TEXTS = strategies.lists(
    strategies.text("ab é🧺\t\n\x0b\x1c\u00a0\x00", max_size=12), max_size=12
)


@settings(derandomize=True, database=None, deadline=None)
@given(TEXTS)
def test_splits_words_on_ascii_whitespace_and_text_boundaries(texts):
    words = split_words(pa.array(["skipped", *texts])[1:])
    actual = list(
        zip(words.texts, words.starts, words.distinct.take(words.codes).to_pylist())
    )
    expected = [(i, word) for i, text in enumerate(texts) for word in words_of(text)]
    assert [(i, word) for i, _, word in actual] == expected
    assert all(
        texts[i].encode().startswith(word.encode(), start) for i, start, word in actual
    )


@settings(derandomize=True, database=None, deadline=None)
@given(strategies.lists(TEXTS, max_size=5), strategies.integers(1, 300))
def test_rebatching_preserves_texts_and_order(text_batches, max_bytes):
    batches = (
        pa.record_batch({"text": pa.array(texts, pa.string())})
        for texts in text_batches
    )
    assert [
        text
        for batch in rebatch_by_text_size(batches, max_bytes)
        for text in batch["text"].to_pylist()
    ] == sum(text_batches, [])


@settings(derandomize=True, database=None, deadline=None)
@given(strategies.lists(strategies.lists(strategies.integers(0, 2**64 - 1))))
def test_pack_unpack_round_trip(value_lists):
    unpacked = unpack(
        pack_arrays(*(np.array(values, np.uint64) for values in value_lists))
    )
    assert [array.view(np.uint64).tolist() for array in unpacked] == value_lists


@settings(derandomize=True, database=None, deadline=None)
@given(strategies.lists(strategies.integers(0, 2**64 - 1) | strategies.integers(0, 9)))
def test_factorize_distinguishes_hashes_differing_only_in_low_bits(hashes):
    distinct, codes = factorize_hashes(np.array(hashes, np.uint64))
    assert (distinct.tolist(), distinct[codes].tolist()) == (
        sorted(set(hashes)),
        hashes,
    )


def test_salted_join_distributes_hot_key_without_aqe_or_broadcast(spark, request):
    request.getfixturevalue("settings")(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    skewed_df = spark.range(6000, numPartitions=2).selectExpr(
        "id", "if(id % 2 = 0, 0, nullif(id, 7)) AS key", "1 AS salt"
    )
    lookup_df = spark.range(3000, numPartitions=2).selectExpr(
        "id AS key", "-id AS value"
    )
    joined_df = salted_join(skewed_df, lookup_df, ["key"], "id", "left")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", "left")
    )
    assert (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("value").alias("n"))
        .agg(F.max("n"))
        .first()[0]
        < 600
    )


def test_broadcasts_only_tables_within_row_limit(spark, monkeypatch):
    monkeypatch.setattr(steps, "BROADCAST_ROWS", 10)
    small_df = spark.range(10)
    large_df = spark.range(11)
    assert broadcast_if_small(small_df) is not small_df
    assert broadcast_if_small(large_df) is large_df


def test_intermediate_tables_are_deleted_on_replacement_or_context_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with IntermediateTables() as tables:
        first_df = tables.store(spark.range(3), "trial-step")
        assert (
            tables.store(
                first_df.filter("id > 0"), "trial-step", replacing=first_df
            ).count()
            == 2
        )
        assert len(list(checkpoint_dir.glob("*/trial-step-*"))) == 1
    assert not any(checkpoint_dir.glob("*/trial-step-*"))


def test_task_retries_do_not_change_results(spark, monkeypatch):
    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")

        return original_map_in_arrow(df, fail_first_attempt, schema)

    docs_df = make_df(
        spark,
        "documents",
        enumerate(["a b c d e f g h i j", "a b c d e f g h i j k", "other"] * 2),
    )
    original_map_in_arrow = type(docs_df).mapInArrow
    monkeypatch.setattr(type(docs_df), "mapInArrow", flaky_map_in_arrow)
    assert [
        row[2]
        for row in collect_sorted_rows(jaccard_join.find_near_duplicate_groups(docs_df))
    ] == [0, 0, 2, 0, 0, 2]


def test_core_library_does_not_import_llm_subpackage():
    script = "import sys, stocktide.cli as cli; cli.ready_made_queries(); sys.exit('stocktide.llm' in sys.modules)"
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=Path(stocktide.__file__).parents[1],
        check=True,
    )
