"""End-to-end tests for the corpus pipeline. The toxic text and the email address are synthetic."""

import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

import corpus_pipeline
from stocktide.llm import queries
from stocktide.llm.__main__ import QUERIES, main
from stocktide.llm.corpus import DOCUMENTS
from stocktide.llm.steps import STEP_SETTINGS, stored
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_random_text,
    vocabulary,
    with_conflicting_columns,
    write_corpus,
)

TOXIC = set(range(200, 230))
COPIES = {300, 301, 302}
PRIVATE = 400
LONG = 500


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    rng, words = random.Random(18), vocabulary(400)
    texts = {doc_id: make_random_text(rng, words, 100) for doc_id in range(230)}
    texts |= {doc_id: f"{texts[doc_id]} you worthless moron" for doc_id in TOXIC}
    texts |= {300: texts[0], 301: texts[1].upper(), 302: f"{texts[2]} and more"}
    texts |= {
        PRIVATE: "ask someone@example.org",
        LONG: make_random_text(rng, words, 50_000),
    } | dict(enumerate(EDGE_CASE_TEXTS, 600))
    rows = [
        (doc_id, text, ("a", "b", None)[doc_id % 3]) for doc_id, text in texts.items()
    ]
    rows += [rows[5], (None, "a text without an id", "a")]
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in range(0, 230, 2)]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), documents=rows, labels=labels
    )


@pytest.fixture(scope="module")
def results(spark, corpus):
    """Return the input and each stage's output, with extra columns that collide with intermediate column names."""
    docs_df = with_conflicting_columns(
        DOCUMENTS.read(spark, corpus),
        "score label identity pii pattern ticket drawn salt",
    )
    stage_outputs = {"input": docs_df}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = stage_outputs[name] = stored(stage(spark, docs_df, corpus), name)
    return stage_outputs


def ids(docs_df) -> Counter:
    return Counter(row.doc_id for row in docs_df.select("doc_id").collect())


def test_all_stages_except_last_preserve_schema(results):
    assert all(
        df.dtypes == results["input"].dtypes for df in list(results.values())[:-1]
    )


def test_toxicity_stage_removes_only_toxic_documents(results):
    assert ids(results["input"]) - ids(results["toxicity"]) == Counter(TOXIC)


def test_deduplication_keeps_one_document_per_group(results):
    assert ids(results["toxicity"]) - ids(results["near_duplicates"]) == Counter(
        {*COPIES, 5}
    )


def test_redaction_changes_only_pii(results):
    before_df, after_df = (
        results[name].select("doc_id", "text")
        for name in ("near_duplicates", "personal_data")
    )
    assert (ids(before_df), collect_sorted_rows(after_df.subtract(before_df))) == (
        ids(after_df),
        [(PRIVATE, "ask [EMAIL]")],
    )
    assert results["personal_data"].filter("NOT n_chars <=> length(text)").isEmpty()


def test_mixing_upsamples_some_documents_and_drops_others(results):
    assert set(ids(results["mixing"]).values()) == {1, 2, 3}
    assert {600, 601, 602} < set(ids(results["personal_data"])) - set(
        ids(results["mixing"])
    )


def test_tokenization_round_trips_every_mixed_row(results):
    assert ids(results["tokenizing"].filter("round_trip AND n_tokens > 0")) == ids(
        results["mixing"]
    )


def test_full_run_matches_stage_by_stage_output(spark, corpus, results):
    result_df = corpus_pipeline.run(spark, corpus)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        results["tokenizing"].select(*result_df.columns)
    )


def test_queries_and_pipeline_run_concurrently_and_return_no_rows_for_empty_tables(
    spark, tmp_path
):
    empty_corpus_dir = write_corpus(tmp_path)
    original_settings = list(map(spark.conf.get, STEP_SETTINGS))
    with ThreadPoolExecutor(6) as pool:
        counts = pool.map(
            lambda query: query(spark, empty_corpus_dir).count(),
            [corpus_pipeline.run, *QUERIES.values()],
        )
    assert list(counts) == [0] * 11
    assert list(map(spark.conf.get, STEP_SETTINGS)) == original_settings


def test_cli_writes_query_result_to_parquet(spark, corpus, tmp_path):
    assert (
        main(["source-mix", "--data", corpus, "--output", str(tmp_path / "mix")]) == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "mix"))
    ) == collect_sorted_rows(queries.source_mix(spark, corpus))
