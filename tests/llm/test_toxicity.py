"""Toxicity classifier tests. All abusive text is synthetic, built from English insults and generated words."""

import random

import numpy as np
import pyarrow as pa
import pytest

from stocktide.llm import queries, toxicity
from stocktide.llm.corpus import LABELS
from stocktide.llm.label_model import LabelModel
from stocktide.llm.voters import ENGLISH_VOTERS, Terms
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_df,
    make_random_text,
    vocabulary,
    with_conflicting_columns,
)

WORDS = vocabulary(600)
LABELLED_ABUSE = vocabulary(6, seed=1)
UNLABELLED_ABUSE = vocabulary(2, seed=2)
NEUTRAL_TEXT = " ".join(vocabulary(30, seed=3))


@pytest.fixture(scope="module")
def model(spark):
    """Train on a corpus with a heavily duplicated toxic text and some abusive terms only in unlabelled documents."""
    rng = random.Random(13)
    texts = []
    labels = [(None, 1), (1, None), (2, 7), (0, 1), (10**6, 1)]
    for i in range(2000):
        abusive_terms = [
            *LABELLED_ABUSE,
            "idiot!",
            "Scum",
            *(UNLABELLED_ABUSE if i >= 600 else []),
        ]
        insults = rng.sample(abusive_terms, 3) if i % 8 == 0 else []
        texts.append(
            " ".join([make_random_text(rng, WORDS, rng.randint(5, 80)), *insults])
        )
        labels += [(i, int(bool(insults)))] * (i < 600)
    duplicates = [
        (3000 + i, f"{NEUTRAL_TEXT} {' '.join(LABELLED_ABUSE[:3])}") for i in range(300)
    ]
    rows = [
        *enumerate(texts),
        *duplicates,
        (5, texts[5]),
        *((None, text) for text in [*EDGE_CASE_TEXTS, "SHUT UP, vermin"]),
    ]
    docs = with_conflicting_columns(
        make_df(spark, "documents", rows), "label toxic terms features weight"
    )
    return toxicity.train(
        docs,
        make_df(
            spark, "labels", labels + [(doc_id, 1) for doc_id, _ in duplicates[::3]]
        ),
    )


def predict_labels(spark, model, texts):
    scored = model.judge(
        with_conflicting_columns(
            make_df(spark, "documents", enumerate(texts)), "score predicted"
        )
    )
    assert all(0 <= row.score <= 1 for row in scored.collect())
    return [row.predicted for row in scored.orderBy("doc_id").collect()]


def test_terms_include_words_and_pattern_matches():
    terms = Terms(
        pa.array(["", "You IDIOTS,go—é2 go go", "... drop dead"]), ENGLISH_VOTERS
    )
    actual = sorted(
        zip(terms.text.tolist(), terms.distinct.take(terms.term).to_pylist())
    )
    first_terms = ["go", "go", "idiots", "you", "é2"]
    second_terms = ["<death wish>", "dead", "drop"]
    assert actual == [(1, term) for term in first_terms] + [
        (2, term) for term in second_terms
    ]
    assert terms.votes(ENGLISH_VOTERS).tolist() == [0, 1, 32]


def test_label_model_estimates_accuracies_and_detects_correlated_voter_without_labels():
    rng = np.random.default_rng(14)
    is_toxic = rng.random(100_000) < 0.2
    rates = np.array([[0.01, 0.02, 0.01, 0.03, 0.1], [0.7, 0.6, 0.8, 0.5, 0.4]])
    votes = rng.random((len(is_toxic), 5)) < rates[is_toxic.astype(int)]
    votes = np.column_stack([votes, votes[:, 4] ^ (rng.random(len(is_toxic)) < 0.01)])
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)
    fitted = LabelModel.fit(vote_patterns, counts, np.full(len(counts), np.nan))
    assert fitted.prevalence == pytest.approx(0.2, abs=0.01)
    assert fitted.accuracies == pytest.approx(
        [is_toxic[column].mean() for column in votes.T], abs=0.02
    )
    assert fitted.leaders.tolist() == [0, 1, 2, 3, 4, 4]
    assert fitted.posterior(
        np.array([[0, 0, 0, 0, 1, 1], [1, 0, 1, 0, 0, 0]], bool)
    ).round().tolist() == [0, 1]


def test_detects_mined_and_built_in_terms_including_at_end_of_long_text(spark, model):
    long_text = make_random_text(random.Random(15), WORDS, 500_000)
    texts = [
        " ".join(LABELLED_ABUSE[4:]),
        "what an IDIOT, such scum",
        f"{long_text} idiot scum",
        long_text,
    ]
    assert predict_labels(spark, model, texts) == [1, 1, 1, 0]


def test_does_not_flag_edge_cases_or_neutral_words_from_duplicated_toxic_text(
    spark, model
):
    assert not any(predict_labels(spark, model, [*EDGE_CASE_TEXTS, NEUTRAL_TEXT]))


def test_drop_toxic_preserves_duplicate_clean_rows_and_all_columns(spark, model):
    clean_rows = [(1, "fine"), (1, "fine"), (None, None)]
    docs = with_conflicting_columns(
        make_df(spark, "documents", [*clean_rows, (1, "idiot scum")]), "score"
    )
    assert collect_sorted_rows(model.drop_toxic(docs)) == [
        (*row, None, "mine") for row in clean_rows
    ]


def test_trains_from_built_in_voters_without_labels(spark):
    rng = random.Random(16)
    insults = [
        " ".join(rng.sample(["moron", "loser", "vile", "shit"], 2)) for _ in range(40)
    ] + [""] * 360
    texts = [f"{make_random_text(rng, WORDS, 30)} {insult}" for insult in insults]
    unsupervised_model = toxicity.train(
        make_df(spark, "documents", enumerate(texts)), make_df(spark, "labels", [])
    )
    assert predict_labels(spark, unsupervised_model, texts) == list(map(bool, insults))


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, large_shop):
    scored = queries.toxicity_scores(spark, large_shop).where("held_out")
    results = scored.join(LABELS.read(spark, large_shop), "doc_id").toPandas()
    # In this sample, abusive terms also occur in clean texts, and many appear in fewer than four labelled documents.
    assert results.predicted[results.toxic == 1].mean() >= 0.9
    assert results.predicted[results.toxic == 0].mean() <= 0.015
