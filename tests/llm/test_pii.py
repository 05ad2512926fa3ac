"""Tests for PII detection and redaction. All names, addresses, numbers and credentials are synthetic."""

import re
from hashlib import sha256
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from stocktide.llm import crf, queries
from stocktide.llm.corpus import DOCUMENTS
from stocktide.llm.pii import SPANS_TYPE, PiiFinder
from stocktide.llm.pii_examples import generate_synthetic_examples
from stocktide.llm.pii_patterns import PATTERNS, find_pattern_spans
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_df,
    with_conflicting_columns,
    write_corpus,
)


@pytest.fixture(scope="module")
def finder(spark):
    return PiiFinder.train(generate_synthetic_examples(spark))


@pytest.mark.parametrize(
    ("kind", "text", "found"),
    [
        (
            "email",
            "a.b+c@d-e.fg. x@nodot a@b.c_d@e.f",
            ["a.b+c@d-e.fg", "a@b.c", "_d@e.f"],
        ),
        (
            "ip",
            "1.2.3.255 1.2.3.256 0000001.2.3.4.5 999.1.2.3.4",
            ["1.2.3.255", "0000001.2.3.4"],
        ),
        ("ip", "9" * 10_000 + ".1.1.1", []),
        (
            "card",
            "4111 1111-1111 1111, 4111111111111112, 4111111111111111 7, 4222222222222",
            ["4111 1111-1111 1111"],
        ),
        (
            "phone",
            "+1 (555) 010-0199. +123456789 x +1234567890123456",
            ["+1 (555) 010-0199"],
        ),
    ],
    ids=["email", "ip", "huge number", "card", "phone"],
)
def test_discards_entire_match_when_validation_fails(kind, text, found):
    assert [
        text[start:end] for _, start, end in find_pattern_spans(text, kind)
    ] == found


@settings(max_examples=300, derandomize=True, database=None)
@given(
    strategies.lists(
        strategies.sampled_from(["a", "_", "@", ".", " ", "a@b.c", "@b.c"])
    ).map("".join)
)
def test_optimized_email_scan_matches_plain_regex(text):
    expected = [match.span() for match in re.finditer(PATTERNS["email"], text)]
    assert [span[1:] for span in find_pattern_spans(text, "email")] == expected


@pytest.mark.parametrize("background_lead", [0, 4])
def test_viterbi_and_forward_backward_match_brute_force(background_lead):
    rng = np.random.default_rng(17)
    lengths = np.array([3, 0, 1, 6, 2, 5, 0] * 3)
    emissions = rng.normal(0, 3, (lengths.sum(), 3)) + [background_lead, 0, 0]
    transitions = rng.normal(size=(3, 3))
    best_tags = []
    marginals = np.zeros_like(emissions)
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(np.unique([0, *np.cumsum(lengths)])):
        paths, token_indices = list(product(range(3), repeat=end - start)), range(
            start, end
        )
        path_weights = np.exp(
            [
                emissions[token_indices, path].sum()
                + transitions[(0, *path), (*path, 0)].sum()
                for path in paths
            ]
        )
        best_tags += paths[path_weights.argmax()]
        for path, prob in zip(paths, path_weights / path_weights.sum()):
            marginals[token_indices, path] += prob
            np.add.at(transition_counts, ((0, *path), (*path, 0)), prob)
    assert crf.decode_best_paths(emissions, lengths, transitions).tolist() == best_tags
    assert crf.forward_backward(emissions, lengths, transitions) == (
        pytest.approx(marginals),
        pytest.approx(transition_counts),
    )


def test_tagger_precision_and_recall_on_held_out_examples(spark, finder):
    rows = finder.find(generate_synthetic_examples(spark, 600, seed=99)).collect()
    expected = {
        (i, *span)
        for i, row in enumerate(rows)
        for span in row.spans
        if span not in row.pii.base
    }
    predicted = {
        (i, *span)
        for i, row in enumerate(rows)
        for span in row.pii.all
        if span not in row.pii.base
    }
    assert len(expected & predicted) >= 0.93 * max(len(expected), len(predicted))


def test_redact_masks_only_pii_spans(spark, finder):
    redactions = {
        "é🧺 met Dr. Zoë Quarrel, who lives at 12 Larch Hill Road.": "é🧺 met Dr. [NAME], who lives at [ADDRESS].",
        "write to z@example.org or use password: hq7Kp2xw91Lm now": "write to [EMAIL] or use password: [SECRET] now",
        "or +1 (555) 010-0199 4111111111111111 10.0.0.1 then": "or [PHONE] [CARD] [IP] then",
        "at 10.0.0.1@example.org": "at [EMAIL]",
        "x" * 500_000
        + " plain" * 800_000
        + " a@b.cd": "x" * 500_000
        + " plain" * 800_000
        + " [EMAIL]",
    }
    clean_texts = [
        *EDGE_CASE_TEXTS,
        "Under the Some Public License, Version 2.0.",
        "The The " * 9,
    ]
    expected_by_input = redactions | dict(zip(clean_texts, clean_texts))
    docs_df, expected_df = (
        with_conflicting_columns(
            make_df(spark, "documents", [(None, text) for text in texts] * 2),
            "pii spans",
        )
        for texts in (expected_by_input, expected_by_input.values())
    )
    assert collect_sorted_rows(finder.redact(docs_df)) == collect_sorted_rows(
        expected_df
    )


def test_tagger_has_no_false_positives_on_plain_prose(spark, finder, medium_shop):
    prose_df = DOCUMENTS.read(spark, medium_shop).filter(
        "text NOT RLIKE '[0-9@]|[A-Z]{16}'"
    )
    assert prose_df.count() > 800
    assert finder.find(prose_df).filter("size(pii.all) > 0").isEmpty()


@pytest.mark.parametrize(
    "rows", [[], [(None, None), ("some text", [(None, 0, 4), None])]]
)
def test_detects_only_pattern_matches_without_labelled_spans(spark, rows):
    pattern_only_finder = PiiFinder.train(
        spark.createDataFrame(rows, f"text string, spans {SPANS_TYPE}")
    )
    assert (
        pattern_only_finder.redact(make_df(spark, "documents", [(1, "Mr Ab a@b.c")]))
        .first()
        .text
        == "Mr Ab [EMAIL]"
    )


def test_personal_data_query_reports_span_counts_and_code_point_offsets(
    spark, tmp_path
):
    corpus_dir = write_corpus(
        tmp_path,
        documents=[
            (1, "🧺 1.2.3.4@a.bc met Mrs Ada Quill at +49 30 1234567"),
            (2, None),
        ],
    )
    pattern_spans = "email:2:14,ip:2:9,phone:36:50"
    assert collect_sorted_rows(queries.personal_data(spark, corpus_dir)) == [
        (
            1,
            1,
            1,
            0,
            1,
            sha256(pattern_spans.encode()).hexdigest(),
            "email:2:14,ip:2:9,name:23:32,phone:36:50",
        ),
        (2, 0, 0, 0, 0, sha256().hexdigest(), ""),
    ]
