import math
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from stocktide.llm import hashing, queries, seating
from stocktide.llm.language_model import SamplerConfig, score_texts
from stocktide.llm.seating import PitmanYor
from stocktide.llm.totals import Routes, TaskSizes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_df,
    with_conflicting_columns,
    words_of,
)

KEYS = np.arange(40_000, dtype=np.uint64)
FAST_SAMPLER = SamplerConfig(
    PitmanYor(0.5, 2.0), PitmanYor(0.3, 1.0), burn_in=0, samples=2
)
END = " "


def seatings(num_customers: int, prior: PitmanYor) -> Counter:
    """Return the total weight of each table count by enumerating all Chinese restaurant process seatings."""
    arrangements = [((), 1.0)]
    for _ in range(num_customers):
        at_existing_table = [
            ((*sizes[:i], size + 1, *sizes[i + 1 :]), weight * (size - prior.discount))
            for sizes, weight in arrangements
            for i, size in enumerate(sizes)
        ]
        arrangements = at_existing_table + [
            ((*sizes, 1), weight) for sizes, weight in arrangements
        ]
    return sum(
        (Counter({len(sizes): weight}) for sizes, weight in arrangements), Counter()
    )


@pytest.mark.parametrize("shape", [0.2, 1.0, 30.0])
def test_gamma_samples_have_expected_mean_and_variance(shape):
    samples = hashing.sample_gamma(np.full(len(KEYS), shape), KEYS, "test")
    assert (samples.mean(), samples.var()) == pytest.approx((shape, shape), rel=0.06)


def test_gibbs_sampler_converges_to_exact_table_count_posterior():
    prior = PitmanYor(0.6, 1.5)
    dishes = [(5, 0.3), (3, 0.6)]
    table_counts = np.ones((2, len(KEYS)), int)
    for sweep in range(12):
        new_table_rate = prior.appetite(table_counts.sum(axis=0), KEYS, sweep)
        for dish, (num_customers, base_prob) in enumerate(dishes):
            table_counts[dish] = prior.draw_tables(
                np.full(len(KEYS), num_customers),
                new_table_rate * base_prob,
                KEYS,
                sweep,
                "at",
                dish,
            )
    exact_weights = {
        (s, t): weight_s
        * weight_t
        * 0.3**s
        * 0.6**t
        * math.prod(prior.parent_mass(k) for k in range(s + t))
        for s, weight_s in seatings(5, prior).items()
        for t, weight_t in seatings(3, prior).items()
    }
    state_counts = Counter(zip(*table_counts.tolist()))
    for state, weight in exact_weights.items():
        assert state_counts[state] / len(KEYS) == pytest.approx(
            weight / sum(exact_weights.values()), abs=0.007
        )


@pytest.mark.parametrize("rate", [0.001, 2.0, 60.0, 5000.0])
def test_approximate_table_counts_match_exact_sampling_at_cutoff(rate):
    sizes = seating.MAX_EXACT_CUSTOMERS, seating.MAX_EXACT_CUSTOMERS + 1
    exact, approximate = (
        PitmanYor(0.8, 1).draw_tables(
            np.full(5000, n), np.full(5000, rate), KEYS[:5000]
        )
        for n in sizes
    )
    assert approximate.mean() == pytest.approx(exact.mean(), rel=0.03)
    assert approximate.std() == pytest.approx(exact.std(), rel=0.1, abs=0.1)


def test_edge_case_scores_and_counts_match_closed_form_for_unique_training_tokens(
    spark,
):
    texts = ["a b c d", *EDGE_CASE_TEXTS, "B a d", "c " * 300_000]
    docs_df = with_conflicting_columns(
        make_df(spark, "documents", [*enumerate(texts), (None, "a b"), (8, "B a d")]),
        "row held_out",
    )
    scored_rows = score_texts(docs_df, F.col("doc_id") == 0, FAST_SAMPLER).collect()
    vocab = {*"abcd", END}
    bigrams = set(pairwise([END, *"abcd", END]))
    assert len(scored_rows) == len(texts) + 2
    for row in scored_rows:
        tokens, expected = [
            *words_of("a b" if row.doc_id is None else texts[row.doc_id]),
            END,
        ], 0.0
        for (context, word), count in Counter(pairwise([END, *tokens])).items():
            unigram_prob = (0.7 * (word in vocab) + (1 + 0.3 * 5) / 6) / (1 + 5)
            prob = (
                (0.5 * ((context, word) in bigrams) + 2.5 * unigram_prob) / 3
                if context in vocab
                else unigram_prob
            )
            expected += count * math.log10(prob)
        num_known = sum(token in vocab for token in tokens)
        assert row[1:5] == (row.doc_id != 0, len(tokens), num_known, 5)
        assert row.base_score == pytest.approx(
            num_known * math.log10(2) - len(tokens) * math.log10(11)
        )
        assert (row.score, row.perplexity) == pytest.approx(
            (expected, 10 ** (-expected / len(tokens)))
        )


def test_text_probabilities_sum_to_one_regardless_of_partitioning(spark):
    train_rows = (
        [(-1, "")] * 3000
        + [(-2, "a")] * 900
        + [(-3, "b")] * 200
        + [(-4, "a b")] * 9
        + [(-5, "b b a")]
    )
    all_texts = [
        " ".join(words)
        for length in range(8)
        for words in product("ab?", repeat=length)
    ]
    docs_df = make_df(
        spark, "documents", train_rows + list(enumerate(all_texts))
    ).repartition(3)
    single_partition_scores, partitioned_scores = (
        dict(
            score_texts(df, F.col("doc_id") < 0, FAST_SAMPLER, sizes)
            .select("doc_id", "score")
            .collect()
        )
        for df, sizes in [
            (docs_df.coalesce(1), TaskSizes()),
            (docs_df, TaskSizes(20_000, keys=1000, fan_in=3)),
        ]
    )
    assert partitioned_scores == pytest.approx(single_partition_scores, rel=1e-12)
    assert (
        1 - 1e-5
        < sum(
            10**score
            for doc_id, score in single_partition_scores.items()
            if doc_id >= 0
        )
        <= 1
    )


def test_blocks_with_shared_vocabulary_avoid_full_exchange_per_sweep(
    spark, monkeypatch
):
    key_counts = []

    def routes_spy(count: int, sizes: TaskSizes) -> Routes:
        key_counts.append(count)
        return Routes(count, sizes)

    monkeypatch.setattr("stocktide.llm.language_model.Routes", routes_spy)
    # Synthetic texts that share a 101-word vocabulary but have no word bigrams in common.
    texts = [" ".join(f"w{i * step % 101}" for i in range(101)) for step in range(1, 9)]
    scored_df = score_texts(
        make_df(spark, "documents", list(enumerate(texts))),
        F.lit(True),
        FAST_SAMPLER,
        TaskSizes(100),
    )
    assert [row.n_known for row in scored_df.collect()] == [102] * 8
    _, initial_count, per_sweep_count, _ = key_counts
    assert (initial_count, per_sweep_count < 2 * 102) == (8 * 102, True)


def test_empty_training_set_gives_every_token_probability_one(spark):
    scored_df = score_texts(
        make_df(spark, "documents", [(1, "a b")]),
        F.lit(None),
        SamplerConfig(burn_in=0, samples=1),
    )
    assert tuple(scored_df.first()) == (1, True, 3, 0, 0, 0.0, 0.0, 1.0)


def test_model_beats_unigram_baseline_on_held_out_documents(spark, medium_shop):
    scores_pdf = queries.language_model_scores(spark, medium_shop).toPandas()
    held_out_pdf = scores_pdf[scores_pdf.held_out]
    assert set(scores_pdf.train_tokens) == {
        scores_pdf.n_tokens[~scores_pdf.held_out].sum()
    }
    assert 0.1 < len(held_out_pdf) / len(scores_pdf) < 0.2
    assert (held_out_pdf.score > held_out_pdf.base_score).mean() > 0.9
