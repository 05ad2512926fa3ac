"""Toxicity scoring with a linear classifier trained by weak supervision.

1. Mine lexicons from the labelled documents and add them to the built-in voters (labelling functions).
2. Apply all voters to every document and fit a label model that estimates their reliability from their agreement.
3. Use the label model's posteriors as soft labels for the whole corpus. Select terms correlated with these labels as
   features, including terms that no voter covers, and fit a logistic regression on them.

Features are capped term counts with no length normalisation, so a few insults count as much in a long text as in a
short one.
"""

import math
import zlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.llm.label_model import LabelModel
from stocktide.llm.steps import IntermediateTables, broadcast_if_small
from stocktide.llm.voters import ENGLISH_VOTERS, Terms, Voter, terms_of
from stocktide.llm.words import split_by_bytes, rebatch_by_text_size, sanitize_text

THRESHOLD = 0.3
MINED_VOTERS = 6
# Minimum fraction of the labelled texts containing a mined word that must be toxic.
MINED_PRECISION = 0.9
# These limit the number of distinct vote patterns in the label model and the number of classifier weights.
MAX_VOTERS = 18
MAX_FEATURES = 20_000
# L1 regularisation strength, relative to the log loss summed over documents.
L1_PENALTY = 0.2
EXAMPLES_PER_TASK = 500_000
BATCH_BYTES = 4_000_000


@dataclass(frozen=True)
class ToxicityModel:
    """A linear toxicity classifier, with the voters and label model used to train it."""

    weights: Mapping[str, float]
    intercept: float
    voters: Sequence[Voter]
    label_model: LabelModel

    def score(self, text: Column) -> Column:
        """Return the probability that each text is toxic. Null and empty texts are scored by the intercept alone."""
        vocabulary = list(self.weights)
        weights = np.array(list(self.weights.values()))

        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            margins = np.full(len(texts), self.intercept)
            for chunk in split_by_bytes(texts, BATCH_BYTES):
                terms = Terms(texts[chunk], self.voters)
                text_indices, term_indices = terms.among(vocabulary)
                margins[chunk] += np.bincount(
                    text_indices, weights[term_indices], terms.count
                )
            return pa.array(np.exp(-np.logaddexp(0, -margins)))

        return score(sanitize_text(text))

    def judge(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add or replace the columns ``score`` and ``predicted`` (1 if the score is at least ``threshold``, else 0)."""
        scored = docs.withColumn("score", self.score(F.col("text")))
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows whose text scores below ``threshold``, preserving all columns."""
        return docs.filter(self.score(F.col("text")) < threshold)


def train(
    docs: DataFrame, labels: DataFrame, voters: Sequence[Voter] = ENGLISH_VOTERS
) -> ToxicityModel:
    """Train on all of ``docs`` (doc_id, text). ``labels`` (doc_id, toxic) may cover all, some or none of them.

    Ids are used only to join labels; scores depend on the text alone. Labels with a null id or a value other than 0 or
    1 are treated as missing, and multiple labels for one id are averaged. Null texts are treated as empty, rows are not
    deduplicated, and other columns are ignored. With no documents, the model scores every text at the prior of 0.1.
    """
    if len(voters) > (voter_limit := MAX_VOTERS - MINED_VOTERS - 1):
        raise ValueError(
            f"give at most {voter_limit} voters; several lexicons can be joined in one"
        )
    doc_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.round(F.avg("toxic"), 1).alias("label"))
    )
    with IntermediateTables() as steps:
        texts = docs.select("doc_id", sanitize_text(F.col("text")).alias("text"))
        texts = texts.join(
            broadcast_if_small(steps.store(doc_labels, "labels")), "doc_id", "left"
        ).drop("doc_id")
        voters = (
            *voters,
            *_mine_voters(texts.filter("label IS NOT NULL"), voters, steps),
        )
        all_words = sorted({word for voter in voters for word in voter.words})
        voters = (*voters, Voter("repeated abuse", all_words, at_least=2))
        label_model = _fit_label_model(texts, voters)

        def compute_soft_labels(terms: Terms, known_labels: np.ndarray) -> np.ndarray:
            return np.where(
                np.isnan(known_labels),
                label_model.posterior(_unpack_votes(terms.votes(voters), len(voters))),
                known_labels,
            )

        features = set(
            _select_predictive_terms(texts, voters, compute_soft_labels, 0.5, steps)
        ).union(*map(terms_of, voters))
        weights, intercept = _fit_classifier(
            texts, voters, compute_soft_labels, sorted(features), steps
        )
    return ToxicityModel(weights, intercept, voters, label_model)


def _map_terms(
    texts: DataFrame, voters: Sequence[Voter], batch_fn: Callable, schema: str
) -> DataFrame:
    """Apply ``batch_fn`` to each batch's ``Terms`` and labels to build the output columns. Missing labels are NaN."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, BATCH_BYTES):
            yield pa.record_batch(
                batch_fn(
                    Terms(batch["text"], voters),
                    batch["label"].to_numpy(zero_copy_only=False),
                )
            )

    return texts.mapInArrow(process_batches, schema)


def _select_predictive_terms(
    texts: DataFrame,
    voters: Sequence[Voter],
    label_fn: Callable,
    min_precision: float,
    steps: IntermediateTables,
) -> list[str]:
    """Return the terms that exceed ``min_precision`` and are significant given the vocabulary size, strongest first.

    ``label_fn`` returns each text's label, or NaN to exclude the text.
    """

    def count_terms(terms: Terms, known_labels: np.ndarray) -> dict:
        labels = label_fn(terms, known_labels)[terms.text]
        num_terms = len(terms.distinct)
        mask = terms.is_first_use & ~np.isnan(labels)
        doc_freq, toxic_freq = (
            np.bincount(terms.term[mask], weights, num_terms)
            for weights in (None, labels[mask])
        )
        return {
            "term": terms.distinct,
            "texts": doc_freq,
            "toxic": toxic_freq.astype(float),
        }

    counts = _map_terms(
        texts, voters, count_terms, "term string, texts long, toxic double"
    ).filter("texts > 0")
    counts = steps.store(
        counts.groupBy("term").sum().toDF("term", "texts", "toxic"), "term-counts"
    )
    vocab_size, total_count, toxic_count = counts.agg(
        F.count("*"), F.sum("texts"), F.sum("toxic")
    ).first()
    base_rate = ((toxic_count or 0) + 1) / ((total_count or 0) + 2)
    rate = (F.col("toxic") + 0.01) / (F.col("texts") + 0.02)
    log_likelihood_ratio = F.col("toxic") * F.log(rate / base_rate) + F.expr(
        "texts - toxic"
    ) * F.log((1 - rate) / (1 - base_rate))
    selected = counts.filter(
        (rate > max(min_precision, base_rate))
        & (log_likelihood_ratio > math.log(vocab_size + 1))
    )
    return [
        term
        for (term,) in selected.orderBy(log_likelihood_ratio.desc(), "term")
        .select("term")
        .take(MAX_FEATURES)
    ]


def _mine_voters(
    labelled: DataFrame, voters: Sequence[Voter], steps: IntermediateTables
) -> list[Voter]:
    """Build lexicon voters from the three most predictive terms of each toxic text that ``voters`` miss.

    Keeping only the top three excludes the benign words of a heavily duplicated toxic text. The terms are
    hash-partitioned across several voters so that the label model can compare their votes.
    """

    def mask_covered_positives(terms: Terms, known_labels: np.ndarray) -> np.ndarray:
        return np.where(
            (known_labels > 0) & (terms.votes(voters) > 0), np.nan, known_labels
        )

    candidates = _select_predictive_terms(
        labelled, voters, mask_covered_positives, MINED_PRECISION, steps
    )

    def select_top_terms(terms: Terms, known_labels: np.ndarray) -> dict:
        text_indices, term_indices = terms.among(candidates)
        term_indices = term_indices[np.lexsort((term_indices, text_indices))]
        is_top = (
            np.arange(len(text_indices)) - np.searchsorted(text_indices, text_indices)
            < 3
        )
        return {
            "place": np.unique(
                term_indices[
                    is_top
                    & (mask_covered_positives(terms, known_labels) > 0)[text_indices]
                ]
            )
        }

    top_indices = _map_terms(
        labelled.filter("label >= 0.5"), voters, select_top_terms, "place int"
    ).distinct()
    lexicons = [[] for _ in range(MINED_VOTERS)]
    for term in sorted(candidates[index] for (index,) in top_indices.collect()):
        lexicons[zlib.crc32(term.encode()) % MINED_VOTERS].append(term)
    return [
        Voter(f"mined {bucket}", tuple(terms))
        for bucket, terms in enumerate(lexicons)
        if terms
    ]


def _fit_label_model(texts: DataFrame, voters: Sequence[Voter]) -> LabelModel:
    def apply_voters(terms: Terms, known_labels: np.ndarray) -> dict:
        return {"ballot": terms.votes(voters), "label": known_labels}

    vote_counts = (
        _map_terms(texts, voters, apply_voters, "ballot long, label double")
        .groupBy("ballot", "label")
        .count()
        .toArrow()
    )
    vote_masks, labels, counts = (column.to_numpy() for column in vote_counts.columns)
    return LabelModel.fit(_unpack_votes(vote_masks, len(voters)), counts, labels)


def _fit_classifier(
    texts: DataFrame,
    voters: Sequence[Voter],
    label_fn: Callable,
    features: Sequence[str],
    steps: IntermediateTables,
) -> tuple[dict[str, float], float]:
    """Fit a logistic regression on soft labels and return its non-zero weights and intercept.

    Texts with identical features are aggregated into two weighted examples, one toxic and one clean.
    """

    def extract_features(terms: Terms, known_labels: np.ndarray) -> dict:
        text_indices, term_indices = terms.among(features)
        matched_terms = pa.array(features, pa.string()).take(
            term_indices[np.lexsort((term_indices, text_indices))]
        )
        offsets = np.searchsorted(text_indices, np.arange(terms.count + 1))
        return {
            "terms": pa.ListArray.from_arrays(offsets, matched_terms),
            "toxic": label_fn(terms, known_labels),
        }

    grouped = _map_terms(
        texts, voters, extract_features, "terms array<string>, toxic double"
    ).groupBy("terms")
    sums = steps.store(
        grouped.agg(
            F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")
        ),
        "examples",
    )
    num_groups, total_toxic, total_clean = (
        sums.agg(F.count("*"), F.sum("toxic"), F.sum("clean")).fillna(0).first()
    )
    if num_groups < 2 or not total_toxic or not total_clean:
        return {}, math.log((total_toxic + 0.1) / (total_clean + 0.9))
    examples = sums.selectExpr(
        "terms", "stack(2, 1D, toxic, 0D, clean) AS (label, weight)"
    )
    vectors = CountVectorizerModel.from_vocabulary(
        features, "terms", "features"
    ).transform(examples)
    penalty = L1_PENALTY / (total_toxic + total_clean)
    regression = LogisticRegression(
        weightCol="weight", regParam=penalty, elasticNetParam=1.0, standardization=False
    )
    model = regression.fit(vectors.repartition(num_groups // EXAMPLES_PER_TASK + 1))
    weights = zip(features, model.coefficients.toArray().tolist())
    return {term: weight for term, weight in weights if weight}, model.intercept


def _unpack_votes(vote_masks: np.ndarray, num_voters: int) -> np.ndarray:
    return (vote_masks[:, None] >> np.arange(num_voters) & 1).astype(bool)
