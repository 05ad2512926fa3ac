"""Pipeline that turns raw documents into a tokenized training mix.

Each stage reads the previous stage's output, which is materialized as Parquet in the shared directory. All stages
except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktide.llm.bpe import round_trip_documents
from stocktide.llm.corpus import DOCUMENTS
from stocktide.llm.jaccard_join import drop_near_duplicates
from stocktide.llm.mixing import plan_mix
from stocktide.llm.pii import PiiFinder
from stocktide.llm.pii_examples import generate_synthetic_examples
from stocktide.llm.queries import (
    load_default_tokenizer,
    rotating_weights,
    train_toxicity_model,
)
from stocktide.llm.steps import IntermediateTables, stored


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on ``docs`` and the labels in ``sf_dir``, then drop documents scoring 0.3 or more.

    Texts are scored without truncation, and null is treated as empty. Duplicate rows are kept or dropped together.
    Other columns pass through regardless of name or contents, and empty input gives empty output.
    """
    return train_toxicity_model(spark, docs, sf_dir).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Texts are compared without truncation, and null or empty texts are always kept. Duplicate rows collapse to one,
    and null ids sort last. Other columns pass through, and empty input gives empty output.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII throughout each text with placeholders such as ``[EMAIL]``, and recompute ``n_chars``.

    All rows are kept, including duplicates. A null text stays null and has a null length. Other columns pass through.
    """
    return (
        PiiFinder.train(generate_synthetic_examples(spark))
        .redact(docs)
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents with source weights cycling through 1, 2, 3, targeting the input's total word count.

    Documents are never split and are sampled at most three times; duplicate rows are sampled equally often. Null is
    a separate source, and texts without words are dropped. Other columns pass through; empty input gives empty output.
    """
    return plan_mix(docs, rotating_weights).apply(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and a ``round_trip`` flag for lossless decoding.

    Texts are not truncated, and null or empty texts have no tokens. All rows are kept, including duplicates. Columns
    with other names pass through.
    """
    decoded = round_trip_documents(docs, load_default_tokenizer())
    return decoded.withColumn(
        "round_trip", F.col("decoded") == F.coalesce("text", F.lit(""))
    ).drop("text", "decoded")


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", mask_personal_data),
    ("mixing", mix_sources),
    ("tokenizing", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each intermediate table is deleted once the next is written."""
    *preprocessing_stages, (last_name, last_stage) = STAGES
    docs = DOCUMENTS.read(spark, sf_dir)
    previous_output = None
    with IntermediateTables() as tables:
        for name, stage in preprocessing_stages:
            docs = previous_output = tables.store(
                stage(spark, docs, sf_dir), name, replacing=previous_output
            )
        return stored(last_stage(spark, docs, sf_dir), last_name)
