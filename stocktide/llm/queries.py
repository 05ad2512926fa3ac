"""Predefined corpus queries. Each runs one operator with production parameters on a full table in ``data_dir``."""

import os
import string
from collections.abc import Sequence
from dataclasses import astuple
from itertools import cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktide.llm import (
    bpe,
    cap_filters,
    jaccard_join,
    language_model,
    mixing,
    sharding,
    toxicity,
    url_filter,
)
from stocktide.llm.corpus import DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from stocktide.llm.graph_search import find_nearest_neighbours
from stocktide.llm.neighbour_graph import build_graph
from stocktide.llm.pii import PiiFinder
from stocktide.llm.pii_examples import generate_synthetic_examples
from stocktide.llm.pii_patterns import PATTERNS
from stocktide.llm.quotas import Source
from stocktide.llm.url_filter import ALLOW, BLOCK, Rule
from stocktide.llm.words import WORD, word_count

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
NUM_SHARDS = 40
LABEL_FOLDS = 4
TOKENIZER_FILE = "byte_bpe_50k.json"


def held_out(num_folds: int) -> Column:
    """Return whether a document is in the holdout fold, one of ``num_folds``. False for a null ``doc_id``."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(2)


def rotating_weights(sources: Sequence[Source]) -> dict[Source, int]:
    """Assign the repeating weights 1, 2, 3, 1, 2, ... to ``sources`` in order."""
    return dict(zip(sources, cycle((1, 2, 3))))


def load_default_tokenizer(tokenizer_dir: str | None = None) -> bpe.Tokenizer:
    """Load the byte-level BPE tokenizer from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return bpe.Tokenizer(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def train_toxicity_model(
    spark: SparkSession, docs_df: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Train on ``docs_df`` with three quarters of the labels in ``data_dir``, holding out the rest for testing."""
    return toxicity.train(
        docs_df, LABELS.read(spark, data_dir).filter(~held_out(LABEL_FOLDS))
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by ``URL_RULES``, falling back to its host's link-based trust and distrust scores."""
    return url_filter.classify_pages(PAGES.read(spark, data_dir), URL_RULES)


_LOWER_SQL = (
    f"translate({{}}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')".format
)

URL_VERDICTS_SQL = f"""
WITH RECURSIVE rules (verdict, rule_host, rule_path) AS (VALUES {", ".join(str(astuple(rule)) for rule in URL_RULES)}),
located AS MATERIALIZED (
    SELECT row_number() OVER () AS page, page_id, html,
        {_LOWER_SQL("coalesce(regexp_extract(url, '://([^/?#]*)', 1), '')")} AS host,
        coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages),
ruled AS (
    SELECT page_id, host, path, rule_host || rule_path AS rule, verdict
    FROM located LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
    QUALIFY row_number() OVER (PARTITION BY page ORDER BY length(rule) DESC) = 1),
anchors AS (SELECT host, unnest(regexp_extract_all(html, $${url_filter.LINK_HOST_PATTERN}$$, 1)) AS linked FROM located),
links AS (SELECT DISTINCT host AS source, {_LOWER_SQL("linked")} AS target FROM anchors WHERE source NOT IN ('', target)),
edges AS (
    SELECT *, 0.85::DOUBLE / count(*) OVER (PARTITION BY kind, host) AS share
    FROM (SELECT 'trust', source, target FROM links UNION SELECT 'distrust', target, source FROM links)
        both_ways (kind, host, receiver)),
hops (hop, host, kind, mass) AS (
    SELECT 0, host, kind, if(list_has_any(regexp_split_to_array(host, '[^a-z]+'), {list(url_filter.SPAM_WORDS)}),
        (kind = 'distrust')::INT, count(*) FILTER (verdict = seeding) / count(*))
    FROM ruled, (VALUES ('trust', 'allow'), ('distrust', 'block')) kinds (kind, seeding) WHERE host <> '' GROUP BY 2, 3
    UNION ALL
    SELECT hop + 1, receiver, kind, sum(mass * share) FROM hops JOIN edges USING (kind, host)
    WHERE hop < 20 GROUP BY ALL),
ranks AS (
    SELECT host, sum(part) FILTER (kind = 'trust') AS good, sum(part) FILTER (kind = 'distrust') AS bad,
        bool_or(hop = 0 AND kind = 'distrust' AND mass >= 1) AS outlawed
    FROM (SELECT *, mass / sum(mass) OVER (PARTITION BY kind) AS part FROM hops WHERE mass > 0) GROUP BY 1)
SELECT page_id, host, path, rule,
    coalesce(verdict, if(outlawed OR bad > 0.8 * (coalesce(good, 0) + bad), 'block', 'allow')) AS verdict,
    coalesce(good, 0) AS trust, coalesce(bad, 0) AS distrust
FROM ruled LEFT JOIN ranks USING (host)"""


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, stored size and checksum, plus its shard after adding one more shard."""
    docs_df = DOCUMENTS.read(spark, data_dir).select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded_df = sharding.assign_shards(docs_df, sharding.ShardTree.regular(NUM_SHARDS))
    return sharded_df.withColumn(
        "grown_shard",
        sharding.ShardTree.regular(NUM_SHARDS + 1).shard_of(F.col("doc_id")),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document for a corpus-sized mix, with its source's size and target."""
    docs_df = DOCUMENTS.read(spark, data_dir)
    mix = mixing.plan_mix(docs_df, rotating_weights)
    sources = pa.table(
        {
            "name": pa.array(list(mix.targets), pa.string()),
            "source_size": pa.array(
                [mix.source_sizes[name] for name in mix.targets], pa.int64()
            ),
            "target": pa.array(list(mix.targets.values()), pa.float64()),
        }
    )
    sampled_df = mix.draws(docs_df).withColumns(
        {"size": word_count(F.col("text")), "copies": F.size("drawn_for")}
    )
    joined_df = sampled_df.join(
        F.broadcast(spark.createDataFrame(sources)),
        F.col("source").eqNullSafe(F.col("name")),
    )
    return joined_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text's likelihood under a Pitman-Yor model trained on six sevenths of the documents."""
    return language_model.score_texts(DOCUMENTS.read(spark, data_dir), ~held_out(7))


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs whose four-word shingles have Jaccard similarity >= 0.85."""
    return jaccard_join.find_near_duplicate_groups(
        DOCUMENTS.read(spark, data_dir), width=4, threshold=0.85
    )


_REACHABILITY_CTE = "reached (a, b) AS (SELECT id, id FROM nodes UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a)"

SHINGLE_COMPONENTS_SQL = f"""
WITH RECURSIVE nodes AS (SELECT doc_id AS id, regexp_extract_all({_LOWER_SQL("text")}, '{WORD}') AS words FROM documents),
placed AS (SELECT id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM nodes),
shingles AS (
    SELECT DISTINCT id, concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w) AS shingle
    FROM placed WINDOW w AS (PARTITION BY id ORDER BY place) QUALIFY place <= greatest(n_words - 3, 1)),
members AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY id) AS size FROM shingles),
links (a, b) AS MATERIALIZED (
    SELECT x.id, y.id FROM members x JOIN members y USING (shingle)
    GROUP BY x.id, y.id, x.size, y.size HAVING 100 * count(*) >= 85 * (x.size + y.size - count(*))),
{_REACHABILITY_CTE}
SELECT a AS doc_id, coalesce(size, 0) AS n_shingles, min(b) AS component_id
FROM reached LEFT JOIN (SELECT DISTINCT id, size FROM members) ON a = id GROUP BY a, size"""


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    decoded_df = bpe.round_trip_documents(
        DOCUMENTS.read(spark, data_dir), load_default_tokenizer()
    )
    digests = F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return decoded_df.select("doc_id", "n_tokens", *digests)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each vector whose id is divisible by 50, find its five nearest neighbours among all other vectors."""
    vectors_df = EMBEDDINGS.read(spark, data_dir)
    return find_nearest_neighbours(
        build_graph(vectors_df), vectors_df.filter("vec_id % 50 = 0"), k=5
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs_df = DOCUMENTS.read(spark, data_dir)
    scored_df = train_toxicity_model(spark, docs_df, data_dir).judge(docs_df)
    return scored_df.select(
        "doc_id", held_out(LABEL_FOLDS).alias("held_out"), "score", "predicted"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's match count at cosine similarity >= 0.95, its group, and whether deduplication keeps it."""
    return cap_filters.find_near_duplicate_vectors(
        EMBEDDINGS.read(spark, data_dir), threshold=0.95
    )


EMBEDDING_DUPLICATES_SQL = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS id, embedding::DOUBLE[] AS v FROM embeddings),
usable AS MATERIALIZED (
    SELECT * FROM nodes
    WHERE len(list_filter(v, lambda x: isfinite(x))) = len(v) AND len(list_filter(v, lambda x: x <> 0)) > 0),
links (a, b) AS MATERIALIZED (
    SELECT x.id, y.id FROM usable x JOIN usable y ON x.id <> y.id AND list_cosine_similarity(x.v, y.v) >= 0.95),
{_REACHABILITY_CTE}
SELECT a AS vec_id, coalesce(n, 0) AS n_links, min(b) AS component_id, a = min(b) AS kept
FROM reached LEFT JOIN (SELECT a, count(*) AS n FROM links GROUP BY a) USING (a) GROUP BY a, n"""


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII: pattern match counts by kind, a digest of those matches, and all detected spans."""

    def format_spans(column: str) -> Column:
        return F.array_join(
            F.transform(
                column, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter("pii.base", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    pii_df = PiiFinder.train(generate_synthetic_examples(spark)).find(
        DOCUMENTS.read(spark, data_dir)
    )
    digest = F.sha2(format_spans("pii.base"), 256).alias("base_sha256")
    return pii_df.select(
        "doc_id",
        *map(count_matches, PATTERNS),
        digest,
        format_spans("pii.all").alias("spans"),
    )
