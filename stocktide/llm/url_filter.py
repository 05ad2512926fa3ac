"""Rule-based URL classification that falls back to host reputation in the link graph when no rule matches.

Trust propagates from trusted hosts along their outgoing links (TrustRank; Gyöngyi et al., 2004). Distrust propagates
from blocked hosts back to the hosts that link to them (Krishnan and Raj, 2006). Both are personalised PageRank,
computed together using only DataFrame operations.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktide.llm.steps import IntermediateTables, salt, salted_join, stored

ALLOW, BLOCK = "allow", "block"
LINK_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)
# A host becomes a blocked seed if its name contains one of these as a whole word.
SPAM_WORDS = (
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "payday",
    "pills",
    "porn",
    "spam",
    "viagra",
    "xxx",
)


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for URLs on a lower-case host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a rule's verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path


def classify_pages(
    pages: DataFrame,
    rules: Sequence[Rule],
    seeds: DataFrame | None = None,
    max_distrust: float = 0.8,
) -> DataFrame:
    """Classify each row of ``pages`` (page_id, url, html) as allowed or blocked.

    Returns one row per input row with the columns page_id, host, path, rule, verdict, trust and distrust.

    The longest matching rule applies, with ties resolved in favour of blocking. If no rule matches, a page is blocked
    when its host's distrust exceeds ``max_distrust * (trust + distrust)``, so hosts unreachable from any seed are
    allowed. ``seeds`` (host, trust, distrust) defaults to ``seeds_from_rules``. A seed with a distrust weight of 1 or
    more stays blocked regardless of its inbound links.

    A null URL, or one without ``://``, gets an empty host and path, is excluded from the graph and is allowed. Null
    HTML has no links. Null and duplicate ids are preserved, other columns are ignored, and empty input returns no rows.
    """
    parsed = pages.select(
        "page_id",
        extract_host(F.col("url")).alias("host"),
        extract_path(F.col("url")).alias("path"),
    )
    rule_results = stored(
        parsed.withColumn("fit", _match_longest_rule(rules)).select(
            *parsed.columns, "fit.*"
        ),
        "ruled-urls",
    )
    seeds = stored(seeds_from_rules(rule_results) if seeds is None else seeds, "seeds")
    block_flags = seeds.groupBy("host").agg(
        F.some(F.col("distrust") >= 1).alias("outlawed")
    )
    ranks = host_ranks(host_links(pages), seeds).join(block_flags, "host", "left")
    ranked = salted_join(
        rule_results, ranks, ["host"], F.struct("page_id", "path"), "left"
    ).fillna(0.0, ["trust", "distrust"])
    is_distrusted = F.col("outlawed") | (
        F.col("distrust") > max_distrust * (F.col("trust") + F.col("distrust"))
    )
    verdict = F.coalesce("verdict", F.when(is_distrusted, BLOCK).otherwise(ALLOW))
    return ranked.select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "trust", "distrust"
    )


def extract_host(url: Column) -> Column:
    """Extract the text between the first ``://`` and the path, query or fragment, lower-casing ASCII letters."""
    return _ascii_lower(
        F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit(""))
    )


def extract_path(url: Column) -> Column:
    """Extract the URL path, excluding any query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_links(pages: DataFrame) -> DataFrame:
    """Extract distinct (source, target) host pairs from the pages' HTML anchors, excluding self-links."""
    targets = F.array_distinct(
        F.regexp_extract_all("html", F.lit(LINK_HOST_PATTERN), 1)
    )
    links = pages.select(
        extract_host(F.col("url")).alias("source"), F.explode(targets).alias("target")
    )
    return (
        links.withColumn("target", _ascii_lower(F.col("target")))
        .filter("source NOT IN ('', target)")
        .distinct()
    )


def seeds_from_rules(
    rule_results: DataFrame, spam_words: Sequence[str] = SPAM_WORDS
) -> DataFrame:
    """Compute seed weights from pages with a ``host`` and a rule ``verdict``.

    A host's trust is the fraction of its pages that rules allow, and its distrust is the fraction they block. A host
    with a spam word in its name gets trust 0 and distrust 1.
    """
    is_spam = F.arrays_overlap(
        F.split("host", "[^a-z]+"), F.lit(list(spam_words)).cast("array<string>")
    )
    allow_rate, block_rate = (
        F.count_if(F.col("verdict") == verdict) / F.count("*")
        for verdict in (ALLOW, BLOCK)
    )
    trust = F.when(is_spam, 0.0).otherwise(allow_rate)
    distrust = F.when(is_spam, 1.0).otherwise(block_rate)
    return (
        rule_results.filter("host != ''")
        .groupBy("host")
        .agg(trust.alias("trust"), distrust.alias("distrust"))
    )


def host_ranks(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, max_hops: int = 20
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for every ``host`` within ``max_hops`` links of a seed; each sums to 1.

    ``links`` has distinct (source, target) rows and ``seeds`` has (host, trust, distrust) weights. A rank is the
    total mass a host receives over all hops. Normalising at the end is equivalent to redistributing the mass of
    dangling nodes to the seeds.
    """
    bidirectional_links = links.selectExpr(
        "stack(2, 'trust', source, target, 'distrust', target, source) AS (kind, host, receiver)"
    ).dropna()
    seed_mass = seeds.selectExpr(
        "host",
        "stack(2, 'trust', double(trust), 'distrust', double(distrust)) AS (kind, mass)",
    )
    with IntermediateTables() as steps:
        edges = steps.store(
            bidirectional_links.withColumn("salt", salt(links, "receiver")),
            "host-links",
        )
        # To limit skew, a high-degree host's edges are spread across salt buckets and its mass is replicated to each.
        buckets = edges.groupBy("kind", "host", "salt").count()
        degree = F.sum("count").over(Window.partitionBy("kind", "host"))
        buckets = steps.store(
            buckets.select("kind", "host", "salt", (damping / degree).alias("share")),
            "bundles",
        )
        mass_by_hop = [
            steps.store(seed_mass.filter("mass > 0 AND host IS NOT NULL"), "mass")
        ]
        while len(mass_by_hop) <= max_hops and not mass_by_hop[-1].isEmpty():
            contributions = (
                mass_by_hop[-1]
                .join(buckets, ["kind", "host"])
                .join(edges, ["kind", "host", "salt"])
            )
            next_mass = contributions.groupBy("receiver", "kind").agg(
                F.sum(F.col("mass") * F.col("share"))
            )
            mass_by_hop.append(
                steps.store(next_mass.toDF("host", "kind", "mass"), "mass")
            )
        mass = reduce(DataFrame.unionByName, mass_by_hop)
        totals = dict(mass.groupBy("kind").sum("mass").collect())
        ranks = (
            (
                F.sum(F.when(F.col("kind") == kind, F.col("mass")).otherwise(0.0))
                / totals.get(kind, 1.0)
            ).alias(kind)
            for kind in ("trust", "distrust")
        )
        return stored(mass.groupBy("host").agg(*ranks), "host-ranks")


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return the name and verdict of the longest rule matching the ``host`` and ``path`` columns, or null."""
    dotted_host = F.concat(F.lit("."), "host")
    matches = (
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
        )
    )
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
