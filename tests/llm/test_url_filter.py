"""URL filter tests. All hosts and pages are synthetic."""

import random

import numpy as np
import pytest

from stocktide.llm import queries
from stocktide.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    host_links,
    host_ranks,
    classify_pages,
)
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.llm.corpora import make_df, with_conflicting_columns, write_corpus

URLS = {
    "https://A.Example.ORG/es/x?q#f": (
        "a.example.org",
        "/es/x",
        "example.org/es/",
        BLOCK,
    ),
    "http://example.org/en/10": ("example.org", "/en/10", "example.org/en/1", BLOCK),
    "http://example.org/en/2": ("example.org", "/en/2", "org/", ALLOW),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
    "http://b.org?/es/": ("b.org", "", None, ALLOW),
    "http://c.com/DE/": ("c.com", "/DE/", None, ALLOW),
    "http://com/de/": ("com", "/de/", "com/de/", BLOCK),
    "x://É.net#a://d.org/": ("É.net", "", None, ALLOW),
    "http://best-casino.com/fr/": ("best-casino.com", "/fr/", "com/fr/", ALLOW),
    "http://best-casino.com/": ("best-casino.com", "/", None, BLOCK),
    "http://occasino.net/": ("occasino.net", "/", None, ALLOW),
    "example.org/es/": ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
}


def make_anchor_tags(*hosts: str) -> str:
    return "".join(
        f'<a class="x" href="https://{host}/page">link</a>' for host in hosts
    )


def test_applies_longest_matching_rule_with_duplicates_null_ids_and_conflicting_columns(
    spark,
):
    rows = [(page_id, url) for page_id in (7, 7, None) for url in URLS]
    pages = with_conflicting_columns(
        make_df(spark, "pages", rows), "host path rule verdict fit salt trust source"
    )
    classified = classify_pages(pages, queries.URL_RULES).drop("trust", "distrust")
    assert sorted(map(repr, collect_sorted_rows(classified))) == sorted(
        repr((page_id, *URLS[url])) for page_id, url in rows
    )


def test_block_rule_takes_precedence_over_allow_rule_of_equal_length(spark):
    rules = [Rule(ALLOW, "a.net", "/"), Rule(BLOCK, "net", "/xy")]
    assert (
        classify_pages(make_df(spark, "pages", [(1, "http://a.net/xyz")]), rules)
        .first()
        .verdict
        == BLOCK
    )


def test_extracts_links_from_anchor_syntax_variants_and_end_of_long_page(spark):
    html = "<A HREF='//B.net'> <a\nhref=http://c.net?x> <a href='/own'> <a data-href='//d.net'> <img src='//e.net'>"
    pages = [
        (
            1,
            "http://a.net/",
            html + "<a " * 500_000 + make_anchor_tags("f.net", "a.net", "f.net"),
        ),
        (2, None, html),
    ]
    assert collect_sorted_rows(host_links(make_df(spark, "pages", pages))) == [
        ("a.net", f"{name}.net") for name in "bcf"
    ]


def test_host_ranks_match_personalised_pagerank_on_forward_and_reversed_graphs(spark):
    rng = np.random.default_rng(1)
    hosts = [f"h{i:02d}" for i in range(30)]
    adjacency = (rng.random((30, 30)) < 0.08) | (np.arange(30) == 5)
    adjacency[np.diag_indices(30)] = adjacency[20:25] = False
    pairs = [
        (hosts[source], hosts[target]) for source, target in np.argwhere(adjacency)
    ]
    links = spark.createDataFrame(pairs, "source string, target string")
    weights = [
        ("h00", 1.0, 0.0),
        ("h01", 3.0, None),
        ("h05", 0.0, 2.0),
        (None, 1.0, 1.0),
    ]
    seeds = spark.createDataFrame(weights, "host string, trust double, distrust double")
    actual = {
        host: ranks
        for host, *ranks in host_ranks(links, seeds, damping=0.3, max_hops=8).collect()
    }
    for direction, (edges, teleport) in enumerate(
        [(adjacency, np.eye(30)[:2].T @ [0.25, 0.75]), (adjacency.T, np.eye(30)[5])]
    ):
        transition_matrix = np.array(
            [row / row.sum() if row.any() else teleport for row in edges]
        )
        expected = np.linalg.solve(
            np.eye(30) - 0.3 * transition_matrix.T, 0.7 * teleport
        )
        assert [actual.get(host, (0, 0))[direction] for host in hosts] == pytest.approx(
            expected, abs=1e-4
        )


def test_blocks_hosts_linking_to_spam_unless_linked_from_trusted_host(spark, tmp_path):
    outlinks = {
        "news.org": ["vouched.net", "victim.net"],
        "vouched.net": ["cheap-pills.net"],
        "promoter.net": ["cheap-pills.net"],
        "feeder.net": ["promoter.net"],
        "cheap-pills.net": ["bystander.net"],
        "bystander.net": [],
    }
    rng = random.Random(2)
    pages = [
        (rng.randrange(10**6), f"http://{host}/", make_anchor_tags(*targets))
        for host, targets in outlinks.items()
    ]
    corpus = write_corpus(
        tmp_path,
        pages=pages
        + list(enumerate(url for url in URLS if "org" not in str(url).lower())),
    )
    classified = queries.url_verdicts(spark, corpus)
    blocked_hosts = {row.host for row in classified.collect() if row.verdict == BLOCK}
    assert blocked_hosts & set(outlinks) == {
        "cheap-pills.net",
        "promoter.net",
        "feeder.net",
    }
    assert_matches_sql(classified, queries.URL_VERDICTS_SQL, corpus)
