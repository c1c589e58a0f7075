"""Tests for URL rules and trust/distrust propagation. All URLs are fictitious."""

import random
import re

import numpy as np
import pytest

from shelfwatch.llm import queries, recipe
from shelfwatch.llm.url_filter import (
    SPAM_WORDS,
    PropagationConfig,
    UrlRule,
    extract_host_links,
    compute_host_reputation,
    classify_urls,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import (
    assert_same_rows,
    collect_dicts,
    group_by,
    physical_plan,
    read_rows,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"

# Each case is a URL followed by its expected host, path, matching rule and verdict.
CASES = [
    (
        "https://Blog.Example.ORG/es/1?x=/en/#top",
        "blog.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
    ("http://example.org/en/21", "example.org", "/en/21", "org/", "allow"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://org/", "org", "/", "org/", "allow"),
    ("http://example.org?next=/es/", "example.org", "", None, "allow"),
    ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
    ("http://É.com/de/a\nb", "É.com", "/de/a\nb", "com/de/", "block"),
    ("http://casino.example.com/fr/", "casino.example.com", "/fr/", "com/fr/", "allow"),
    ("http://casino.example.com/en/", "casino.example.com", "/en/", None, "block"),
    ("http://roads.example.com/en/", "roads.example.com", "/en/", None, "allow"),
    ("a?b://c.net/d://e.com/de/", "c.net", "/d://e.com/de/", None, "allow"),
    ("file:///de/", "", "/de/", None, "allow"),
    ("example.com/de/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def make_page(page_id: int, host: str, *targets: str) -> tuple:
    return (
        page_id,
        f"https://{host}/",
        "".join(f'<a href="https://{target}/x">go</a>' for target in targets),
    )


def test_applies_longest_matching_rule_to_edge_case_urls_and_rows(spark, written_plans):
    indexed_cases = [*enumerate(CASES), (0, CASES[0]), (None, CASES[1])]
    pages_df = spark.createDataFrame(
        [(page_id, case[0], None) for page_id, case in indexed_cases], PAGES_SCHEMA
    )
    classified_df = classify_urls(with_conflicting_columns(pages_df), recipe.URL_RULES)
    assert_same_rows(
        classified_df.drop("trust", "distrust"),
        [(page_id, *case[1:]) for page_id, case in indexed_cases],
    )
    assert not re.search(
        "Python|Pandas|Arrow", " ".join([*written_plans, physical_plan(classified_df)])
    )


def test_extracts_only_anchor_links_to_external_hosts(spark):
    html = f"""<A class=x HREF = 'HTTP://One.example/a'> <a href=//two.example?q> <a href="https://one.example">
        <a href="/own"> <a href="https://me.example/"> <a data-href="//no.example"> <link href="//no.example">
        <!-- <a href="//no.example"> --> <script>'<a href="//no.example">'</script> {"<p>text " * 100_000}
        <a href="//last.example">"""
    links_df = extract_host_links(
        spark.createDataFrame(
            [(1, "http://me.example", html), (2, None, html)], PAGES_SCHEMA
        )
    )
    assert_same_rows(
        links_df, [("me.example", f"{name}.example") for name in ("one", "two", "last")]
    )


def test_outbound_spam_links_block_host_but_inbound_links_do_not(spark):
    pages = [
        make_page(1, "casino.example", "victim.example"),
        make_page(2, "farm.example", "casino.example"),
        make_page(3, "feeder.example", "farm.example"),
        make_page(4, "victim.example"),
        make_page(5, "library.org", "news.example"),
        make_page(6, "news.example", "casino.example"),
        make_page(7, "fan.example", "listed.example"),
    ]
    seeds_df = spark.createDataFrame(
        [("listed.example", False)], "host string, trusted boolean"
    )
    classified_df = classify_urls(
        spark.createDataFrame(pages, PAGES_SCHEMA), recipe.URL_RULES, seeds_df
    )
    assert_same_rows(
        classified_df.where("verdict = 'block'").select("page_id"),
        [(1,), (2,), (3,), (7,)],
    )


def test_reputation_matches_power_iteration_on_graph_with_hub(
    spark, without_broadcasts
):
    rng = random.Random(3)
    n_hosts = 40
    config = PropagationConfig(max_hops=6)
    edges = {tuple(rng.sample(range(n_hosts), 2)) for _ in range(80)} | {
        (0, n) for n in range(1, n_hosts)
    }
    adjacency = np.zeros((n_hosts, n_hosts))
    adjacency[tuple(np.array(list(edges)).T)] = 1
    expected = {}
    for name, matrix, seed in (("trust", adjacency, 0), ("distrust", adjacency.T, 7)):
        transition = (
            config.damping * matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        )
        expected[name] = sum(
            np.linalg.matrix_power(transition, n)[seed]
            for n in range(config.max_hops + 1)
        )

    links_df = spark.createDataFrame(
        [(str(a), str(b)) for a, b in edges], "host string, target string"
    )
    seeds_df = spark.createDataFrame(
        [("0", True), ("7", False), ("7", False)], "host string, trusted boolean"
    )
    actual = sorted(
        collect_dicts(compute_host_reputation(links_df, seeds_df, config)),
        key=lambda row: int(row["host"]),
    )
    for name, values in expected.items():
        assert [row[name] for row in actual] == pytest.approx(values, abs=1e-8)


def test_republished_spam_and_tied_rules_block_but_tied_scores_allow(spark):
    pages = [
        (1, "http://shady.example/", "<article><p>Win big today</p></article>"),
        (
            2,
            "http://copier.example/",
            "<nav>menu</nav><ARTICLE class=a>Win <b>big</b>\ntoday",
        ),
        (3, "http://other.example/", "<article>Win big tomorrow</article>"),
        make_page(4, "good.example", "torn.example"),
        make_page(5, "torn.example", "m.shady.example"),
        make_page(6, "twice.example"),
    ]
    rules = [
        UrlRule("allow", "good.example"),
        UrlRule("block", "twice.example"),
        UrlRule("allow", "twice.example"),
    ]
    classified_df = classify_urls(
        spark.createDataFrame(pages, PAGES_SCHEMA), rules, spam_words=["shady"]
    )
    assert_same_rows(
        classified_df.where("verdict = 'block'").select("page_id"), [(1,), (2,), (6,)]
    )
    assert_same_rows(
        classified_df.where("page_id = 5").select("trust", "distrust"), [(0.85, 0.85)]
    )


def test_query_matches_power_iteration_on_duplicate_article_graph(spark, sample_dir):
    rows = sorted(read_rows(sample_dir, "pages"), key=lambda row: row["page_id"])
    hosts = sorted({row["url"].split("/")[2] for row in rows})
    adjacency = np.zeros((len(hosts), len(hosts)))
    pages_by_article = group_by(
        rows,
        lambda row: re.sub(r"<[^<>]*>|\s", "", re.split("</?article>", row["html"])[1]),
    )
    for duplicates in pages_by_article.values():
        origin, *republishers = (
            hosts.index(row["url"].split("/")[2]) for row in duplicates
        )
        adjacency[
            [republisher for republisher in republishers if republisher != origin],
            origin,
        ] = 1
    is_spam = np.array(
        [not set(re.split("[.-]", host)).isdisjoint(SPAM_WORDS) for host in hosts]
    )
    is_trusted = np.array([host.endswith(".org") for host in hosts]) & ~is_spam
    actual = collect_dicts(
        queries.url_verdicts(spark, sample_dir)
        .select("host", "trust", "distrust")
        .distinct()
        .sort("host")
    )
    for name, matrix, seeds in (
        ("trust", adjacency, is_trusted),
        ("distrust", adjacency.T, is_spam),
    ):
        transition = (
            PropagationConfig().damping
            * matrix
            / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        )
        expected = sum(
            seeds @ np.linalg.matrix_power(transition, n)
            for n in range(PropagationConfig().max_hops + 1)
        )
        assert [row[name] for row in actual] == pytest.approx(expected, abs=1e-3)
    assert any(
        row["trust"] > 0
        for row, is_seed in zip(actual, is_trusted | is_spam, strict=True)
        if not is_seed
    )


def test_empty_table(spark):
    assert (
        collect_dicts(classify_urls(spark.createDataFrame([], PAGES_SCHEMA), [])) == []
    )


def test_query_classifies_every_page(spark, sample_dir):
    classified_rows = collect_dicts(queries.url_verdicts(spark, sample_dir))
    assert sorted(row["page_id"] for row in classified_rows) == sorted(
        row["page_id"] for row in read_rows(sample_dir, "pages")
    )
    assert {row["verdict"] for row in classified_rows if row["rule"] is None} == {
        "allow",
        "block",
    }
