"""URL filtering by explicit rules, falling back to host reputation in the link graph.

Trust propagates from trusted hosts along outgoing links, as in personalised PageRank. Distrust propagates backwards
from blocked hosts to the hosts that link to them. A host links to another through an anchor tag, or by republishing
an article that was first seen there. Only built-in Spark functions are used.
"""

import re
import string
from collections.abc import Sequence
from functools import reduce
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    translate,
    when,
    xxhash64,
)

from shelfwatch.functions import ColumnOrName
from shelfwatch.functions.text import null_to_empty
from shelfwatch.operators.skew import find_hot_keys, salted_join, size_aware_join
from shelfwatch.sources.workspace import materialize, materialize_with_metrics

# Words that mark a host as spam when they appear as a dot- or hyphen-delimited token in its name.
SPAM_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

# Comments and scripts also match, without capturing a host, so that links inside them are skipped.
_LINK = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)"
    r"""|a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#\s"'<>]+))"""
)
_ARTICLE = r"(?is)<article\b[^<>]*>(.*?)(?:</article|\z)"
_MARKUP = r"<[^<>]*>|\s+"


class UrlRule(NamedTuple):
    """An allow or block rule for the path prefix ``path`` on ``host`` and all its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


class PropagationConfig(NamedTuple):
    """Settings for reputation propagation.

    Each seed starts with a score of 1. At each hop, a host's score is scaled by ``damping`` and split across its
    links. Propagation stops when every host receives less than ``tolerance``, or after ``max_hops`` hops. A host is
    blocked if its distrust is at least ``min_distrust`` and exceeds its trust.
    """

    damping: float = 0.85
    max_hops: int = 20
    tolerance: float = 1e-4
    min_distrust: float = 0.01


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; '' if there is none."""
    return _ascii_lower(regexp_extract(null_to_empty(url), "://([^/?#]*)", 1))


def url_path(url: ColumnOrName) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return regexp_extract(null_to_empty(url), "://[^/?#]*([^?#]*)", 1)


def match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the ``rule`` and ``verdict`` of the longest matching rule, or null. Block rules win ties."""
    matches = [
        when(
            concat(lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
        )
    ]
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return distinct ``(host, target)`` edges from the pages' anchor tags, excluding self-links."""
    anchors = pages.select(url_host("url").alias("host"), "html").select(
        "host",
        explode(array_distinct(regexp_extract_all("html", lit(_LINK), 1))).alias(
            "target"
        ),
    )
    links = anchors.withColumn("target", _ascii_lower(col("target")))
    return links.filter("host <> '' AND target <> '' AND host <> target").distinct()


def find_shared_article_links(pages: DataFrame) -> DataFrame:
    """Return distinct ``(host, target)`` edges where ``host`` republishes an article from another host, ``target``.

    Articles are matched on the text of a page's ``<article>``, ignoring tags and whitespace. The origin is the host
    with the lowest ``page_id``, so republishers form a star graph around it and are never paired with each other.
    """
    text = regexp_replace(regexp_extract("html", _ARTICLE, 1), _MARKUP, "")
    articles = materialize(
        pages.select(
            "page_id", url_host("url").alias("host"), explode(array(text)).alias("text")
        )
        .filter("host <> '' AND text <> ''")
        .select("page_id", "host", xxhash64("text").alias("article"))
    )
    origins = articles.groupBy("article").agg(
        expr("min(struct(page_id, host)).host AS target"),
        expr("min(host) <> max(host) AS is_reprinted"),
    )
    reprints = size_aware_join(
        articles, origins.filter("is_reprinted"), ["article"], row_id="page_id"
    )
    return reprints.filter("host <> target").select("host", "target").distinct()


def select_seed_hosts(
    hosts: DataFrame, rules: Sequence[UrlRule], spam_words: Sequence[str] = SPAM_WORDS
) -> DataFrame:
    """Return each ``host`` that matches a spam word or a host-wide rule, with a ``trusted`` flag."""
    is_allowed = match_longest_rule(col("host"), lit("/"), rules)["verdict"] == "allow"
    pattern = f"(^|[.-])({'|'.join(map(re.escape, spam_words))})([.-]|$)"
    is_spam = col("host").rlike(pattern) if spam_words else lit(False)
    return (
        hosts.select(
            "host", when(is_spam, False).otherwise(is_allowed).alias("trusted")
        )
        .dropna()
        .distinct()
    )


def compute_host_reputation(
    links: DataFrame, seeds: DataFrame, config: PropagationConfig = PropagationConfig()
) -> DataFrame:
    """Compute ``trust``, ``distrust`` and a ``blocked`` flag for every host reachable from a seed.

    ``links`` has the schema of :func:`extract_host_links` and ``seeds`` that of :func:`select_seed_hosts`. Seeds keep
    their own verdict, and a seed listed as both trusted and untrusted is blocked. Each hop is materialized to shared
    storage.
    """
    join_keys = ["host", "trusted"]
    edges = links.selectExpr(
        "stack(2, host, target, true, target, host, false) AS (host, next, trusted)"
    )
    edge_weights = edges.groupBy(*join_keys).agg(
        (config.damping / count("*")).alias("share")
    )
    edges = materialize(size_aware_join(edges, edge_weights, join_keys, row_id="next"))
    hot_keys = find_hot_keys(edges, join_keys)

    mass_by_hop = [
        materialize(
            seeds.select(*join_keys).dropna().distinct().withColumn("mass", lit(1.0))
        )
    ]
    for _ in range(config.max_hops):
        contributions = salted_join(
            edges, mass_by_hop[-1], join_keys, "next", hot=hot_keys
        )
        received = contributions.groupBy(col("next").alias("host"), "trusted").agg(
            expr("sum(mass * share) AS mass")
        )
        hop_df, metrics = materialize_with_metrics(
            received, most="coalesce(max(mass), 0D)"
        )
        mass_by_hop.append(hop_df)
        if metrics["most"] < config.tolerance:
            break

    hops = (
        hop_df.withColumn("is_seed", lit(hop == 0))
        for hop, hop_df in enumerate(mass_by_hop)
    )
    totals = (
        reduce(DataFrame.unionByName, hops)
        .groupBy("host")
        .agg(
            # Round so that ties don't depend on floating-point summation order.
            expr("round(sum(IF(trusted, mass, 0)), 9) AS trust"),
            expr("round(sum(IF(trusted, 0, mass)), 9) AS distrust"),
            expr("bool_or(NOT trusted) FILTER (WHERE is_seed) AS blocked_seed"),
        )
    )
    is_distrusted = (col("distrust") >= config.min_distrust) & (
        col("distrust") > col("trust")
    )
    return totals.select(
        "host",
        "trust",
        "distrust",
        coalesce("blocked_seed", is_distrusted).alias("blocked"),
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    seeds: DataFrame | None = None,
    config: PropagationConfig = PropagationConfig(),
    spam_words: Sequence[str] = SPAM_WORDS,
) -> DataFrame:
    """Return one row per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``.

    The longest matching rule sets the verdict. If none matches, a page is blocked when its host is. ``seeds`` adds
    any number of trusted and blocked hosts to those :func:`select_seed_hosts` derives from ``rules`` and ``spam_words``.

    A URL that is null or lacks ``://`` has an empty host and path, and is allowed like any host unreachable from
    the seeds. Null HTML has no links, and HTML is never truncated. Links are deduplicated. Duplicate rows and null
    ids are preserved, extra columns are ignored, and an empty input yields no rows.
    """
    parsed_urls = pages.select(
        "page_id", url_host("url").alias("host"), url_path("url").alias("path")
    )
    links = materialize(
        extract_host_links(pages).union(find_shared_article_links(pages)).distinct()
    )
    all_seeds = select_seed_hosts(
        parsed_urls.select("host").union(links.select("target")), rules, spam_words
    )
    if seeds is not None:
        all_seeds = all_seeds.union(seeds.select("host", "trusted"))
    scored = size_aware_join(
        parsed_urls,
        compute_host_reputation(links, all_seeds, config),
        ["host"],
        "left",
        "page_id",
    )
    rule = match_longest_rule(col("host"), col("path"), rules)
    return scored.select(
        "page_id",
        "host",
        "path",
        rule["rule"].alias("rule"),
        coalesce(
            rule["verdict"], when(col("blocked"), "block").otherwise("allow")
        ).alias("verdict"),
        *(coalesce(name, lit(0.0)).alias(name) for name in ("trust", "distrust")),
    )
