"""Extraction monitoring: page and card outcome metrics, and selector drift detection."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, explode, expr, try_element_at

from shelfwatch.config.selectors import CARD, Selector
from shelfwatch.functions.json_values import typed_literal
from shelfwatch.functions.text import explode_words_sql
from shelfwatch.functions.times import utc_day
from shelfwatch.operators.cards import locate_cards, extract_cards, split_words_sql
from shelfwatch.operators.gate import VERDICT_OK, filter_accepted_pages, with_verdict
from shelfwatch.operators.sites import ERROR, KEPT, SKIPPED, extract_marketplace_cards
from shelfwatch.operators.skew import top_n_per_group

# True for exactly one row per page. A page has one row per card, or a single row if it has no cards.
_IS_FIRST_PAGE_ROW = "coalesce(card_no, 0) = 0"


def extraction_counters(pages: DataFrame, selectors: Sequence[Selector]) -> DataFrame:
    """Count pages (total, rejected, without cards) and cards (total, kept, error, skipped) per marketplace and day."""
    validated_pages = with_verdict(pages).select(
        "site",
        utc_day("fetched_at").alias("crawl_day"),
        expr(f"verdict = '{VERDICT_OK}' AS accepted"),
        expr(f"IF(verdict = '{VERDICT_OK}', html, NULL) AS html"),
    )
    metric_conditions = {
        "n_pages": _IS_FIRST_PAGE_ROW,
        "n_rejected": "NOT accepted",
        "n_cardless": "accepted AND card_no IS NULL",
        "n_cards": "card_no IS NOT NULL",
        "n_kept": f"card_no IS NOT NULL AND outcome = '{KEPT}'",
        "n_errors": f"card_no IS NOT NULL AND outcome = '{ERROR}'",
        "n_skipped": f"card_no IS NOT NULL AND outcome = '{SKIPPED}'",
    }
    return (
        extract_marketplace_cards(validated_pages, selectors, keep_empty_pages=True)
        .groupBy("site", "crawl_day")
        .agg(
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in metric_conditions.items()
            )
        )
    )


def compute_selector_drift(
    pages: DataFrame, selectors: Sequence[Selector]
) -> DataFrame:
    """Count how often the preferred selector, a fallback or no selector matched, per site, field and day.

    Matches are counted per accepted page for the 'card' field, and per card for every other field.
    """
    preferred_priorities = defaultdict(dict)
    for selector in sorted(selectors, key=lambda selector: selector.priority):
        preferred_priorities[selector.site].setdefault(
            selector.field_name, selector.priority
        )

    accepted_pages = filter_accepted_pages(
        pages.filter(col("site").isin(list(preferred_priorities)))
    )
    dated_pages = accepted_pages.select(
        "site", utc_day("fetched_at").alias("crawl_day"), "html"
    )
    site_fields = try_element_at(
        typed_literal(preferred_priorities, "map<string, map<string, bigint>>"), "site"
    )
    match_attempts = (
        extract_cards(dated_pages, selectors, keep_empty_pages=True)
        .select("*", explode(site_fields).alias("field_name", "preferred"))
        .filter(
            f"field_name <> '{CARD}' AND card_no IS NOT NULL OR field_name = '{CARD}' AND {_IS_FIRST_PAGE_ROW}"
        )
        .withColumn(
            "won",
            expr(
                f"IF(field_name = '{CARD}', card_priority, fields[field_name].priority)"
            ),
        )
    )
    return (
        match_attempts.groupBy("site", "field_name", "crawl_day")
        .agg(
            expr("count_if(won = preferred) AS n_first"),
            expr("count_if(won <> preferred) AS n_fallback"),
            expr("count_if(won IS NULL) AS n_missing"),
            expr("count_if(won = preferred) / count(*) AS first_share"),
        )
        .selectExpr(
            "*",
            "lag(first_share) OVER (PARTITION BY site, field_name ORDER BY crawl_day) AS previous_share",
        )
    )


def find_pages_without_cards(
    pages: DataFrame, selectors: Sequence[Selector]
) -> DataFrame:
    """Return accepted pages with no matching card, parsed into ``texts`` and ``elements`` (with tag and attributes)."""
    card_selectors = [selector for selector in selectors if selector.field_name == CARD]
    parsed_pages = locate_cards(
        filter_accepted_pages(pages).select("page_id", "site", "html"), card_selectors
    )
    elements_sql = """transform(elements, e -> struct(
        e.pos, e.last, e.text_from, e.text_to, openings[e.opening].tag AS tag, openings[e.opening].attrs AS attrs))"""
    return parsed_pages.filter("n_cards = 0").selectExpr(
        "page_id", "site", f"{elements_sql} AS elements", "texts"
    )


def find_top_unmatched_classes(
    pages: DataFrame, selectors: Sequence[Selector], count: int = 20
) -> DataFrame:
    """Return each site's most frequent ``div`` classes on pages without cards, to help fix its selector profile."""
    div_classes_sql = f"""filter(
        transform(elements, e -> IF(e.tag = 'div', array_distinct({split_words_sql("e.attrs['class']")}), NULL)),
        tokens -> tokens IS NOT NULL)"""
    tokens = (
        find_pages_without_cards(pages, selectors)
        .selectExpr("site", f"sort_array(flatten({div_classes_sql})) AS tokens")
        .selectExpr("site", explode_words_sql("tokens"))
    )
    counts = tokens.groupBy("site", expr("word AS class_token")).agg(
        expr("count(*) AS n_elements"), expr("count_if(is_first) AS n_pages")
    )
    ranked = top_n_per_group(
        counts, ["site"], [desc("n_elements"), "class_token"], count
    )
    return ranked.select("site", "place", "class_token", "n_elements", "n_pages")
