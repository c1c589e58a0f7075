"""Tests for the HTML queries, using a tree built by Python's HTML parser as the reference."""

from collections import Counter
from functools import cache
from statistics import fmean

import pytest

from shelfwatch.queries import pages as queries
from shelfwatch.queries.streams import scheduled_crawl_stream
from tests.brute_force.pages import SITE_PARSERS, is_ozon_error, read_pages
from tests.brute_force.values import (
    ReferenceRules,
    digit_value,
    discount_digits,
    percent,
)
from tests.support import assert_same_rows, group_by, read_rows

read_pages_cached = cache(read_pages)


@cache
def listings_in(data_dir: str) -> list[tuple]:
    return [
        (page.row["page_id"], card_no, page.row["site"], page.row["fetched_at"])
        + tuple(
            record.get(column) or None for column in ("name", "price", "rating", "img")
        )
        for page in read_pages_cached(data_dir)
        if page.is_ok
        for card_no, record in page.records()
    ]


def expected_classified_listings(data_dir: str) -> list[tuple]:
    rules = ReferenceRules(data_dir)
    return [
        row[:6] + rules.segment(row[2], row[4], row[5]) for row in listings_in(data_dir)
    ]


def site_and_day(page) -> tuple:
    return page.row["site"], page.row["fetched_at"].date()


def test_find_cards(spark, data_dir):
    expected = [
        (page.row["page_id"], page.row["site"], page.priority, len(page.cards))
        for page in read_pages_cached(data_dir)
    ]
    assert_same_rows(queries.find_cards(spark, data_dir), expected)


def test_card_field_texts(spark, data_dir):
    expected = [
        (page.row["page_id"], card.number, field_name, priority, node.plain, node.tight)
        for page in read_pages_cached(data_dir)
        for card in page.cards
        for field_name in {selector["field_name"] for selector in page.selectors}
        - {"card"}
        for priority, node in card.hits(field_name)[:1]
    ]
    assert_same_rows(queries.card_field_texts(spark, data_dir), expected)


@pytest.mark.parametrize("site", SITE_PARSERS)
def test_site_listings(spark, data_dir, site):
    expected = [
        (page.row["page_id"], card_no, *record.values())
        for page in read_pages_cached(data_dir)
        if page.row["site"] == site and page.is_whole_catalogue
        for card_no, record in page.records()
    ]
    assert expected
    assert_same_rows(
        getattr(queries, f"{site}_pages_to_listings")(spark, data_dir), expected
    )


def test_extract_all_sites(spark, data_dir):
    assert_same_rows(queries.extract_all_sites(spark, data_dir), listings_in(data_dir))


def test_scheduled_crawl_stream(spark, data_dir):
    assert_same_rows(
        scheduled_crawl_stream(spark, data_dir), expected_classified_listings(data_dir)
    )


def test_pages_to_segment_report(spark, data_dir):
    classified = expected_classified_listings(data_dir)
    site_counts = Counter(row[2] for row in classified)
    expected = [
        (
            *key,
            len(rows),
            len({row[0] for row in rows}),
            percent(len(rows), site_counts[key[0]]),
            fmean(row[7] for row in rows),
        )
        for key, rows in group_by(classified, lambda row: (row[2], row[6])).items()
    ]
    assert_same_rows(queries.pages_to_segment_report(spark, data_dir), expected)


def test_procurement_registry_numbers(spark, data_dir):
    registry_pages = [
        page for page in read_pages_cached(data_dir) if page.row["site"] == "zakupki"
    ]
    captcha_rows = [page.row for page in registry_pages if page.has_captcha]
    expected = [
        (
            page.row["page_id"],
            card.number,
            page.row["run_id"],
            href.partition("regNumber=")[2].partition("&")[0],
        )
        for page in registry_pages
        if not any(
            row["run_id"] == page.row["run_id"]
            and row["page_no"] <= page.row["page_no"]
            for row in captcha_rows
        )
        for card in page.cards
        if (href := card.attribute("link", "href"))
    ]
    assert expected
    assert_same_rows(queries.procurement_registry_numbers(spark, data_dir), expected)


def test_extraction_counters(spark, data_dir):
    expected = []
    for (site, day), pages in group_by(
        read_pages_cached(data_dir), site_and_day
    ).items():
        ok_pages = [page for page in pages if page.is_ok]
        cards = [card for page in ok_pages for card in page.cards]
        n_extracted = sum(len(page.records()) for page in ok_pages)
        n_errors = sum(map(is_ozon_error, cards)) if site == "ozon" else 0
        page_counts = (
            len(pages),
            len(pages) - len(ok_pages),
            sum(not page.cards for page in ok_pages),
        )
        if site in SITE_PARSERS:
            expected.append(
                (
                    site,
                    day,
                    *page_counts,
                    len(cards),
                    n_extracted,
                    n_errors,
                    len(cards) - n_extracted - n_errors,
                )
            )
    assert_same_rows(queries.extraction_counters(spark, data_dir), expected)


def test_selector_drift(spark, data_dir):
    expected, previous_share = [], {}
    for (site, day), pages in sorted(
        group_by(
            (p for p in read_pages_cached(data_dir) if p.is_ok), site_and_day
        ).items()
    ):
        for field_name, field_selectors in group_by(
            pages[0].selectors, lambda selector: selector["field_name"]
        ).items():
            if field_name == "card":
                matched_priorities = [page.priority for page in pages]
            else:
                matched_priorities = [
                    [*card.hits(field_name), (None, None)][0][0]
                    for page in pages
                    for card in page.cards
                ]
            if matched_priorities:
                n_primary = matched_priorities.count(field_selectors[0]["priority"])
                n_missing = matched_priorities.count(None)
                counts = (
                    n_primary,
                    len(matched_priorities) - n_primary - n_missing,
                    n_missing,
                )
                expected.append(
                    (
                        site,
                        field_name,
                        day,
                        *counts,
                        n_primary / len(matched_priorities),
                        previous_share.get((site, field_name)),
                    )
                )
                previous_share[site, field_name] = n_primary / len(matched_priorities)
    assert_same_rows(queries.selector_drift(spark, data_dir), expected)


def test_unmatched_page_classes(spark, data_dir):
    expected = []
    unmatched_pages = (
        page for page in read_pages_cached(data_dir) if page.is_ok and not page.cards
    )
    for site, pages in group_by(unmatched_pages, lambda page: page.row["site"]).items():
        occurrences = [
            (css_class, page.row["page_id"])
            for page in pages
            for node in page.root.descendants()
            if node.tag == "div"
            for css_class in set(node.attrs.get("class", "").split())
        ]
        ranked = sorted(
            group_by(occurrences, lambda occurrence: occurrence[0]).items(),
            key=lambda entry: (-len(entry[1]), entry[0]),
        )
        expected += [
            (site, rank, css_class, len(group), len(set(group)))
            for rank, (css_class, group) in enumerate(ranked[:20], 1)
        ]
    assert_same_rows(queries.unmatched_page_classes(spark, data_dir), expected)


def test_clean_card_prices(spark, data_dir):
    expected = [
        (
            card["card_id"],
            digit_value(card["price_text"]),
            discount_digits(card["discount_text"]),
        )
        for card in read_rows(data_dir, "card_texts")
    ]
    assert_same_rows(queries.clean_card_prices(spark, data_dir), expected)
