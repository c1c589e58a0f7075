"""Tests for parsing malformed HTML, selector features unused by the built-in profiles, and selector induction."""

import re
import time
from collections import Counter

import pytest

from shelfwatch.config.selectors import (
    Selector,
    default_selectors,
    load_selectors,
    collect_selectors,
)
from shelfwatch.operators.cards import count_cards, extract_field_texts
from shelfwatch.operators.extraction_health import find_pages_without_cards
from shelfwatch.operators.induction import induce_selectors, recover_listings
from shelfwatch.operators.markup import parse_html
from shelfwatch.operators.sites import extract_listings
from shelfwatch.queries.pages import (
    induce_site_profile,
    recover_redesigned_listings,
    recover_unread_listings,
)
from shelfwatch.sources.tables import read_table
from tests.brute_force.pages import read_pages
from tests.brute_force.values import digit_value
from tests.support import assert_same_rows, collect_dicts, create_input_df, read_rows

# Synthetic, deliberately malformed HTML mapped to the expected tag, attributes and text of each element.
PARSE_CASES = {
    "<DIV Class=a>x</div>y": [("div", {"class": "a"}, "x")],
    "<p>a<p>b</p>c": [("p", {}, "abc"), ("p", {}, "b")],
    "<a><b>x</a>y</b>": [("a", {}, "x"), ("b", {}, "x")],
    "<a>x</i>y": [("a", {}, "xy")],
    "<img alt='a > b' src=\"c\" hidden>x": [
        ("img", {"alt": "a > b", "src": "c", "hidden": ""}, "")
    ],
    "<a/>x<b k='v'/>y<i k />z": [
        ("a", {}, ""),
        ("b", {"k": "v"}, ""),
        ("i", {"k": ""}, ""),
    ],
    "<a href=/x/>y</a>": [("a", {"href": "/x/"}, "y")],
    '<a href="?a=1&regNumber=2&amp;b=&#51;">&lt;b&gt;&nbsp;': [
        ("a", {"href": "?a=1&regNumber=2&b=3"}, "<b>\xa0")
    ],
    "<p><script>'<b></p>'</SCRIPT >x<style>p{}": [
        ("p", {}, "x"),
        ("script", {}, ""),
        ("style", {}, ""),
    ],
    "<script/><p>x<!-- <b> --->y<!-- <i>": [("script", {}, ""), ("p", {}, "xy")],
    "<!DOCTYPE html><?xml ?><p>1 < 2 <3 <я>": [("p", {}, "1 < 2 <3 <я>")],
    '<p>x<a class="cut': [("p", {}, "x")],
    "": [],
}


def create_pages_df(spark, html_docs, site="shop"):
    return create_input_df(
        spark,
        "crawl_pages",
        [
            {"page_id": n, "site": site, "html": html}
            for n, html in enumerate(html_docs)
        ],
    )


@pytest.fixture(scope="module")
def readings(spark):
    pages = collect_dicts(
        parse_html(
            create_pages_df(spark, PARSE_CASES).select("page_id", "html")
        ).orderBy("page_id")
    )
    return dict(zip(PARSE_CASES, pages, strict=True))


@pytest.mark.parametrize("html", PARSE_CASES)
def test_parses_malformed_html_leniently(readings, html):
    page = readings[html]
    elements = [
        element | page["openings"][element["opening"]] for element in page["elements"]
    ]
    actual = [
        (
            e["tag"],
            dict(e["attrs"]),
            "".join(page["texts"][e["text_from"] : e["text_to"]]),
        )
        for e in elements
    ]
    assert all(e["pos"] in e["positions"] for e in elements)
    assert actual == PARSE_CASES[html]


def test_pathological_pages_parse_in_linear_time(spark):
    html_docs = [
        "<b>" * 50_000 + "</i>" * 50_000,
        "<a " * 50_000,
        "<!" * 50_000,
        "<a b='" + "<c>" * 50_000,
    ]
    counts_df = count_cards(
        create_pages_df(spark, html_docs),
        [Selector("shop", "card", 1, "b", None, "any", [])],
    )
    assert_same_rows(counts_df.select("n_cards"), [(50_000,), (0,), (0,), (0,)])


@pytest.mark.parametrize(
    ("site", "card", "end"),
    [
        (
            "wildberries",
            '<article class="product-card"><span class="product-card__name">ПК {0}</span><img src="{0}.jpg">'
            '<ins class="price__lower-price">{0} ₽</ins>',
            "</article>",
        ),
        (
            "avito",
            '<div class="item"><a class="title">ПК {0}</a><span>{0} ₽</span>',
            "</div>",
        ),
    ],
    ids=["wildberries", "avito"],
)
def test_extraction_time_is_comparable_for_unclosed_and_closed_cards(
    spark, site, card, end
):
    def time_extraction(card_template: str) -> float:
        page_df = create_pages_df(
            spark, ["".join(map(card_template.format, range(1, 2_001)))], site
        ).coalesce(1)
        start_time = time.perf_counter()
        listings_df = extract_listings(page_df, default_selectors()).select(
            "card_no", "name", "price"
        )
        assert_same_rows(listings_df, [(n - 1, f"ПК {n}", n) for n in range(1, 2_001)])
        return time.perf_counter() - start_time

    baseline_seconds = time_extraction(card + end)
    assert time_extraction(card) <= 3 * baseline_seconds


def test_containers_can_nest_and_invalid_selectors_match_nothing(spark):
    def make_selector(
        field_name: str,
        tag_name: str,
        inside: str | None = None,
        priority: int = 1,
        match_type: str = "any",
    ) -> Selector:
        return Selector(
            "shop", field_name, priority, tag_name, None, match_type, [], inside
        )

    selectors = [
        make_selector("card", "LI"),
        make_selector("deep", "b", inside="middle"),
        make_selector("middle", "p", inside="outer"),
        make_selector("outer", "div", inside="card"),
        make_selector("mixed", "b", inside="absent"),
        make_selector("mixed", "b", priority=2),
        make_selector("circular", "b", inside="circular"),
        make_selector("odd", "b", match_type="no_such_test"),
    ]
    page_df = create_pages_df(
        spark, ["<li><b>1</b><p><b>2</b></p><div><b>3</b><p><b>4</b></p></div></li>"]
    )
    assert_same_rows(
        extract_field_texts(page_df, selectors).select(
            "field_name", "priority", "plain_text"
        ),
        [("outer", 1, "34"), ("middle", 1, "4"), ("deep", 1, "4"), ("mixed", 2, "1")],
    )


def test_default_selectors_match_selector_table(spark, sample_dir):
    assert sorted(default_selectors()) == sorted(load_selectors(spark, sample_dir))


def test_induces_separate_selectors_for_each_layout_of_unknown_site(spark):
    tile_template = """<li class="col tile"><a class="col"><img class="lazy"></a>
              <div class="col body"><p class="t">Доставка завтра</p>
              <p class="t head">Ноутбук <b>игровой</b> большой {0}</p><p class="t cost c{0}">{0} 990 ₽</p></div></li>"""
    row_template = '<tr class="line"><td><h3>Системный блок {0}</h3></td><td><span>{0} 500 руб.</span></td></tr>'
    html_docs = [
        f'<ul class="col all">{"".join(map(template.format, range(4)))}</ul>'
        for template in (tile_template, tile_template, row_template)
    ]
    induced_df = induce_selectors(
        create_pages_df(spark, [*html_docs, "<p>Ничего не нашлось</p>"]), []
    )
    assert_same_rows(
        induced_df.selectExpr(
            "priority",
            "field_name",
            "tag_name",
            "get(patterns, 0)",
            "n_pages",
            "n_cards",
            "coverage",
        ),
        [
            (1, "card", "li", "tile", 2, 8, 1.0),
            (1, "name", "p", "head", 2, 8, 1.0),
            (1, "price", "p", "cost", 2, 8, 1.0),
            (1, "image", "img", "lazy", 2, 8, 1.0),
            (2, "card", "tr", "line", 1, 4, 1.0),
            (2, "name", "h3", None, 1, 4, 1.0),
            (2, "price", "span", None, 1, 4, 1.0),
        ],
    )


def test_recovers_current_price_from_common_layouts(spark):
    layouts = [
        '<span class="old-price">20 000 ₽</span><span class="price">15 000 ₽</span>',
        '<s>20 000 ₽</s><span class="price">15 000 ₽</span>',
        '<p class="cost"><span>15 000</span><span>₽</span></p>',
        '<p class="cost"><b>1</b><b>5</b> <b>0</b><b>0</b><b>0</b> <i>руб.</i></p>',
        '<p class="a">1 250 ₽/мес</p><p class="b">−5 000 ₽</p>'
        '<p class="c"><del>9 000 ₽</del></p><p class="d">15 000 ₽</p>',
    ]
    html_docs = [
        "".join(
            f'<li class="c{n}"><h3>Системный блок {k}</h3>{price_html}</li>'
            for k in range(3)
        )
        for n, price_html in enumerate(layouts)
    ]
    assert_same_rows(
        recover_listings(create_pages_df(spark, html_docs), []).select(
            "page_id", "name", "price"
        ),
        [
            (n, f"Системный блок {k}", 15_000)
            for n in range(len(layouts))
            for k in range(3)
        ],
    )


def test_unclosed_card_is_recovered_without_price_or_image_of_next_card(spark):
    def render_card(n: int, closed: bool, complete: bool) -> str:
        details_html = (
            f'<img class="pic" src="/{n}.jpg"><p class="cost">{n}5 000 ₽</p>'
            if complete
            else "<p>Без цены</p>"
        )
        return f'<div class="offer"><h3>Системный блок для дома {n}</h3>{details_html}{"</div>" * closed}'

    html = "".join(
        render_card(n, closed=n not in (3, 6), complete=n != 3) for n in range(1, 9)
    )
    assert_same_rows(
        recover_listings(create_pages_df(spark, [html]), []).select(
            "name", "price", "img_url"
        ),
        [
            (
                f"Системный блок для дома {n}",
                *((n * 10_000 + 5_000, f"/{n}.jpg") if n != 3 else (None, None)),
            )
            for n in range(1, 9)
        ],
    )


def test_recovers_listings_for_most_images_on_redesigned_pages(spark, sample_dir):
    recovered = collect_dicts(recover_redesigned_listings(spark, sample_dir))
    html_by_page = {
        page["page_id"]: page["html"]
        for page in read_rows(sample_dir, "redesigned_pages")
    }
    recovered_page_ids = {row["page_id"] for row in recovered}
    page_images = {
        (page_id, name)
        for page_id in recovered_page_ids
        for name in re.findall(r"/\w+\.jpg", html_by_page[page_id])
    }
    recovered_images = {
        (row["page_id"], name)
        for row in recovered
        for name in re.findall(r"/\w+\.jpg", row["img_url"] or "")
    }
    assert len(recovered_page_ids) > 0.7 * len(html_by_page)
    assert len(recovered_images) > 0.9 * len(page_images)
    assert sum(row["price"] is not None for row in recovered) > 0.85 * len(recovered)


def test_induced_selectors_extract_fields_from_unmatched_pages(spark, sample_dir):
    pages_df = read_table(spark, sample_dir, "crawl_pages")
    known_selectors = load_selectors(spark, sample_dir)
    unmatched_df = pages_df.join(
        find_pages_without_cards(pages_df, known_selectors).select("page_id"), "page_id"
    )
    induced_selectors = collect_selectors(induce_site_profile(spark, sample_dir))
    assert {s.field_name for s in induced_selectors if s.site == "yandex"} == {
        "card",
        "name",
        "price",
        "image",
    }

    texts = collect_dicts(
        extract_field_texts(unmatched_df, known_selectors + induced_selectors)
    )
    n_prices = unmatched_df.selectExpr("sum(regexp_count(html, 'руб'))").first()[0]
    assert (
        sum(
            row["field_name"] == "price" and "руб" in row["plain_text"] for row in texts
        )
        >= 0.95 * n_prices
    )
    assert (
        sum(
            row["field_name"] == "name" and len(row["plain_text"]) > 10 for row in texts
        )
        >= 0.9 * n_prices
    )


def test_recovered_prices_match_prices_on_unmatched_pages(spark, sample_dir):
    expected_prices = Counter(
        (page.row["page_id"], digit_value(text))
        for page in read_pages(sample_dir)
        if page.is_ok and not page.cards and page.row["site"] != "zakupki"
        for text in page.root.stretches()
        if "руб" in text
    )
    recovered_prices = Counter(
        (row["page_id"], row["price"] or 0)
        for row in collect_dicts(recover_unread_listings(spark, sample_dir))
    )
    assert (
        (expected_prices & recovered_prices).total()
        >= 0.95 * max(expected_prices.total(), recovered_prices.total())
        > 0
    )
