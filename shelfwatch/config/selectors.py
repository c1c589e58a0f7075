"""Site profiles: the ordered selectors that locate a site's listing cards and their fields.

A selector specifies a tag (``*`` for any) and a test on one attribute:

``any``
    matches on the tag alone.
``present``
    the attribute exists, even without a value.
``equals``, ``token``, ``contains``
    a pattern matches the whole value, one of its tokens, or a substring, respectively.
``price_parent``
    the element passes ``contains`` and is the nearest such ancestor of a leaf span that displays a price.
``rouble_text``
    the element's tag is one of the patterns and its text contains a rouble sign and a digit.

Unknown tests match nothing. If ``inside`` is set, the search is scoped to that field's element instead of the card.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.sources.tables import collect_settings, read_table

CARD = "card"


class Selector(NamedTuple):
    site: str
    field_name: str
    priority: int
    tag_name: str
    attr: str | None
    test: str
    patterns: Sequence[str]
    inside: str | None = None


def _match_tag(tag: str) -> tuple:
    return tag, None, "any", []


def _match_class(tag: str, token: str) -> tuple:
    return tag, "class", "token", [token]


def _match_class_contains(tag: str, *substrings: str) -> tuple:
    return tag, "class", "contains", list(substrings)


def _match_attribute(tag: str, name: str, value: str | None = None) -> tuple:
    return (
        (tag, name, "present", []) if value is None else (tag, name, "equals", [value])
    )


# Selectors for each site and field, in priority order.
SITE_SELECTORS = {
    "avito": {
        CARD: [
            _match_class("div", "styles-root-Wm6wB"),
            _match_attribute("div", "data-marker", "bx-recommendations-block-item"),
            _match_class_contains("div", "styles-item-"),
            ("div", "class", "price_parent", ["styles-root", "item"]),
        ],
        "name": [
            _match_class_contains("a", "title", "styles-module-root-cfrVG"),
            _match_attribute("h2", "itemprop", "name"),
        ],
        "price": [_match_class_contains("span", "price-")],
        "price_meta": [_match_attribute("meta", "itemprop", "price")],
        "location": [
            _match_class_contains("div", "geo-root"),
            _match_class_contains("p", "geo"),
        ],
        "image": [_match_tag("img")],
    },
    "wildberries": {
        CARD: [
            _match_class("article", "product-card"),
            _match_class("div", "product-card"),
            _match_attribute("div", "data-name", "product"),
            _match_class_contains("*", "card"),
        ],
        "name": [
            _match_class("span", "product-card__name"),
            _match_class("a", "product-card__name"),
            _match_class("span", "goods-name"),
            _match_class("div", "product-name"),
            _match_class_contains("a", "name"),
        ],
        "price": [
            _match_class("ins", "price__lower-price"),
            _match_class("span", "price__lower-price"),
            _match_class("span", "price"),
            _match_class_contains("span", "price"),
        ],
        "discount": [
            _match_class("span", "percentage-sale"),
            _match_class("span", "sale"),
            _match_class_contains("div", "sale", "discount"),
        ],
        "rating": [
            _match_class("span", "address-rate-mini"),
            _match_class("span", "rating"),
            _match_class_contains("div", "rating"),
        ],
        "reviews": [
            _match_class("span", "product-card__count"),
            _match_class("span", "count"),
            _match_class_contains("span", "count", "reviews"),
        ],
        "image": [_match_tag("img")],
    },
    "ozon": {
        CARD: [
            _match_class("div", "jm2_25"),
            _match_class_contains("div", "jm2"),
            _match_class_contains("div", "tile"),
            _match_attribute("div", "data-testid", "tile"),
            _match_class_contains("div", "product"),
            _match_class_contains("div", "item"),
            _match_class_contains("div", "card"),
            _match_class_contains("a", "tile"),
        ],
        "name": [
            _match_class("span", "tsBody500Medium"),
            _match_class("a", "tile-link"),
            _match_class("div", "title"),
        ],
        "price": [
            _match_class("span", "tsBodyControl400Small"),
            _match_class("span", "price"),
            _match_class("div", "price"),
        ],
        "discount": [
            _match_class("span", "c3025-b4"),
            _match_class("span", "discount"),
        ],
        "price_discount": [
            _match_class("span", "c3025-a1"),
            _match_class("span", "price-discount"),
        ],
        "stock_box": [_match_class("div", "bq017-a"), _match_class("div", "stock")],
        "stock": [_match_class("span", "tsBodyControl400Small"), _match_tag("span")],
        "rating": [_match_class("span", "p6b18-a4"), _match_class("span", "rating")],
        "image": [
            _match_class("img", "jn5_25"),
            _match_class("img", "a9i5_25"),
            _match_class("img", "image"),
        ],
    },
    "dns": {
        CARD: [
            _match_class("div", "catalog-product"),
            _match_class("div", "product-card"),
            _match_attribute("div", "data-product-id"),
        ],
        "name": [_match_class("a", "catalog-product__name")],
        "price": [_match_class("div", "product-buy__price")],
        "old_price": [_match_class("div", "product-buy__price-old")],
        "rating_box": [_match_class("div", "catalog-product__rating")],
        "rating": [_match_tag("b")],
        "reviews_box": [_match_class("a", "catalog-product__rating")],
        "reviews": [_match_tag("span")],
        "stock": [_match_class("div", "product-buy__status")],
        "image": [_match_class("img", "catalog-product__image")],
    },
    "citilink": {
        CARD: [
            _match_class("div", "e1k9rx9o0"),
            _match_attribute("div", "data-meta-name", "ProductVerticalSnippet"),
        ],
        "name": [
            _match_class("a", "app-catalog-n3i2jz-Anchor--Anchor-Anchor--StyledAnchor"),
            _match_attribute("a", "data-meta-name", "Snippet__title"),
        ],
        "price": [
            _match_class("span", "e4ahr150"),
            _match_attribute("span", "data-meta-price"),
        ],
        "rating": [_match_class("div", "e14046d20")],
        "image": [_match_class("img", "eikooao0")],
    },
    "zakupki": {
        CARD: [_match_class("*", "registry-entry__header-mid")],
        "link": [("*", "href", "contains", ["regNumber="])],
    },
}

# Maps (site, field) to the container field whose element scopes the search.
CONTAINERS = {
    ("ozon", "stock"): "stock_box",
    ("dns", "rating"): "rating_box",
    ("dns", "reviews"): "reviews_box",
}


def default_selectors() -> list[Selector]:
    """Return the built-in selectors for all sites."""
    return [
        Selector(site, field, priority, *matcher, inside=CONTAINERS.get((site, field)))
        for site, fields in SITE_SELECTORS.items()
        for field, matchers in fields.items()
        for priority, matcher in enumerate(matchers, 1)
    ]


def collect_selectors(df: DataFrame) -> list[Selector]:
    """Collect selectors from a DataFrame with the ``site_selectors`` schema."""
    return [
        Selector(*row)
        for row in collect_settings(df.selectExpr(*Selector._fields), "selectors")
    ]


def load_selectors(spark: SparkSession, data_dir: str) -> list[Selector]:
    """Load selectors from the ``site_selectors`` table."""
    return collect_selectors(read_table(spark, data_dir, "site_selectors"))
