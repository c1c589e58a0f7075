"""Site-specific mappings from extracted card fields to each marketplace's snapshot records.

Record schemas and missing-value conventions intentionally differ by site to match the stored snapshots.
"""

from collections.abc import Callable, Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    expr,
    get,
    inline,
    isnull,
    lit,
    nullifzero,
    regexp_extract,
    replace,
    struct,
    transform,
    when,
)

from shelfwatch.config.selectors import Selector
from shelfwatch.functions.numbers import extract_first_number
from shelfwatch.functions.printed import (
    parse_plain_decimal,
    normalize_decimal_separator,
    digit_value,
    discount_digits,
    first_srcset_url,
    loose_metro,
    add_url_scheme,
)
from shelfwatch.functions.text import first_non_empty, non_empty, null_to_empty
from shelfwatch.operators.cards import extract_cards
from shelfwatch.operators.gate import VERDICT_OK, filter_accepted_pages, with_verdict

KEPT, SKIPPED, ERROR = "kept", "skipped", "error"

PROCUREMENT_SITE = "zakupki"

# Fallback for property cards that have no price markup but still show the price in their text.
_PRINTED_PRICE_SELECTOR = Selector(
    "avito", "printed_price", 1, "*", None, "rouble_text", ["span", "p", "strong"]
)

# Fields whose selectors are tried until one yields a value, not just until one matches an element.
_FALLBACK_CHAIN_FIELDS = {
    ("wildberries", field) for field in ("price", "discount", "rating", "reviews")
}


class CardSpec(NamedTuple):
    """A site's record columns and the conditions that mark a card as a listing or an error."""

    record: dict[str, Column]
    is_listing: Column
    is_error: Column | None = None

    def outcome(self) -> Column:
        non_error_outcome = when(self.is_listing, KEPT).otherwise(SKIPPED)
        return (
            non_error_outcome
            if self.is_error is None
            else when(self.is_error, ERROR).otherwise(non_error_outcome)
        )

    def first_of(self, *names: str) -> Column:
        """Return the first of the named columns that this site's record defines, or null if it defines none."""
        return next(
            (self.record[name] for name in names if name in self.record), lit(None)
        )


def _get_plain_text(field: str) -> Column:
    return expr(f"fields['{field}'].plain_text")


def _get_tight_text(field: str) -> Column:
    return expr(f"fields['{field}'].tight_text")


def _get_attribute(field: str, name: str) -> Column:
    return expr(f"fields['{field}'].attrs['{name}']")


def _has_field(field: str) -> Column:
    return expr(f"fields['{field}'] IS NOT NULL")


def _parse_optional_price(field: str) -> Column:
    return when(_has_field(field), digit_value(_get_plain_text(field)))


def _parse_first_non_null(
    field: str, parse: Callable[[Column], Column], default: object
) -> Column:
    """Parse the texts matched by the field's selectors and return the first non-null result, or ``default``."""
    texts = expr(f"filter(hits, hit -> hit.field_name = '{field}').plain_text")
    return coalesce(get(array_compact(transform(texts, parse)), 0), lit(default))


def _get_lazy_image_url(*attributes: str) -> Column:
    direct_url = first_non_empty(
        *(_get_attribute("image", name) for name in attributes)
    )
    return add_url_scheme(
        coalesce(direct_url, first_srcset_url(_get_attribute("image", "srcset")))
    )


@cache
def _build_avito_spec() -> CardSpec:
    price_text = coalesce(
        _get_plain_text("price"),
        non_empty(_get_attribute("price_meta", "content")),
        _get_plain_text("printed_price"),
    )
    record = {
        "name": _get_tight_text("name"),
        "price": digit_value(price_text),
        "location": null_to_empty(_get_tight_text("location")),
        "metro": loose_metro(_get_tight_text("location")),
        "img_url": null_to_empty(_get_lazy_image_url("src", "data-src", "data-url")),
    }
    return CardSpec(record, is_listing=record["name"] != "")


@cache
def _build_wildberries_spec() -> CardSpec:
    record = {
        "name": null_to_empty(_get_plain_text("name")),
        "price_sell": _parse_first_non_null(
            "price", lambda text: nullifzero(digit_value(text)), 0
        ),
        "sell": _parse_first_non_null(
            "discount", lambda text: non_empty(discount_digits(text)), ""
        ),
        "img": null_to_empty(
            first_non_empty(
                _get_attribute("image", "src"), _get_attribute("image", "data-src")
            )
        ),
        "rating": _parse_first_non_null(
            "rating",
            lambda text: extract_first_number(text, r"\p{Nd}+(?:\.\p{Nd}+)?", "double"),
            0.0,
        ),
        "rating_count": _parse_first_non_null("reviews", non_empty, ""),
    }
    return CardSpec(
        record, is_listing=(record["name"] != "") | (record["price_sell"] > 0)
    )


@cache
def _build_ozon_spec() -> CardSpec:
    price = digit_value(_get_plain_text("price"))
    rating = parse_plain_decimal(
        coalesce(non_empty(_get_plain_text("rating")), lit("0"))
    )
    record = {
        "name": coalesce(_get_plain_text("name"), expr("concat('No name ', card_no)")),
        "price": price,
        "discount": null_to_empty(_get_plain_text("discount")),
        "price_discount": coalesce(_parse_optional_price("price_discount"), price),
        "quantit": null_to_empty(_get_plain_text("stock")),
        "img_ref": null_to_empty(add_url_scheme(_get_attribute("image", "src"))),
        "rating": rating,
    }
    return CardSpec(
        record, is_listing=_has_field("name") | (price > 0), is_error=isnull(rating)
    )


@cache
def _build_dns_spec() -> CardSpec:
    record = {
        "name": _get_tight_text("name"),
        "img": _get_lazy_image_url("src", "data-src"),
        "price": _parse_optional_price("price"),
        "old_price": _parse_optional_price("old_price"),
        "rating": parse_plain_decimal(
            normalize_decimal_separator(_get_plain_text("rating"))
        ),
        "reviews_count": extract_first_number(
            _get_tight_text("reviews"), r"\p{Nd}+", "bigint"
        ),
        "availability": _get_tight_text("stock"),
    }
    return CardSpec(record, is_listing=record["name"] != "")


@cache
def _build_citilink_spec() -> CardSpec:
    record = {
        "name": _get_plain_text("name"),
        "price": digit_value(_get_plain_text("price")),
        "img": null_to_empty(_get_attribute("image", "src")),
        "rating": coalesce(
            parse_plain_decimal(
                replace(
                    normalize_decimal_separator(_get_plain_text("rating")), lit(" ")
                )
            ),
            lit(0.0),
        ),
    }
    return CardSpec(record, is_listing=record["name"] != "")


_SPEC_BUILDERS = {
    "avito": _build_avito_spec,
    "wildberries": _build_wildberries_spec,
    "ozon": _build_ozon_spec,
    "dns": _build_dns_spec,
    "citilink": _build_citilink_spec,
}
MARKETPLACES = tuple(_SPEC_BUILDERS)


def _extract_cards(
    sites: Sequence[str],
    pages: DataFrame,
    selectors: Sequence[Selector],
    keep_empty_pages: bool = False,
) -> DataFrame:
    site_selectors = [
        selector
        for selector in (*selectors, _PRINTED_PRICE_SELECTOR)
        if selector.site in sites
    ]
    return extract_cards(
        pages, site_selectors, keep_empty_pages, _FALLBACK_CHAIN_FIELDS
    )


def _extract_cards_for_sites(
    sites: Sequence[str],
    pages: DataFrame,
    selectors: Sequence[Selector],
    keep_empty_pages: bool = False,
) -> DataFrame:
    return _extract_cards(
        sites, pages.filter(col("site").isin(*sites)), selectors, keep_empty_pages
    )


def extract_site_cards(
    pages: DataFrame, site: str, selectors: Sequence[Selector]
) -> DataFrame:
    """Extract one marketplace's cards in that site's record schema, with an ``outcome`` of kept, skipped or error."""
    spec = _SPEC_BUILDERS[site]()
    cards = _extract_cards_for_sites(
        [site], pages.select("page_id", "site", "html"), selectors
    )
    columns = {**spec.record, "outcome": spec.outcome()}
    return cards.withColumns(columns).select("page_id", "card_no", *columns)


@cache
def _build_common_columns() -> dict[str, Column]:
    site_specs = [
        (expr(f"site = '{site}'"), build_spec())
        for site, build_spec in _SPEC_BUILDERS.items()
    ]

    def select_by_site(get_column: Callable[[CardSpec], Column]) -> Column:
        return coalesce(
            *(when(is_site, get_column(spec)) for is_site, spec in site_specs)
        )

    return {
        "outcome": select_by_site(CardSpec.outcome),
        "name": select_by_site(lambda spec: spec.first_of("name")),
        "price": select_by_site(lambda spec: spec.first_of("price", "price_sell")),
        "rating": select_by_site(lambda spec: spec.first_of("rating")),
        "img_url": select_by_site(
            lambda spec: spec.first_of("img_url", "img", "img_ref")
        ),
    }


def _with_common_columns(cards: DataFrame) -> DataFrame:
    # The generator blocks predicate pushdown, so a filter on the outcome doesn't evaluate every field twice.
    common_struct = struct(
        *(column.alias(name) for name, column in _build_common_columns().items())
    )
    return cards.select("*", inline(array(common_struct)))


def extract_marketplace_cards(
    pages: DataFrame, selectors: Sequence[Selector], keep_empty_pages: bool = False
) -> DataFrame:
    """Extract all marketplace cards in one pass, with ``outcome``, ``name``, ``price``, ``rating`` and ``img_url``."""
    return _with_common_columns(
        _extract_cards_for_sites(MARKETPLACES, pages, selectors, keep_empty_pages)
    )


_LISTING_EXPRS = (
    "page_id",
    "card_no",
    "site AS platform",
    "fetched_at AS snapshot_ts",
    "nullif(name, '') AS name",
    "nullif(price, 0) AS price",
    "nullif(rating, 0) AS rating",
    "nullif(img_url, '') AS img_url",
)


def extract_listings(
    pages: DataFrame, selectors: Sequence[Selector], check_url: bool = True
) -> DataFrame:
    """Extract listings from accepted marketplace pages into a common schema, normalizing missing values to null."""
    accepted = filter_accepted_pages(pages, check_url)
    cards = extract_marketplace_cards(
        accepted.select("page_id", "site", "fetched_at", "html"), selectors
    )
    return cards.filter(f"outcome = '{KEPT}'").selectExpr(*_LISTING_EXPRS)


def validate_and_extract(pages: DataFrame, selectors: Sequence[Selector]) -> DataFrame:
    """Return the rows of :func:`extract_listings` plus a ``rejection`` row for each rejected page, in one pass."""
    metadata_cols = ", ".join(name for name in pages.columns if name != "html")
    validated = with_verdict(pages).selectExpr(
        "page_id",
        "site",
        "fetched_at",
        f"IF(verdict = '{VERDICT_OK}', NULL, struct({metadata_cols}, verdict, bigint(length(html)) AS html_length)) AS rejection",
        f"IF(verdict = '{VERDICT_OK}' AND site IN {MARKETPLACES}, html, NULL) AS html",
    )
    cards = _with_common_columns(
        _extract_cards(MARKETPLACES, validated, selectors, keep_empty_pages=True)
    )
    is_rejection_or_listing = (
        f"rejection IS NOT NULL OR card_no IS NOT NULL AND outcome = '{KEPT}'"
    )
    return cards.filter(is_rejection_or_listing).selectExpr(
        *_LISTING_EXPRS, "rejection"
    )


def get_rejected_pages(extracted: DataFrame) -> DataFrame:
    """Return pages rejected by :func:`validate_and_extract`, with ``verdict`` and ``html_length`` replacing the HTML."""
    return extracted.filter("rejection IS NOT NULL").select("rejection.*")


def extract_generic_listings(cards: DataFrame) -> DataFrame:
    """Extract ``name``, ``price`` and ``img_url`` without site-specific rules, dropping cards that have no name."""
    columns = {
        "name": _get_plain_text("name"),
        "price": nullifzero(digit_value(_get_plain_text("price"))),
        "img_url": non_empty(_get_lazy_image_url("src", "data-src", "data-url")),
    }
    return cards.withColumns(columns).filter("name <> ''")


def extract_registry_numbers(
    pages: DataFrame, selectors: Sequence[Selector]
) -> DataFrame:
    """Extract the notice number from each card's link on procurement registry pages, preserving leading zeros."""
    cards = _extract_cards_for_sites(
        [PROCUREMENT_SITE],
        pages.select("page_id", "run_id", "page_no", "site", "html"),
        selectors,
    )
    reg_number = null_to_empty(
        regexp_extract(_get_attribute("link", "href"), "regNumber=([^&]*)", 1)
    )
    return cards.filter(_has_field("link")).select(
        "page_id", "card_no", "run_id", "page_no", reg_number.alias("reg_number")
    )
