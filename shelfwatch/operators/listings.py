"""Shared listing definitions and row-level cleaning.

A listing's *amount* is its price, or its sale price on the platform that only shows a sale price. Sites
provide no product ID, so an *offer* is identified by platform and image URL. An *observation* is a listing
with an offer key and a snapshot timestamp; it is *priced* if its amount is greater than 0.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    expr,
    isnull,
    regexp_extract,
    when,
)

from shelfwatch.functions import printed
from shelfwatch.functions.numbers import finite_or_null
from shelfwatch.functions.text import (
    first_non_empty,
    is_blank,
    non_empty,
    normalize_whitespace,
)
from shelfwatch.operators.skew import max_by_group

PROPERTY_PLATFORM = "avito"

AMOUNT_SQL = "coalesce(price, price_sell, 0)"
OFFER_KEYS = ("platform", "img_url")
HASHED_OFFER_KEYS = ("key_hash", *OFFER_KEYS)
PARTITION_BY_OFFER = f"PARTITION BY {', '.join(HASHED_OFFER_KEYS)}"
IS_OBSERVATION = "img_url <> '' AND snapshot_ts IS NOT NULL"

# Attributes that may hold a lazy-loaded image's URL, in priority order.
IMAGE_ATTRIBUTES = ("src", "data_src", "data_url", "srcset")


def with_amount(listings: DataFrame, use_sale_price: bool = True) -> DataFrame:
    """Add ``amount``, defaulting to 0. If ``use_sale_price`` is false, listings with only a sale price are unpriced."""
    return listings.selectExpr(
        "*", f"{AMOUNT_SQL if use_sale_price else 'coalesce(price, 0)'} AS amount"
    )


def filter_priced(listings: DataFrame) -> DataFrame:
    """Return listings with a positive ``amount``."""
    return with_amount(listings).filter("amount > 0")


def filter_priced_observations(listings: DataFrame) -> DataFrame:
    """Return observations with a positive ``amount``."""
    return filter_priced(listings.filter(IS_OBSERVATION))


def get_latest_offers(listings: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Return the timestamp, listing ID, amount and ``extra_cols`` of each offer's latest priced observation."""
    return max_by_group(
        filter_priced_observations(listings),
        OFFER_KEYS,
        ["snapshot_ts", "listing_id"],
        ["amount", *extra_cols],
    )


def with_validation_errors(listings: DataFrame) -> DataFrame:
    """Add ``faults``, the comma-separated names of the failed validation checks, and ``is_valid``."""
    checks = {
        "no_name_or_price": is_blank("name") & expr(f"{AMOUNT_SQL} <= 0"),
        "negative_price": expr(f"{AMOUNT_SQL} < 0"),
        "rating_range": ~finite_or_null("rating").between(0, 5),
        "no_snapshot_time": isnull("snapshot_ts"),
    }
    errors = concat_ws(",", *(when(failed, name) for name, failed in checks.items()))
    return listings.withColumn("faults", errors).selectExpr(
        "*", "faults = '' AS is_valid"
    )


def normalize(listings: DataFrame) -> DataFrame:
    """Map platform-specific fields to one typed schema, replacing 0 and '' sentinel values with null."""
    displayed_discount = first_non_empty(
        *(regexp_extract(col_name, "[0-9]+", 0) for col_name in ("sell", "discount"))
    )
    return (
        with_amount(listings)
        .withColumns(
            {
                "name": non_empty(normalize_whitespace("name")),
                "printed_discount": displayed_discount,
            }
        )
        .selectExpr(
            "listing_id",
            "platform",
            "name",
            "IF(amount > 0, amount, NULL) AS amount",
            """CASE WHEN printed_discount IS NOT NULL THEN try_cast(printed_discount AS bigint)
                    WHEN amount > 0 AND old_price > amount THEN 100BD * (old_price - amount) div old_price
               END AS discount_pct""",
            "IF(rating > 0 AND rating <= 5, rating, NULL) AS rating",
            "coalesce(reviews_count, try_cast(regexp_replace(rating_count, '[^0-9]+', '') AS bigint)) AS reviews",
            "coalesce(nullif(availability, ''), nullif(quantit, '')) AS stock",
            "nullif(img_url, '') AS img_url",
        )
    )


def extract_metro_stations(listings: DataFrame) -> DataFrame:
    """Extract the metro station from each property listing's address, using both the loose and the strict rule."""
    return listings.filter(f"platform = '{PROPERTY_PLATFORM}'").select(
        "listing_id",
        printed.loose_metro("location").alias("metro_loose"),
        printed.marked_metro("location").alias("metro"),
    )


def parse_card_prices(cards: DataFrame) -> DataFrame:
    """Parse each card's displayed price into whole roubles and extract the digits of its discount."""
    return cards.select(
        "card_id",
        printed.digit_value("price_text").alias("price"),
        printed.discount_digits("discount_text").alias("sell"),
    )


def parse_card_ratings(cards: DataFrame) -> DataFrame:
    """Parse each card's rating and review count, handling decimal commas and thousands separators."""
    return cards.select(
        "card_id",
        printed.rating_value("rating_text").alias("rating"),
        printed.review_count("reviews_text").alias("reviews_count"),
    )


def extract_card_images(cards: DataFrame) -> DataFrame:
    """Extract each card's image URL, adding a scheme if needed, and the name of its source attribute."""
    *url_cols, srcset_col = (f"img.{name}" for name in IMAGE_ATTRIBUTES)
    url = coalesce(first_non_empty(*url_cols), printed.first_srcset_url(srcset_col))
    source_attr = coalesce(
        *(expr(f"IF(img.{name} <> '', '{name}', NULL)") for name in IMAGE_ATTRIBUTES)
    )
    return cards.select(
        "card_id",
        printed.add_url_scheme(url).alias("img_url"),
        source_attr.alias("taken_from"),
    )
