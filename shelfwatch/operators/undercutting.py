"""Find periods when an offer was priced higher than the same product on another platform.

A *product* is identified by the set of words in a title; property listings are excluded. Each offer has a price
history, and each product a best-price history. A product's best-price periods never overlap, so the interval join
scales with the number of offers and price changes, regardless of how many offers share a product.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, col, expr, timestamp_micros

from shelfwatch.functions.text import PRODUCT_WORD, word_set
from shelfwatch.functions.times import DAY, period_index
from shelfwatch.operators.interval_join import join_overlapping_intervals
from shelfwatch.operators.listings import (
    OFFER_KEYS,
    PROPERTY_PLATFORM,
    get_latest_offers,
    filter_priced_observations,
)
from shelfwatch.operators.offers import build_price_history
from shelfwatch.operators.skew import size_aware_join

_PERIOD_COLUMNS = ("valid_from", "valid_to")


def _build_product_key() -> Column:
    return array_join(word_set("name"), " ").alias("product_key")


def _exclude_property_listings(listings: DataFrame) -> DataFrame:
    return listings.filter(f"platform <> '{PROPERTY_PLATFORM}'")


def best_price_history(listings: DataFrame) -> DataFrame:
    """Return each product's periods of consecutive UTC days with the same ``best_amount`` and ``best_platform``.

    The lowest price wins, with ties broken by platform name. A day with no priced observation ends the period.
    """
    return (
        filter_priced_observations(_exclude_property_listings(listings))
        .filter(col("name").rlike(PRODUCT_WORD))
        .groupBy("name", period_index("snapshot_ts", DAY).alias("day"))
        .agg(expr("min(struct(amount, platform)) AS best"))
        .groupBy(_build_product_key(), "day")
        .agg(expr("min(best) AS best"))
        .selectExpr(
            "*",
            "day - row_number() OVER (PARTITION BY product_key, best ORDER BY day) AS run",
        )
        .groupBy("product_key", "best", "run")
        .agg(
            expr(f"timestamp_micros(min(day) * {DAY}) AS valid_from"),
            expr(f"timestamp_micros((max(day) + 1) * {DAY}) AS valid_to"),
        )
        .selectExpr(
            "product_key",
            *_PERIOD_COLUMNS,
            "best.platform AS best_platform",
            "best.amount AS best_amount",
        )
    )


def _build_product_periods(listings: DataFrame) -> DataFrame:
    """Return each offer's price periods with its latest product key. The open period ends with the last day seen."""
    listed_until = timestamp_micros((period_index("snapshot_ts", DAY) + 1) * DAY).alias(
        "listed_until"
    )
    products = (
        get_latest_offers(listings, ["name"])
        .select(*OFFER_KEYS, _build_product_key(), listed_until)
        .filter("product_key <> ''")
    )
    return size_aware_join(
        build_price_history(listings), products, OFFER_KEYS, row_id="valid_from"
    ).selectExpr(
        *OFFER_KEYS,
        "product_key",
        "valid_from",
        "coalesce(valid_to, listed_until) AS valid_to",
        "amount",
    )


def find_undercut_periods(listings: DataFrame) -> DataFrame:
    """Find periods when another platform had the best price for an offer's product, below the offer's own price.

    Returns one row per overlap between an offer's price period and a :func:`best_price_history` period.
    """
    offer_periods = _build_product_periods(_exclude_property_listings(listings))
    best_periods = best_price_history(listings)
    return (
        join_overlapping_intervals(
            offer_periods,
            best_periods,
            ["product_key"],
            _PERIOD_COLUMNS,
            _PERIOD_COLUMNS,
        )
        .filter(
            "other.best_amount < one.amount AND other.best_platform <> one.platform"
        )
        .selectExpr(
            *(f"one.{name}" for name in (*OFFER_KEYS, "product_key")),
            "shared_from AS undercut_from",
            "shared_to AS undercut_to",
            "one.amount",
            "other.best_platform",
            "other.best_amount",
        )
    )
