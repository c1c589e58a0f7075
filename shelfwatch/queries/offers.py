"""Queries that track offers across crawls and platforms."""

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.config.rules import load_rules
from shelfwatch.operators import (
    assortments,
    comparables,
    matching,
    offers,
    price_checks,
    reports,
    segments,
    undercutting,
)
from shelfwatch.plans import assortment_store, offer_store
from shelfwatch.sources.deliveries import split_by_arrival
from shelfwatch.sources.store import Table
from shelfwatch.sources.tables import read_table, repartition_small_scan
from shelfwatch.sources.workspace import new_scratch_path


def _read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings")


def upsert_current_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the listings batch by batch into a table holding the current state of each offer."""
    rules = load_rules(spark, data_dir)
    output_path = new_scratch_path(spark, "current-offers")
    for batch_name, batch_df in split_by_arrival(
        _read_listings(spark, data_dir), "loaded_at"
    ):
        offer_store.upsert_offers(batch_df, batch_name, rules, output_path)
    return offer_store.read_current_offers(spark, output_path)


def offer_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse snapshots into an SCD Type 2 history table with one row per offer and constant-price period."""
    return Table(spark, new_scratch_path(spark, "price-history")).write(
        offers.build_price_history(_read_listings(spark, data_dir))
    )


def price_period_blind_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each price period's overlap with failed crawls of its site, when a price change could have been missed."""
    history_df = offers.build_price_history(_read_listings(spark, data_dir))
    return offers.compute_crawl_downtime(
        history_df, read_table(spark, data_dir, "crawl_pages")
    )


def daily_offer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the offers added, removed or repriced between each platform's consecutive crawl days."""
    return offers.compute_daily_changes(_read_listings(spark, data_dir))


def daily_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained daily price index per platform from like-for-like offers."""
    return offers.compute_price_index(_read_listings(spark, data_dir))


def segment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often price changes move offers from one segment to another."""
    return offers.segment_transitions(
        _read_listings(spark, data_dir), load_rules(spark, data_dir)
    )


def offer_time_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate time on market per platform and segment, treating still-listed offers as right-censored."""
    return offers.compute_time_on_market(
        _read_listings(spark, data_dir), load_rules(spark, data_dir)
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect misparsed prices by comparing each price with the offer's median price."""
    return price_checks.price_outliers(_read_listings(spark, data_dir))


def claimed_discount_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each strikethrough price against the offer's prices in the preceding two weeks."""
    return price_checks.check_claimed_discounts(_read_listings(spark, data_dir))


def top_rated_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 offers by rating for each platform and price segment."""
    return segments.top_rated_offers(
        _read_listings(spark, data_dir), load_rules(spark, data_dir)
    )


def metro_price_per_sqm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median property price per square metre for each metro station."""
    return reports.metro_price_per_sqm(_read_listings(spark, data_dir))


def value_by_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each property's value from the five offers closest in area with the same type and metro station."""
    return comparables.value_by_comparables(_read_listings(spark, data_dir))


def approx_assortment_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate shared and exclusive product counts between two platforms, or between two weeks of one platform."""
    return assortments.estimate_assortment_overlaps(
        assortments.build_assortment_sketches(
            repartition_small_scan(_read_listings(spark, data_dir))
        )
    )


def approx_assortment_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert product sketches batch by batch and estimate weekly retained, new, dropped and exclusive products."""
    sketches_path = new_scratch_path(spark, "assortments")
    for batch_name, batch_df in split_by_arrival(
        _read_listings(spark, data_dir), "loaded_at"
    ):
        assortment_store.upsert_assortment_sketches(
            repartition_small_scan(batch_df), sketches_path, batch_name
        )
    return assortments.estimate_assortment_turnover(
        assortment_store.read_assortment_sketches(spark, sketches_path)
    )


def weekly_title_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 title terms per platform and week, with their current and previous-week share of offers."""
    return assortments.compute_title_trends(_read_listings(spark, data_dir))


def approx_distinct_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, trailing-week and cumulative distinct offer counts per platform."""
    return reports.estimate_distinct_offers(_read_listings(spark, data_dir))


def cross_platform_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the price range, segment count and cheapest platform for products sold on multiple platforms."""
    return matching.compute_price_gaps(
        _read_listings(spark, data_dir), load_rules(spark, data_dir)
    )


def best_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each product's lowest daily price across platforms into constant-price periods."""
    return undercutting.best_price_history(_read_listings(spark, data_dir))


def offer_undercut_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when, where and by how much each offer was undercut by the same product on another platform."""
    return undercutting.find_undercut_periods(_read_listings(spark, data_dir))


def match_similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match offers across platforms whose title tokens have a Jaccard similarity of at least 0.8."""
    return matching.find_similar_products(_read_listings(spark, data_dir))


def link_relisted_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one ID to all listings of an offer, linking them transitively across title and image changes."""
    return matching.link_relisted(
        repartition_small_scan(_read_listings(spark, data_dir))
    )
