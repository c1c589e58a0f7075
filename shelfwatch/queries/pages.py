"""Queries on crawled pages and the raw text of their listing cards."""

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.config.rules import load_rules
from shelfwatch.config.selectors import load_selectors
from shelfwatch.operators import (
    cards,
    extraction_health,
    gate,
    induction,
    listings,
    refetch,
    sites,
)
from shelfwatch.plans import crawl_report, site_snapshots
from shelfwatch.sources.store import Table
from shelfwatch.sources.tables import read_table, repartition_small_scan
from shelfwatch.sources.workspace import materialize, new_scratch_path


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "crawl_pages"))


def _extract_site_listings(spark: SparkSession, data_dir: str, site: str) -> DataFrame:
    pages_df = _read_pages(spark, data_dir)
    selectors = load_selectors(spark, data_dir)
    return site_snapshots.snapshot_site(
        pages_df, site, selectors, new_scratch_path(spark, site)
    ).listings


def page_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as missing, captcha, redirected, incomplete or ok, and write rejected pages to a table."""
    verdicts_df = materialize(
        gate.get_page_verdicts(read_table(spark, data_dir, "crawl_pages"))
    )
    Table(spark, new_scratch_path(spark, "rejected-pages")).add(
        verdicts_df.filter(f"verdict <> '{gate.VERDICT_OK}'")
    )
    return verdicts_df.select("page_id", "site", "verdict", "html_length")


def crawl_refetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pages each crawl must refetch, with the failure reason and the page to resume from."""
    return refetch.find_crawl_gaps(read_table(spark, data_dir, "crawl_pages"))


def find_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's card count and the selector that matched."""
    return cards.count_cards(
        _read_pages(spark, data_dir), load_selectors(spark, data_dir)
    )


def card_field_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw text of every configured field of every card."""
    return cards.extract_field_texts(
        _read_pages(spark, data_dir), load_selectors(spark, data_dir)
    )


def avito_pages_to_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot Avito property listings, with location and metro station, and write a price report."""
    return _extract_site_listings(spark, data_dir, "avito")


def wildberries_pages_to_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot Wildberries listings, trying each field's selectors in order until one returns a value."""
    return _extract_site_listings(spark, data_dir, "wildberries")


def ozon_pages_to_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot Ozon listings, with discount and stock, and export a spreadsheet with statistics."""
    return _extract_site_listings(spark, data_dir, "ozon")


def dns_pages_to_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot listings from complete DNS catalogue pages, with old price, reviews and stock, and write a report."""
    return _extract_site_listings(spark, data_dir, "dns")


def citilink_pages_to_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot Citilink listings and export a spreadsheet."""
    return _extract_site_listings(spark, data_dir, "citilink")


def procurement_registry_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the notice numbers from each crawl of the procurement registry, up to its first captcha."""
    pages_df = _read_pages(spark, data_dir)
    selectors = load_selectors(spark, data_dir)
    return site_snapshots.collect_registry_numbers(
        pages_df, selectors, new_scratch_path(spark, "procurement")
    )


def extract_all_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract listings from all valid marketplace pages into a common schema."""
    return sites.extract_listings(
        _read_pages(spark, data_dir), load_selectors(spark, data_dir)
    )


def pages_to_segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and classify listings from raw pages, and report each segment's share per platform."""
    selectors = load_selectors(spark, data_dir)
    rules = load_rules(spark, data_dir)
    return crawl_report.write_crawl_report(
        _read_pages(spark, data_dir),
        selectors,
        rules,
        new_scratch_path(spark, "crawl-report"),
    )


def extraction_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages and cards by extraction outcome for each marketplace and day."""
    return extraction_health.extraction_counters(
        _read_pages(spark, data_dir), load_selectors(spark, data_dir)
    )


def selector_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily selector drift, where primary selectors stop matching and fallbacks are used."""
    return extraction_health.compute_selector_drift(
        _read_pages(spark, data_dir), load_selectors(spark, data_dir)
    )


def unmatched_page_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's 20 most frequent CSS classes on pages where no card was found."""
    return extraction_health.find_top_unmatched_classes(
        _read_pages(spark, data_dir), load_selectors(spark, data_dir)
    )


def induce_site_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer card, name, price and image selectors for redesigned pages and for sites without a profile."""
    return induction.induce_selectors(
        _read_pages(spark, data_dir), load_selectors(spark, data_dir)
    )


def recover_unread_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use inferred selectors to extract listings that the site profiles miss on redesigned pages and new sites."""
    return induction.recover_listings(
        _read_pages(spark, data_dir), load_selectors(spark, data_dir)
    )


def recover_redesigned_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer selectors for experimental site layouts and extract the listings from those pages."""
    pages_df = repartition_small_scan(read_table(spark, data_dir, "redesigned_pages"))
    return induction.recover_listings(pages_df, load_selectors(spark, data_dir))


def clean_card_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse price text into whole roubles and strip non-digit characters from discounts."""
    return listings.parse_card_prices(read_table(spark, data_dir, "card_texts"))


def clean_card_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ratings and review counts from card text, handling decimal commas and thousands separators."""
    return listings.parse_card_ratings(read_table(spark, data_dir, "card_texts"))


def resolve_card_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each card's image URL from its lazy-loading attributes, adding a scheme to protocol-relative URLs."""
    return listings.extract_card_images(read_table(spark, data_dir, "card_texts"))
