"""Queries that clean, export, segment and summarise row-level listing data."""

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.config.rules import load_rules
from shelfwatch.operators import labels, listings, reports, segments
from shelfwatch.plans import exports
from shelfwatch.sources.tables import read_table, repartition_small_scan
from shelfwatch.sources.workspace import new_scratch_path


def _read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings")


def _read_ozon_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_listings(spark, data_dir).filter("platform = 'ozon'")


def validate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split listings into valid and quarantined rows, recording every failed check."""
    validated_df = exports.split_valid_and_quarantine(
        _read_listings(spark, data_dir), new_scratch_path(spark, "validated")
    )
    return validated_df.select("listing_id", "platform", "is_valid", "faults")


def normalize_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise platform-specific fields into one typed schema, with nulls for missing values."""
    return listings.normalize(repartition_small_scan(_read_listings(spark, data_dir)))


def extract_metro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the metro station from property addresses, using both the snapshots' loose pattern and a strict one."""
    return listings.extract_metro_stations(_read_listings(spark, data_dir))


def export_listing_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all listings as JSON partitioned by platform and crawl date, and read the archive back."""
    archive_path = new_scratch_path(spark, "archive")
    exports.archive_listings(_read_listings(spark, data_dir), archive_path)
    return exports.read_archive(spark, archive_path).select(
        "listing_id",
        "platform",
        "snapshot_date",
        "snapshot_ts",
        "name",
        "price",
        "price_sell",
        "rating",
        "img_url",
    )


def export_display_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ozon listings as CSV with display headers, and read the files back."""
    ozon_df = _read_ozon_listings(spark, data_dir).withColumnRenamed(
        "img_url", "img_ref"
    )
    exported_df = exports.write_display_table(
        ozon_df, exports.OZON_HEADERS, new_scratch_path(spark, "display-table")
    )
    return exported_df.withColumnRenamed("img_ref", "img_url")


def segment_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each listing a segment from its platform's price ranges, or from title keywords if it has no price."""
    classified_df = segments.classify(
        listings.with_amount(_read_listings(spark, data_dir)),
        load_rules(spark, data_dir),
    )
    return classified_df.select(
        "listing_id", "amount", "predicted_segment", "confidence"
    )


def segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings in each price segment, with their share of the total."""
    return segments.compute_segment_shares(
        segment_rules(spark, data_dir), ["listing_id"]
    )


def sale_price_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare segment assignments with and without the sale price as a fallback for a missing price."""
    return segments.sale_price_impact(
        _read_listings(spark, data_dir), load_rules(spark, data_dir)
    )


def keyword_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each keyword matches priced listings and agrees with their price-based segment."""
    return segments.audit_keywords(
        repartition_small_scan(_read_listings(spark, data_dir)),
        load_rules(spark, data_dir),
    )


def label_rule_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored labels with the rule-based segments for each platform."""
    return labels.rule_agreement(
        read_table(spark, data_dir, "labeled_listings"), load_rules(spark, data_dir)
    )


def segment_price_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts, mean and median prices by platform, segment and day, with subtotals and a grand total."""
    return segments.compute_price_subtotals(
        _read_listings(spark, data_dir), load_rules(spark, data_dir)
    )


def price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each platform's mean, minimum and maximum price, ignoring unpriced listings."""
    return reports.price_summary(_read_listings(spark, data_dir))


def price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each platform's listings in fixed price bands, one set for property and one for electronics."""
    return reports.price_bands(_read_listings(spark, data_dir))


def rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each platform's mean, minimum and maximum rating."""
    return reports.rating_stats(_read_listings(spark, data_dir))


def availability_top5(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each platform's five most frequent availability statuses."""
    return reports.top_statuses(_read_listings(spark, data_dir))


def discount_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and percentage of discounted listings for each platform."""
    return reports.discount_share(_read_listings(spark, data_dir))


def statistics_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the seven-row summary statistics table that accompanies the ozon export."""
    return reports.statistics_sheet(_read_ozon_listings(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each platform's price percentiles, to check whether the segment thresholds still fit the market."""
    return reports.estimate_price_quantiles(_read_listings(spark, data_dir))
