"""Queries on saved JSON snapshot files."""

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.config.rules import load_rules
from shelfwatch.config.selectors import load_selectors
from shelfwatch.operators import snapshot_files, text_prices, whole_records
from shelfwatch.plans import classification, exports, spreadsheets
from shelfwatch.sources.tables import read_table, repartition_small_scan
from shelfwatch.sources.workspace import new_scratch_path


def _read_listing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "listing_files"))


def listing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the loader accepts each file and, if not, why."""
    return snapshot_files.with_status(_read_listing_files(spark, data_dir)).select(
        "file_id", "folder", "status", "n_records"
    )


def load_listing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all platforms' snapshots into one table tagged by platform, quarantining unreadable files."""
    loaded_df = classification.load_files(
        _read_listing_files(spark, data_dir), new_scratch_path(spark, "loaded-files")
    )
    return loaded_df.selectExpr(
        "file_id",
        "record_no",
        "platform",
        "name",
        "price",
        "price_sell",
        "rating",
        "image AS img_url",
    )


def recover_text_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse prices stored as strings in the loaded table, and report how they change the segments."""
    loaded_df = classification.load_files(
        _read_listing_files(spark, data_dir), new_scratch_path(spark, "loaded-files")
    )
    return text_prices.compute_text_price_impact(loaded_df, load_rules(spark, data_dir))


def classify_listing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all snapshots, assign each listing a rule-based price segment, and write results and statistics."""
    files_df = _read_listing_files(spark, data_dir)
    rules = load_rules(spark, data_dir)
    classified_df = classification.classify_files(
        files_df, rules, new_scratch_path(spark, "classified-files")
    )
    return classified_df.select(
        "file_id",
        "record_no",
        "platform",
        "name",
        "amount",
        "predicted_segment",
        "confidence",
    )


def export_classified_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export classified records as JSON with all source fields, then read them back and flatten their values."""
    output_dir = new_scratch_path(spark, "classified-records")
    classification.classify_files(
        _read_listing_files(spark, data_dir), load_rules(spark, data_dir), output_dir
    )
    return whole_records.flatten_records(
        classification.read_classified_records(spark, output_dir)
    )


def export_job_spreadsheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the results of the classifier and of the avito, wildberries and dns jobs as CSV, and read them back."""
    files_df = _read_listing_files(spark, data_dir)
    pages_df = repartition_small_scan(read_table(spark, data_dir, "crawl_pages"))
    rules = load_rules(spark, data_dir)
    selectors = load_selectors(spark, data_dir)
    return spreadsheets.write_job_sheets(
        files_df, pages_df, rules, selectors, new_scratch_path(spark, "sheets")
    )


def auto_label_listing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a labelled training set from the loaded listings that the rules classify with high confidence."""
    return classification.auto_label(
        _read_listing_files(spark, data_dir),
        load_rules(spark, data_dir),
        new_scratch_path(spark, "labeled"),
    )


def merge_auto_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge rule-labelled listings into the stored training set without overwriting existing labels."""
    path = new_scratch_path(spark, "training-set")
    classification.seed_training_set(
        read_table(spark, data_dir, "labeled_listings"), path
    )
    return classification.extend_training_set(
        _read_listing_files(spark, data_dir), load_rules(spark, data_dir), path
    )


def snapshot_times_from_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each snapshot's crawl time from its file name, and compute its ingestion lag."""
    return snapshot_files.extract_snapshot_times(
        read_table(spark, data_dir, "listing_files")
    )


def repeated_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact duplicates of earlier files, which would cause listings to be double-counted."""
    return snapshot_files.find_duplicate_files(
        read_table(spark, data_dir, "listing_files")
    )


def json_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys and value types in each folder's records to detect schema drift."""
    return snapshot_files.profile_record_keys(_read_listing_files(spark, data_dir))


def json_files_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert JSON files with arbitrary schemas to a wide table, and return their cells."""
    return exports.convert_json_files(
        _read_listing_files(spark, data_dir), new_scratch_path(spark, "json-tables")
    )


def json_shape_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert JSON files to one typed table per set of columns, and summarise each file's columns as read back."""
    return exports.write_shape_tables(
        _read_listing_files(spark, data_dir), new_scratch_path(spark, "json-shapes")
    )
