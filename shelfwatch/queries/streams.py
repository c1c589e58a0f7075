"""Queries that backfill a streaming job from a stored table and return the job's output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.config.rules import load_rules
from shelfwatch.config.selectors import load_selectors
from shelfwatch.ml.segment_model import SegmentModel
from shelfwatch.plans.classification import train_if_possible
from shelfwatch.sources.tables import read_table
from shelfwatch.sources.workspace import new_scratch_path
from shelfwatch.streaming import files, listings, pages, refetches, silences, vacancies
from shelfwatch.streaming.landing import Job, Stream, backfill

# Arrival timestamp column of each source table.
ARRIVAL = {
    "crawl_pages": "landed_at",
    "listing_files": "landed_at",
    "listings": "loaded_at",
    "vacancy_pages": "fetched_at",
}


def _backfill(
    spark: SparkSession, data_dir: str, table: str, job: Job, quiet_micros: int = 0
) -> Stream:
    source_df = read_table(spark, data_dir, table)
    stream_dir = new_scratch_path(spark, "stream")
    return backfill(
        job, source_df, ARRIVAL[table], stream_dir, quiet_micros=quiet_micros
    )


def scheduled_crawl_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate incoming pages, then extract and classify their listings exactly once across restarts."""
    job = partial(
        pages.start_extraction,
        selectors=load_selectors(spark, data_dir),
        rules=load_rules(spark, data_dir),
    )
    return pages.read_extracted_listings(
        _backfill(spark, data_dir, "crawl_pages", job)
    ).drop("rating", "img_url")


def stream_crawl_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count captchas and other rejected pages per site and crawl session."""
    return pages.crawl_sessions(
        _backfill(spark, data_dir, "crawl_pages", pages.start_health_watch)
    )


def stream_refetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each rejected fetch to its first successful refetch within an hour, or report it as unrecovered."""
    stream_config = _backfill(
        spark,
        data_dir,
        "crawl_pages",
        refetches.start_refetch_watch,
        refetches.FINALIZATION_DELAY,
    )
    return refetches.read_refetch_outcomes(stream_config)


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert when a site returns no valid page for an hour, with the cause: blocked or stopped."""
    return silences.read_silence_alerts(
        _backfill(spark, data_dir, "crawl_pages", silences.start_silence_watch)
    )


def stream_classify_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify incoming snapshot files and update the segment report incrementally."""
    job = partial(files.start_classification, rules=load_rules(spark, data_dir))
    return files.segment_totals(_backfill(spark, data_dir, "listing_files", job))


def stream_segment_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and mean prices per platform and segment over sliding 24-hour windows, quarantining late rows."""
    job = partial(listings.start_segment_windows, rules=load_rules(spark, data_dir))
    return listings.segment_windows(_backfill(spark, data_dir, "listings", job))


def stream_dedup_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate overlapping snapshots, keeping the first arrival for each offer and crawl day."""
    return listings.first_arrivals(
        _backfill(spark, data_dir, "listings", listings.start_first_arrivals)
    )


def stream_price_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a new snapshot shows an offer at least 10% below its last known price."""
    return listings.price_drop_alerts(
        _backfill(spark, data_dir, "listings", listings.start_price_drop_alerts)
    )


def stream_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming listings with the saved model and track its daily drift from the rule-based segments."""
    rules = load_rules(spark, data_dir)
    model_path = new_scratch_path(spark, "model")
    train_if_possible(
        read_table(spark, data_dir, "labeled_listings"), rules, model_path
    )
    job = partial(
        listings.start_scoring, model=SegmentModel.load(spark, model_path), rules=rules
    )
    return listings.read_model_drift(_backfill(spark, data_dir, "listings", job))


def stream_salary_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily salary-band counts incrementally as job-board responses arrive."""
    return vacancies.daily_bands(
        _backfill(spark, data_dir, "vacancy_pages", vacancies.start_band_counts)
    )
