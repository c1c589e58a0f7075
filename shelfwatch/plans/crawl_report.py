"""End-to-end batch job that turns raw pages from all sites into classified listings and segment shares."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfwatch.config.rules import SegmentRules
from shelfwatch.config.selectors import Selector
from shelfwatch.functions.times import utc_day
from shelfwatch.operators.segments import classify, compute_platform_shares
from shelfwatch.operators.sites import validate_and_extract, get_rejected_pages
from shelfwatch.sources.store import Table, run_concurrently
from shelfwatch.sources.workspace import materialize


def write_crawl_report(
    pages: DataFrame, selectors: Sequence[Selector], rules: SegmentRules, output: str
) -> DataFrame:
    """Write ``rejected_pages``, ``listings`` (partitioned by platform and crawl day) and the returned ``report``."""
    spark = pages.sparkSession
    extracted = materialize(validate_and_extract(pages, selectors))
    classified = classify(
        extracted.filter("rejection IS NULL").drop("rejection"), rules, "price"
    )
    listings = classified.withColumn("crawl_day", utc_day("snapshot_ts"))
    report, *_ = run_concurrently(
        spark,
        lambda: Table(spark, f"{output}/report").write(
            compute_platform_shares(listings)
        ),
        lambda: Table(spark, f"{output}/listings").add(
            listings, partition_by=["platform", "crawl_day"]
        ),
        lambda: Table(spark, f"{output}/rejected_pages").add(
            get_rejected_pages(extracted)
        ),
    )
    return report
