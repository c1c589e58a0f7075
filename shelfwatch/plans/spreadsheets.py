"""Run the classifier and the site jobs to produce their CSV exports."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from shelfwatch.config.rules import SegmentRules
from shelfwatch.config.selectors import Selector
from shelfwatch.plans.classification import SHEET_HEADERS, classify_files
from shelfwatch.plans.exports import read_display_table
from shelfwatch.plans.site_snapshots import snapshot_site
from shelfwatch.sources.store import create_empty_df, run_concurrently

SITES = ("avito", "wildberries", "dns")

COMBINED_SHEET_SCHEMA = """
    sheet string, platform string, name string, price bigint, price_sell bigint, old_price bigint,
    price_discount bigint, sell string, discount string, rating double, rating_count string, reviews_count bigint,
    quantit string, availability string, location string, metro string, img string, img_url string, img_ref string,
    predicted_segment string, confidence double"""


def write_job_sheets(
    files_df: DataFrame,
    pages_df: DataFrame,
    rules: SegmentRules,
    selectors: Sequence[Selector],
    output_dir: str,
) -> DataFrame:
    """Run the four jobs and return the union of their CSV sheets as read back, tagged with a ``sheet`` column.

    String columns that are null or absent from a sheet are filled with ''.
    """

    def export_classified_sheet() -> DataFrame:
        return read_display_table(
            classify_files(files_df, rules, output_dir),
            SHEET_HEADERS,
            f"{output_dir}/sheet",
        )

    def export_site_sheet(site: str) -> DataFrame:
        return snapshot_site(pages_df, site, selectors, output_dir).sheet

    spark = files_df.sparkSession
    sheet_dfs = run_concurrently(
        spark,
        export_classified_sheet,
        *(partial(export_site_sheet, site) for site in SITES),
    )
    tagged_dfs = (
        df.withColumn("sheet", lit(name))
        for name, df in zip(("classified", *SITES), sheet_dfs, strict=True)
    )
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    return (
        reduce(union_by_name, tagged_dfs, create_empty_df(spark, COMBINED_SHEET_SCHEMA))
        .drop("parse_date")
        .fillna("")
    )
