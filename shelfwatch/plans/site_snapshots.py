"""Build a listing snapshot, tables and reports from one site's saved pages.

Snapshots are written to ``<output>/<snapshot_folder>``, where the classifier reads them, and tables to
``<output>/tables/<site>``.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import current_timestamp, expr, lit

from shelfwatch.config.selectors import Selector
from shelfwatch.operators import gate, reports
from shelfwatch.operators.sites import (
    ERROR,
    KEPT,
    PROCUREMENT_SITE,
    SKIPPED,
    extract_registry_numbers,
    extract_site_cards,
)
from shelfwatch.plans.exports import CITILINK_HEADERS, OZON_HEADERS, write_display_table
from shelfwatch.sources.folders import write_snapshot
from shelfwatch.sources.store import (
    Table,
    create_empty_df,
    run_concurrently,
    write_tables,
)
from shelfwatch.sources.tables import SCHEMAS
from shelfwatch.sources.workspace import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SiteOutputConfig:
    """Output settings for a site's job: snapshot location, key renames, CSV headers and reports."""

    snapshot_folder: str
    snapshot_prefix: str
    snapshot_keys: Mapping[str, str] = field(default_factory=dict)
    headers: Mapping[str, str] | None = None
    reports: Sequence[Callable[[DataFrame], DataFrame]] = ()
    lists_error_cards: bool = False
    dates_its_sheet: bool = False


_PRICE_REPORTS = (reports.price_summary, reports.price_bands)

SITE_OUTPUTS = {
    "avito": SiteOutputConfig(
        "avito/res", "avito_parsed", reports=_PRICE_REPORTS, dates_its_sheet=True
    ),
    "wildberries": SiteOutputConfig("wildberries", "wildberries_pc"),
    "ozon": SiteOutputConfig(
        "ozon",
        "ozon_pc",
        snapshot_keys={"img_ref": "img-ref"},
        headers=OZON_HEADERS,
        reports=(
            reports.statistics_sheet,
            reports.price_summary,
            reports.rating_stats,
            reports.discount_share,
        ),
        lists_error_cards=True,
    ),
    "dns": SiteOutputConfig(
        "electronics-stores",
        "dns_pc",
        reports=(
            *_PRICE_REPORTS,
            reports.rating_stats,
            reports.top_statuses,
            reports.discount_share,
        ),
    ),
    "citilink": SiteOutputConfig(
        "electronics-stores", "citilink_pc", headers=CITILINK_HEADERS
    ),
}


class SiteRun(NamedTuple):
    """A site's listings, card counts by outcome, snapshot path (if written) and CSV sheet as read back."""

    listings: DataFrame
    counts: Mapping[str, int]
    snapshot: str | None
    sheet: DataFrame


def _to_listings_schema(records_df: DataFrame, site: str) -> DataFrame:
    """Align a site's records with the listings schema used by the reports, filling missing columns with null."""
    empty_df = create_empty_df(records_df.sparkSession, SCHEMAS["listings"]).drop(
        "listing_id"
    )
    tagged_df = records_df.selectExpr(
        "*", f"'{site}' AS platform", "struct(page_id, card_no) AS listing_id"
    )
    return tagged_df.unionByName(empty_df, allowMissingColumns=True)


def snapshot_site(
    pages_df: DataFrame,
    site: str,
    selectors: Sequence[Selector],
    output_dir: str,
    check_url: bool = True,
) -> SiteRun:
    """Extract one marketplace's listings and, if there are any, write them with their reports and a CSV ``sheet``.

    For ``gate.CATALOGUE_CHECK_SITE``, redirected and incomplete pages are written to ``rejected_pages``, even if
    no listings are found. Disable ``check_url`` for pages with an unknown URL, such as saved files; their size is
    still validated.
    """
    spark = pages_df.sparkSession
    config = SITE_OUTPUTS[site]
    tables_dir = f"{output_dir}/tables/{site}"
    tables = {}
    if site == gate.CATALOGUE_CHECK_SITE:
        validated_df = pages_df.filter(f"site = '{site}'").withColumn(
            "reason", gate.check_catalogue_page(check_url=check_url)
        )
        tables["rejected_pages"] = validated_df.filter("reason IS NOT NULL").drop(
            "html"
        )
        pages_df = validated_df.filter("reason IS NULL")

    observation = Observation()
    count_exprs = (
        expr(f"count_if(outcome = '{outcome}') AS {outcome}")
        for outcome in (KEPT, SKIPPED, ERROR)
    )
    cards_df = materialize(
        extract_site_cards(pages_df, site, selectors).observe(observation, *count_exprs)
    )
    listings_df = cards_df.filter(f"outcome = '{KEPT}'").drop("outcome")
    counts = observation.get
    log.info(
        "Cards of %s: %d kept, %d skipped, %d in error.",
        site,
        counts[KEPT],
        counts[SKIPPED],
        counts[ERROR],
    )
    sheet_df = listings_df.drop("page_id", "card_no")
    if config.dates_its_sheet:
        sheet_df = sheet_df.withColumn(
            "parse_date", lit(f"{datetime.now(UTC):%Y-%m-%d %H:%M:%S}")
        )
    headers = config.headers or {name: name for name in sheet_df.columns}
    if not counts[KEPT]:
        log.warning(
            "No listing was found on the pages of %s, so no snapshot is written.", site
        )
        write_tables(spark, tables_dir, tables)
        return SiteRun(listings_df, counts, None, sheet_df.select(*headers))

    tables["listings"] = listings_df.withColumn("parse_date", current_timestamp())
    if config.lists_error_cards:
        tables["error_cards"] = cards_df.filter(f"outcome = '{ERROR}'").select(
            "page_id", "card_no"
        )
    if config.reports:
        report_input_df = _to_listings_schema(listings_df, site)
        tables |= {
            report.__name__: report(report_input_df) for report in config.reports
        }
    records_df = listings_df.drop("page_id", "card_no").withColumnsRenamed(
        dict(config.snapshot_keys)
    )
    write_tasks = [
        partial(
            write_snapshot,
            records_df,
            f"{output_dir}/{config.snapshot_folder}",
            config.snapshot_prefix,
        ),
        partial(write_display_table, sheet_df, headers, f"{tables_dir}/sheet"),
        partial(write_tables, spark, tables_dir, tables),
    ]
    snapshot_path, sheet_df, _ = run_concurrently(spark, *write_tasks)
    return SiteRun(listings_df, counts, snapshot_path, sheet_df)


def collect_registry_numbers(
    pages_df: DataFrame, selectors: Sequence[Selector], output_dir: str
) -> DataFrame:
    """Write the procurement notice numbers found before each run's first captcha, and the runs that hit one."""
    spark = pages_df.sparkSession
    registry_pages_df = pages_df.filter(f"site = '{PROCUREMENT_SITE}'")
    # Extract the numbers first so that the join with the stopped runs does not shuffle page HTML.
    stopped_runs_df, numbers_df = run_concurrently(
        spark,
        lambda: Table(spark, f"{output_dir}/stopped_runs").write(
            gate.find_first_captcha_pages(registry_pages_df)
        ),
        lambda: materialize(extract_registry_numbers(registry_pages_df, selectors)),
    )
    valid_df = gate.filter_before_captcha(numbers_df, stopped_runs_df).select(
        "page_id", "card_no", "run_id", "reg_number"
    )
    return Table(spark, f"{output_dir}/registry_numbers", "json").write(valid_df)
