"""Streaming classification of HTML pages and JSON snapshots, read directly from crawler output directories."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfwatch.config.rules import SegmentRules
from shelfwatch.config.selectors import Selector
from shelfwatch.operators.gate import VERDICT_OK, with_verdict
from shelfwatch.operators.listings import with_amount
from shelfwatch.operators.segments import classify
from shelfwatch.operators.sites import MARKETPLACES, extract_listings
from shelfwatch.operators.snapshot_files import (
    STATUS_LOADED,
    get_loaded_records,
    parse_files,
)
from shelfwatch.operators.whole_records import with_record_json
from shelfwatch.sources import filesystem
from shelfwatch.sources.crawler_files import (
    LEDGER_SCHEMA,
    FILE_VERSION_SCHEMA,
    iter_new_file_versions,
    to_crawl_pages,
    to_listing_files,
    watch_folders,
)
from shelfwatch.sources.keyed import KeyedTable
from shelfwatch.sources.overlooked import can_open
from shelfwatch.sources.store import run_concurrently
from shelfwatch.streaming.landing import Stream, computed_once

LISTING_SCHEMA = """
    source_kind string, source_id bigint, item_no int, platform string, name string, amount bigint, rating double,
    img_url string, saved_at timestamp, predicted_segment string, confidence double, record string"""
STATUS_SCHEMA = """
    source_kind string, source_id bigint, folder string, file_name string, saved_at timestamp, status string"""

_PAGE = ("'html' AS source_kind", "page_id AS source_id")
_SNAPSHOT = ("'json' AS source_kind", "file_id AS source_id", "landed_at AS saved_at")


def _extract_listings(
    pages: DataFrame, snapshots: DataFrame, selectors: Sequence[Selector]
) -> DataFrame:
    common_cols = ("platform", "name", "rating")
    page_listings = extract_listings(pages, selectors, check_url=False).selectExpr(
        *_PAGE,
        *common_cols,
        "snapshot_ts AS saved_at",
        "card_no AS item_no",
        "coalesce(price, 0) AS amount",
        "img_url",
    )
    snapshot_listings = with_amount(get_loaded_records(snapshots)).selectExpr(
        *_SNAPSHOT,
        *common_cols,
        "record_no AS item_no",
        "amount",
        "image AS img_url",
        "cells",
    )
    return page_listings.unionByName(snapshot_listings, allowMissingColumns=True)


def _build_file_statuses(pages: DataFrame, snapshots: DataFrame) -> DataFrame:
    status = f"""CASE WHEN html IS NULL THEN 'not_utf8'
                      WHEN verdict = '{VERDICT_OK}' AND site NOT IN {MARKETPLACES} THEN 'other_site'
                      ELSE verdict END"""
    validated = with_verdict(pages, check_url=False)
    return validated.selectExpr(
        *_PAGE, "fetched_at AS saved_at", "folder", "file_name", f"{status} AS status"
    ).union(
        snapshots.filter("coalesce(record_no, 0) = 0").selectExpr(
            *_SNAPSHOT, "folder", "file_name", "status"
        )
    )


def start_crawler_watch(
    stream: Stream,
    selectors: Sequence[Selector],
    rules: SegmentRules,
    more_roots: Sequence[str] = (),
    settle_seconds: int = 0,
) -> list[StreamingQuery]:
    """Append the listings of each saved ``.html`` and ``.json`` file to ``classified``, and its status to ``files``.

    The landing directory and ``more_roots`` are monitored recursively. An overwritten path is treated as a new file,
    and files modified within the last ``settle_seconds`` are deferred to a later batch. Each batch first stages the
    file contents in ``saves``, so a retry reads the same data even if a crawler has since overwritten the files.
    """
    spark = stream.spark
    roots = list(dict.fromkeys([stream.landing, *more_roots]))
    for root in roots:
        filesystem.make_folder(spark, root)
    scanned_roots = [root for root in roots if can_open(spark, root)]
    sites = {*MARKETPLACES, *(selector.site for selector in selectors)}
    staging_table, classified_table, status_table = map(
        stream.table, ("saves", "classified", "files")
    )
    ledger = KeyedTable(stream.table("paths"), LEDGER_SCHEMA, ["path"])

    def process_staged_files(staged_dir: str, label: str) -> None:
        file_versions = staging_table.read([staged_dir], FILE_VERSION_SCHEMA)
        files = file_versions.filter("stamp IS NOT NULL")
        pages = to_crawl_pages(files, sites)
        snapshots = parse_files(to_listing_files(files), keep_cells=True)
        with computed_once(snapshots):
            listings = with_record_json(
                classify(_extract_listings(pages, snapshots, selectors), rules)
            )
            run_concurrently(
                spark,
                lambda: classified_table.add(listings, label),
                lambda: status_table.add(_build_file_statuses(pages, snapshots), label),
                lambda: ledger.update(
                    file_versions.select("path", "stamp", "save_no"), label
                ),
            )

    def write_batch(batch: DataFrame, label: str) -> None:
        chunk_labels = (f"{label}_{index}" for index in count())
        while staged_dir := staging_table.find(chunk_label := next(chunk_labels)):
            process_staged_files(staged_dir, chunk_label)
        with computed_once(
            files := batch.coalesce(spark.sparkContext.defaultParallelism)
        ):
            for chunk in iter_new_file_versions(
                files,
                scanned_roots,
                ledger.current(),
                settle_seconds,
                stream.batch_bytes,
            ):
                process_staged_files(staging_table.add(chunk, chunk_label), chunk_label)
                chunk_label = next(chunk_labels)

    streamed_roots = [root for root in roots if root not in scanned_roots]
    return [
        stream.for_each_batch(
            watch_folders(spark, streamed_roots, stream.batch_bytes),
            "saves",
            write_batch,
        )
    ]


def read_classified_listings(stream: Stream) -> DataFrame:
    """Return all classified listings. Join to :func:`read_file_statuses` on ``source_kind`` and ``source_id``.

    Listings from snapshots include the full ``record``, the same JSON line that the batch classifier outputs.
    """
    return stream.table("classified").appended(LISTING_SCHEMA)


def read_file_statuses(stream: Stream) -> DataFrame:
    """Return one row per processed file. On success, ``status`` is 'ok' for a page and 'loaded' for a snapshot."""
    return stream.table("files").appended(STATUS_SCHEMA)


def read_rejected_files(stream: Stream) -> DataFrame:
    """Return rejected pages and snapshots that failed to load, with the reason in ``status``."""
    return read_file_statuses(stream).filter(
        f"status NOT IN ('{VERDICT_OK}', '{STATUS_LOADED}')"
    )
