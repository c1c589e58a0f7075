"""Streaming jobs on fetched pages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from shelfwatch.config.rules import SegmentRules
from shelfwatch.config.selectors import Selector
from shelfwatch.functions.times import MINUTE, period_index
from shelfwatch.operators.gate import CAPTCHA, VERDICT_OK, with_verdict
from shelfwatch.operators.segments import classify
from shelfwatch.operators.sites import validate_and_extract, get_rejected_pages
from shelfwatch.sources.keyed import KeyedTable
from shelfwatch.sources.tables import SCHEMAS
from shelfwatch.sources.workspace import materialize
from shelfwatch.streaming.landing import Stream

SESSION_GAP = 10 * MINUTE

EXTRACTED_SCHEMA = f"""
    page_id bigint, card_no int, platform string, snapshot_ts timestamp, name string, price bigint, rating double,
    img_url string, predicted_segment string, confidence double,
    rejection struct<{SCHEMAS["crawl_pages"].replace("html string", "verdict string, html_length bigint")}>,
    kind string"""
SESSION_SCHEMA = """
    site string, first_fetch timestamp, last_fetch timestamp, n_pages bigint, n_rejected bigint, n_captcha bigint,
    first_failure timestamp"""
SESSION_KEY = ["site", "first_fetch"]


def start_extraction(
    stream: Stream, selectors: Sequence[Selector], rules: SegmentRules
) -> list[StreamingQuery]:
    """Append classified listings and rejected pages to separate partitions of ``extracted``.

    Each page is read and validated once, and both partitions are committed atomically.
    """
    classified = classify(
        validate_and_extract(stream.read("crawl_pages"), selectors), rules, "price"
    )
    with_kind = classified.selectExpr(
        "*", "IF(rejection IS NULL, 'listings', 'rejected_pages') AS kind"
    )
    return [stream.append(with_kind, "extracted", ["kind"])]


def read_extracted_listings(stream: Stream) -> DataFrame:
    """Return all listings extracted so far."""
    return (
        stream.appended("extracted", EXTRACTED_SCHEMA)
        .filter("kind = 'listings'")
        .drop("rejection", "kind")
    )


def rejected_pages(stream: Stream) -> DataFrame:
    """Return all pages rejected so far, with their ``verdict``."""
    return get_rejected_pages(
        stream.appended("extracted", EXTRACTED_SCHEMA).filter("kind = 'rejected_pages'")
    )


def _build_partial_sessions(pages: DataFrame) -> DataFrame:
    """Pre-aggregate pages into one partial session per site and time bucket.

    Buckets are ``SESSION_GAP`` long, so all of a site's pages in a bucket belong to the same session.
    """
    return (
        with_verdict(pages)
        .groupBy("site", period_index("fetched_at", SESSION_GAP).alias("slot"))
        .agg(
            expr("min(fetched_at) AS first_fetch"),
            expr("max(fetched_at) AS last_fetch"),
            expr("count(*) AS n_pages"),
            expr(f"count_if(verdict <> '{VERDICT_OK}') AS n_rejected"),
            expr(f"count_if(verdict = '{CAPTCHA}') AS n_captcha"),
            expr(
                f"min(IF(verdict <> '{VERDICT_OK}', fetched_at, NULL)) AS first_failure"
            ),
        )
        .drop("slot")
    )


def _merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge each site's sessions that overlap or are at most ``SESSION_GAP`` apart."""
    window_spec = "PARTITION BY site ORDER BY first_fetch"
    previous_end = f"max(last_fetch) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        sessions.selectExpr(
            "*", f"unix_micros(first_fetch) - unix_micros({previous_end}) AS pause"
        )
        .selectExpr(
            "*", f"count_if(pause > {SESSION_GAP}) OVER ({window_spec}) AS session"
        )
        .groupBy("site", "session")
        .agg(
            expr("min(first_fetch) AS first_fetch"),
            expr("max(last_fetch) AS last_fetch"),
            *(
                expr(f"sum({column}) AS {column}")
                for column in ("n_pages", "n_rejected", "n_captcha")
            ),
            expr("min(first_failure) AS first_failure"),
        )
        .drop("session")
    )


def _session_table(stream: Stream) -> KeyedTable:
    """Return the session table. ``absorbed`` soft-deletes a session that a late page merged into an earlier one."""
    return KeyedTable(
        stream.table("sessions"), f"{SESSION_SCHEMA}, absorbed boolean", SESSION_KEY
    )


def _read_active_sessions(sessions: KeyedTable) -> DataFrame:
    return sessions.current().filter("NOT absorbed").drop("absorbed")


def start_health_watch(stream: Stream) -> list[StreamingQuery]:
    """Sessionize fetches per site and upsert the results into ``sessions``, with rejected and captcha page counts.

    The session table is the only state, so late pages are never dropped. Each batch rewrites only the sessions
    of the sites it contains, from its earliest page onward.
    """
    sessions = _session_table(stream)

    def write_batch(pages: DataFrame, label: str) -> None:
        partial_sessions = materialize(_build_partial_sessions(pages))
        cutoffs = partial_sessions.groupBy("site").agg(
            expr(f"unix_micros(min(first_fetch)) - {SESSION_GAP} AS since")
        )
        affected = (
            _read_active_sessions(sessions)
            .join(cutoffs, "site")
            .filter("unix_micros(last_fetch) >= since")
            .drop("since")
        )
        merged = _merge_sessions(affected.unionByName(partial_sessions))
        tombstones = affected.join(merged, SESSION_KEY, "anti").withColumn(
            "absorbed", lit(True)
        )
        sessions.update(
            merged.withColumn("absorbed", lit(False)).unionByName(tombstones), label
        )

    return [stream.for_each_batch(stream.read("crawl_pages"), "sessions", write_batch)]


def crawl_sessions(stream: Stream) -> DataFrame:
    """Return the crawl sessions as of the latest batch."""
    return _read_active_sessions(_session_table(stream))
