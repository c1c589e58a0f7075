"""Match rejected fetches to their successful refetches using a stream-stream interval join.

The first query validates each page once and appends its verdict, without the HTML, to ``fetches``. The second joins
the rejected and successful rows of that table. Either side may arrive first, so both are buffered in state until the
watermark guarantees that no further match can arrive.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct, to_json
from pyspark.sql.streaming import StreamingQuery

from shelfwatch.functions.text import digest
from shelfwatch.functions.times import DAY, HOUR, MINUTE, SECOND
from shelfwatch.operators.gate import VERDICT_OK, with_verdict
from shelfwatch.operators.refetch import CRAWL_KEYS
from shelfwatch.sources.tables import SCHEMAS
from shelfwatch.streaming.landing import Stream

MAX_DELAY, MAX_WAIT = DAY, HOUR
# Upper bound on the time between a page landing and its outcome being written.
FINALIZATION_DELAY = MAX_DELAY + MAX_WAIT + MINUTE
# Durations of the time buckets used in the join key. More frequently fetched pages use shorter buckets.
BUCKET_DURATIONS = (SECOND, MINUTE, MAX_WAIT)

FETCH_SCHEMA = SCHEMAS["crawl_pages"].replace(
    "html string", "verdict string, reason string"
)
OUTCOME_SCHEMA = """
    page_id bigint, site string, verdict string, outcome string, repair_page_id bigint, wait_seconds bigint"""

# Add one second because Spark treats a row exactly at the watermark as late.
_WATERMARK_DELAY = f"{MAX_DELAY // SECOND + 1} seconds"
_TIMING_ERROR_EXPR = f"""CASE
    WHEN landed_at < fetched_at THEN 'early'
    WHEN unix_micros(landed_at) - unix_micros(fetched_at) > {MAX_DELAY} THEN 'late' END"""


def _read_validated_fetches(stream: Stream) -> DataFrame:
    """Read and validate incoming pages. Heartbeats are included as rows with a null verdict."""
    fetches = with_verdict(stream.read("crawl_pages")).selectExpr(
        "* EXCEPT (html)", f"{_TIMING_ERROR_EXPR} AS reason"
    )
    return fetches.unionByName(
        stream.ticks().toDF("fetched_at"), allowMissingColumns=True
    )


def _with_lookback_start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``since``, the start of each successful fetch's lookback interval, and drop rows whose interval is empty.

    A successful fetch can only recover rejections since the page's previous success, at most ``MAX_WAIT`` earlier.
    Streams don't support window functions such as ``lag``, so the previous success is found within each Arrow batch.
    """
    for batch in batches:
        fetches = batch.sort_by([(name, "ascending") for name in batch.column_names])
        timestamps = fetches["repaired_at"].cast(pa.int64()).to_numpy()
        key_codes = fetches["repair_key"].dictionary_encode().indices.to_numpy()
        since = timestamps - MAX_WAIT
        repeat_indices = np.flatnonzero(key_codes[1:] == key_codes[:-1]) + 1
        since[repeat_indices] = np.maximum(
            since[repeat_indices], timestamps[repeat_indices - 1]
        )
        yield fetches.append_column("since", pa.array(since)).filter(since < timestamps)


def _bucket_successful_fetches(fetches: DataFrame) -> DataFrame:
    """Explode each successful fetch into the one or two shortest time buckets that cover its lookback interval."""
    # Pickle this module by value so executors don't need the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    buckets_expr = (
        "sequence(since div length, (unix_micros(repaired_at) - 1) div length)"
    )
    return (
        fetches.filter(f"verdict IS NULL OR verdict = '{VERDICT_OK}'")
        .select("page_key", "fetched_at", "page_id")
        .toDF("repair_key", "repaired_at", "repair_page_id")
        .mapInArrow(
            _with_lookback_start,
            "repair_key binary, repaired_at timestamp, repair_page_id bigint, since bigint",
        )
        .withWatermark("repaired_at", _WATERMARK_DELAY)
        .selectExpr(
            "*",
            f"filter(array{BUCKET_DURATIONS}, each -> each >= unix_micros(repaired_at) - since)[0] AS length",
        )
        .selectExpr("*", f"explode({buckets_expr}) AS repair_slot")
    )


def _bucket_rejected_fetches(fetches: DataFrame) -> DataFrame:
    """Explode each rejected fetch into one bucket per duration. Successful fetches only advance the watermark."""
    buckets_expr = f"transform(array{BUCKET_DURATIONS}, each -> (each, unix_micros(fetched_at) div each))"
    return fetches.withWatermark("fetched_at", _WATERMARK_DELAY).selectExpr(
        "page_key",
        "page_id",
        "site",
        "verdict",
        "fetched_at",
        f"inline(IF(verdict = '{VERDICT_OK}', NULL, {buckets_expr})) AS (slot_length, slot)",
    )


def _compute_outcomes(on_time_fetches: DataFrame) -> DataFrame:
    fetches = on_time_fetches.withColumn(
        "page_key", digest(to_json(struct(*CRAWL_KEYS, "page_no")))
    )
    join_condition = f"""
        page_key = repair_key AND slot_length = length AND slot = repair_slot
        AND repaired_at > fetched_at AND repaired_at <= fetched_at + INTERVAL {MAX_WAIT // SECOND} SECONDS"""
    refetch_expr = "IF(repair_key IS NULL, NULL, struct(unix_micros(repaired_at) AS time, repair_page_id))"
    return (
        _bucket_rejected_fetches(fetches)
        .join(_bucket_successful_fetches(fetches), expr(join_condition), "left")
        .selectExpr(
            "page_id", "site", "fetched_at", "verdict", f"{refetch_expr} AS repair"
        )
        .groupBy("page_id", "site", "fetched_at")
        # Aggregate verdict: a filter on a grouping column would be pushed below the watermark and drop the heartbeats.
        .agg(expr("max(verdict) AS verdict"), expr("min(repair) AS repair"))
        .filter("verdict IS NOT NULL")
        .selectExpr(
            "page_id",
            "site",
            "verdict",
            "IF(repair IS NULL, 'unrecovered', 'recovered') AS outcome",
            "repair.repair_page_id",
            f"(repair.time - unix_micros(fetched_at)) div {SECOND} AS wait_seconds",
        )
    )


def start_refetch_watch(stream: Stream) -> list[StreamingQuery]:
    """Append each rejected page to ``outcomes`` with its first successful refetch within the next hour, if any.

    An outcome is written once no earlier refetch can still arrive. This requires event time to advance by
    ``FINALIZATION_DELAY``, through further crawling or :meth:`Stream.advance_clock`. Pages that land before
    their fetch time, or more than a day after it, are excluded from the join and quarantined in ``set_aside``.
    Input files are expected to arrive in ``landed_at`` order.
    """
    validation_query = stream.append(_read_validated_fetches(stream), "fetches")
    if stream.interval is None:
        validation_query.awaitTermination()
    fetches = stream.follow("fetches", FETCH_SCHEMA)
    outcomes_query = stream.append(
        _compute_outcomes(fetches.filter("reason IS NULL")), "outcomes"
    )
    return [
        outcomes_query,
        stream.append(fetches.filter("reason IS NOT NULL"), "set_aside"),
        validation_query,
    ]


def read_refetch_outcomes(stream: Stream) -> DataFrame:
    """Return all refetch outcomes written so far."""
    return stream.appended("outcomes", OUTCOME_SCHEMA)


def read_quarantined_pages(stream: Stream) -> DataFrame:
    """Return the pages quarantined for timing errors, with the ``reason``: 'early' or 'late'."""
    return stream.appended("set_aside", FETCH_SCHEMA)


def read_unresolved_fetches(stream: Stream) -> DataFrame:
    """Return rejected pages with no outcome, either because it is pending or they arrived behind the watermark."""
    rejected = stream.appended("fetches", FETCH_SCHEMA).filter(
        f"reason IS NULL AND verdict <> '{VERDICT_OK}'"
    )
    return rejected.join(read_refetch_outcomes(stream), "page_id", "anti").drop(
        "reason"
    )
