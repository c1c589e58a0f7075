"""Alerts for sites whose crawl has produced no valid page for an hour, triggered by event-time timeouts.

A *heartbeat* (``last_sign``, ``next_sign``) is an on-time page that passes validation. Time is split into buckets
(``slot``) as long as the silence threshold, so only a bucket's last heartbeat can start a silence, and only the next
bucket can end it. State is therefore keyed by site and bucket rather than by site alone: a busy site is spread over
many keys, and each key expires a little over two hours after its bucket starts.
"""

import sys
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shelfwatch.functions.times import HOUR, MINUTE
from shelfwatch.operators.gate import VERDICT_OK, with_verdict
from shelfwatch.streaming.landing import Stream

SILENCE, MAX_DELAY = HOUR, 10 * MINUTE

ALERT_SCHEMA = "site string, silent_since timestamp, n_rejected bigint, cause string"

# Timestamps are in microseconds; these sentinels represent a missing value.
_BEFORE_ALL, _AFTER_ALL = -(2**62), 2**62
_PARTIAL_AGGREGATIONS = {
    "clock": "max",
    "last_sign": "max",
    "next_sign": "min",
    "n_pages": "sum",
}
_STATE_SCHEMA = "last_sign bigint, next_sign bigint, rejected_at array<bigint>, n_pages array<bigint>"


def _build_bucket_events(stream: Stream) -> DataFrame:
    """Emit events for each page's bucket and the previous one. Late pages and ticks only advance ``clock``."""
    pages = with_verdict(stream.read("crawl_pages")).selectExpr(
        "site",
        "landed_at",
        "unix_micros(fetched_at) AS time",
        f"explode(array(verdict = '{VERDICT_OK}')) AS is_ok",
    )
    return (
        pages.unionByName(stream.ticks().toDF("landed_at"), allowMissingColumns=True)
        .selectExpr(
            "*", f"unix_micros(landed_at) - time BETWEEN 0 AND {MAX_DELAY} AS is_fresh"
        )
        .selectExpr("*", "explode(array(0, 1)) AS slots_back")
        .selectExpr(
            "IF(is_fresh, site, '') AS site",
            f"IF(is_fresh, time div {SILENCE} - slots_back, 0) AS slot",
            f"IF(is_fresh AND NOT is_ok, time, {_BEFORE_ALL}) AS rejected_at",
            "timestamp_millis((unix_micros(landed_at) + 999) div 1000) AS clock",
            f"IF(is_fresh AND is_ok AND slots_back = 0, time, {_BEFORE_ALL}) AS last_sign",
            f"IF(is_fresh AND is_ok AND slots_back = 1, time, {_AFTER_ALL}) AS next_sign",
            "1L AS n_pages",
        )
    )


def _pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partially aggregate events before the shuffle, which Spark doesn't do for stateful functions."""
    for batch in batches:
        group_keys = [
            name for name in batch.column_names if name not in _PARTIAL_AGGREGATIONS
        ]
        aggregated = (
            pa.table(batch)
            .group_by(group_keys, use_threads=False)
            .aggregate(list(_PARTIAL_AGGREGATIONS.items()))
        )
        yield from aggregated.rename_columns(
            {f"{name}_{agg}": name for name, agg in _PARTIAL_AGGREGATIONS.items()}
        ).to_batches()


def _timeout_timestamp(silent_since: int) -> int:
    """Return the last watermark (ms) at which a silence is still unconfirmed. The watermark lags ``clock`` by 1 ms."""
    return (silent_since + SILENCE + MAX_DELAY - 1) // 1_000


def _update_bucket_state(
    key: tuple, reports: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    site, bucket_start = key[0], int(key[1]) * SILENCE
    last_heartbeat, next_heartbeat, rejected_at, n_pages = (
        state.get if state.exists else (_BEFORE_ALL, _AFTER_ALL, [], [])
    )
    if state.hasTimedOut:
        state.remove()
        if last_heartbeat >= bucket_start and next_heartbeat > last_heartbeat + SILENCE:
            n_rejected = sum(
                n
                for ts, n in zip(rejected_at, n_pages, strict=True)
                if 0 < ts - last_heartbeat <= SILENCE
            )
            yield pd.DataFrame(
                {"site": [site], "since": [last_heartbeat], "n_rejected": [n_rejected]}
            )
    elif (
        state.exists
        or _timeout_timestamp(bucket_start) >= state.getCurrentWatermarkMs()
    ):
        for events in reports:
            last_heartbeat = max(last_heartbeat, int(events["last_sign"].max()))
            next_heartbeat = min(next_heartbeat, int(events["next_sign"].min()))
            later_rejections = events[events["rejected_at"] > last_heartbeat]
            rejected_at = [*rejected_at, *later_rejections["rejected_at"].tolist()]
            n_pages = [*n_pages, *later_rejections["n_pages"].tolist()]
        state.update((last_heartbeat, next_heartbeat, rejected_at, n_pages))
        state.setTimeoutTimestamp(
            max(
                _timeout_timestamp(max(last_heartbeat, bucket_start)),
                state.getCurrentWatermarkMs(),
            )
        )


def start_silence_watch(stream: Stream) -> list[StreamingQuery]:
    """Append one row to ``alerts`` for each heartbeat that is not followed by another within an hour.

    A page is on time if it lands at most ten minutes after it was fetched. Event time is the latest ``landed_at``
    across all sites, at millisecond precision, and an alert is emitted as soon as no on-time heartbeat can still
    arrive. Its ``cause`` is 'blocked' if on-time pages were rejected in that hour, and 'stopped' otherwise. Input
    should arrive in ``landed_at`` order, since alerts are never retracted. To get alerts even when all crawlers have
    stopped, call :meth:`Stream.advance_clock`.
    """
    # Pickle this module by value so that executors don't need the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    events = _build_bucket_events(stream)
    output_schema = "site string, since bigint, n_rejected bigint"
    alerts = (
        events.mapInArrow(_pre_aggregate, events.schema)
        .withWatermark("clock", "1 millisecond")
        .groupBy("site", "slot")
        .applyInPandasWithState(
            _update_bucket_state,
            output_schema,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
        .selectExpr(
            "site",
            "timestamp_micros(since) AS silent_since",
            "n_rejected",
            "IF(n_rejected > 0, 'blocked', 'stopped') AS cause",
        )
    )
    return [stream.append(alerts, "alerts")]


def read_silence_alerts(stream: Stream) -> DataFrame:
    """Return all alerts emitted so far."""
    return stream.appended("alerts", ALERT_SCHEMA)
