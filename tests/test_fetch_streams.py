"""Tests for refetch outcomes and silence alerts: boundary conditions, state size and results across restarts."""

import random
from datetime import timedelta
from pathlib import Path

import pytest

from shelfwatch.streaming import refetches, silences
from shelfwatch.streaming.landing import Stream
from tests import awkward_tables
from tests.awkward_tables import ONE_MICROSECOND
from tests.support import assert_same_rows, timestamp_at, write_rows
from tests.test_against_sql import assert_matches_sql
from tests.test_cli import run_cli
from tests.test_recovery import create_stream

GOOD, CAPTCHA = "<p>", "captcha"


def make_fetch(
    page_id: int, minute: float, html: str | None = GOOD, delay: float = 0, **overrides
) -> dict:
    page = {
        "page_id": page_id,
        "run_id": 1,
        "site": "ozon",
        "category_code": "1",
        "category": "pc",
        "page_no": 1,
    }
    return (
        page
        | {
            "html": html,
            "fetched_at": timestamp_at(minutes=minute),
            "landed_at": timestamp_at(minutes=minute + delay),
        }
        | overrides
    )


def run_stream_with_batch(stream: Stream, job, rows: list[dict]) -> list[dict]:
    """Write `rows` to the landing folder, restart the job and return its last micro-batch's state operator metrics."""
    write_rows(
        Path(stream.landing, f"{rows[0]['page_id']}.parquet"), "crawl_pages", rows
    )
    queries = job(stream)
    for query in queries:
        query.awaitTermination()
    return queries[0].lastProgress["stateOperators"]


def test_rejected_fetch_joins_earliest_successful_refetch_regardless_of_arrival_order(
    spark, tmp_path
):
    stream = create_stream(spark, tmp_path)
    day_minutes = 24 * 60
    first_batch = [
        make_fetch(1, 0, CAPTCHA),
        make_fetch(2, 30),
        make_fetch(3, 0),
        make_fetch(4, 0, None, page_no=2),
        make_fetch(5, 61, page_no=2),
    ]
    run_stream_with_batch(
        stream,
        refetches.start_refetch_watch,
        [*first_batch, make_fetch(6, day_minutes + 10, page_no=9)],
    )
    assert_same_rows(refetches.read_refetch_outcomes(stream), [])

    at_max_delay = [
        make_fetch(7, 10, delay=day_minutes),
        make_fetch(8, 20.01, CAPTCHA, day_minutes),
    ]
    late_or_early = [
        make_fetch(9, 5, delay=2 * day_minutes),
        make_fetch(10, 9 * day_minutes, CAPTCHA, -6 * day_minutes),
    ]
    latest = [make_fetch(11, 3 * day_minutes), make_fetch(12, 3 * day_minutes, "")]
    state_operators = run_stream_with_batch(
        stream, refetches.start_refetch_watch, [*at_max_delay, *late_or_early, *latest]
    )
    expected_outcomes = [
        (1, "ozon", "captcha", "recovered", 7, 600),
        (8, "ozon", "captcha", "recovered", 2, 599),
        (4, "ozon", "missing", "unrecovered", None, None),
    ]
    assert_same_rows(refetches.read_refetch_outcomes(stream), expected_outcomes)
    assert_same_rows(
        refetches.read_quarantined_pages(stream).select("page_id", "reason"),
        [(9, "late"), (10, "early")],
    )
    assert_same_rows(
        refetches.read_unresolved_fetches(stream).select("page_id"), [(12,)]
    )
    # Only the last two fetches remain in join state: the successful one in a single time bucket, the rejected one in one per bucket duration.
    assert sum(operator["numRowsTotal"] for operator in state_operators) == 1 + len(
        refetches.BUCKET_DURATIONS
    )

    run_cli(
        *"stream refetches --once --until 2026-01-17".split(),
        "--landing",
        stream.landing,
        "--output",
        stream.output,
    )
    assert_same_rows(
        refetches.read_refetch_outcomes(stream),
        [*expected_outcomes, (12, "ozon", "missing", "unrecovered", None, None)],
    )


def test_silent_site_alerts_once_when_other_sites_advance_the_watermark(
    spark, tmp_path
):
    stream = create_stream(spark, tmp_path)
    rejected = [
        make_fetch(2, 0, CAPTCHA),
        make_fetch(3, 20, CAPTCHA),
        make_fetch(4, 20, ""),
        make_fetch(5, 30, delay=11),
    ]
    run_stream_with_batch(
        stream,
        silences.start_silence_watch,
        [make_fetch(1, 0), *rejected, make_fetch(6, 70, site="avito")],
    )
    assert_same_rows(silences.read_silence_alerts(stream), [])

    one_microsecond_later = make_fetch(
        8, 0, site="yandex", landed_at=timestamp_at(minutes=70) + ONE_MICROSECOND
    )
    run_stream_with_batch(
        stream,
        silences.start_silence_watch,
        [make_fetch(7, 60, CAPTCHA, 10), one_microsecond_later],
    )
    blocked_alert = ("ozon", timestamp_at(), 3, "blocked")
    assert_same_rows(silences.read_silence_alerts(stream), [blocked_alert])

    stream.advance_clock(timestamp_at(days=2))
    at_deadline = make_fetch(9, 130, delay=10, site="avito")
    state_operators = run_stream_with_batch(
        stream,
        silences.start_silence_watch,
        [at_deadline, make_fetch(10, 200, CAPTCHA)],
    )
    assert_same_rows(
        silences.read_silence_alerts(stream),
        [blocked_alert, ("avito", timestamp_at(minutes=130), 0, "stopped")],
    )
    assert state_operators[0]["numRowsTotal"] == 0


@pytest.mark.parametrize("name", ["stream_refetch_outcomes", "stream_silence_alerts"])
def test_stream_matches_batch_with_boundary_timestamps_and_hot_key(
    spark, tmp_path, name
):
    rng = random.Random(3)
    delays = [
        timedelta(minutes=minutes) + micros * ONE_MICROSECOND
        for minutes in (0, 10, 1_440)
        for micros in (0, 0, 0, -1, 1)
    ]
    timestamps = [
        timestamp_at(minutes=10 * rng.randrange(500))
        + rng.choice([0, 0, 1]) * ONE_MICROSECOND
        for _ in range(4_000)
    ]
    timestamps += [
        timestamp_at(hours=27, milliseconds=rng.randrange(60_000) ** 2 // 1_000)
        for _ in range(2_000)
    ]
    rows = [
        make_fetch(
            n,
            0,
            rng.choice([GOOD, CAPTCHA, None]),
            fetched_at=timestamp,
            landed_at=timestamp + rng.choice(delays),
        )
        | (
            {"site": rng.choice("abcd"), "page_no": rng.randrange(2)}
            if n < 4_000
            else {}
        )
        for n, timestamp in enumerate(timestamps)
    ]
    awkward_tables.write_empty_tables(tmp_path)
    write_rows(tmp_path / "crawl_pages.parquet", "crawl_pages", rows)
    assert_matches_sql(spark, str(tmp_path), name)
