"""Incremental jobs produce the same result regardless of batch boundaries, replays or failures."""

from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from shelfwatch.config.rules import default_rules
from shelfwatch.config.selectors import default_selectors
from shelfwatch.operators.gate import get_page_verdicts
from shelfwatch.plans import classification, offer_store
from shelfwatch.plans import vacancies as vacancy_plans
from shelfwatch.queries import offers_sql
from shelfwatch.sources.store import Table
from shelfwatch.sources.tables import SCHEMAS, read_table
from shelfwatch.streaming import files, listings, pages, vacancies
from shelfwatch.streaming.landing import Stream, run_job
from tests.support import assert_same_rows, timestamp_at, read_rows, run_sql, write_rows

RULES = default_rules()
START_SEGMENT_WINDOWS = partial(listings.start_segment_windows, rules=RULES)
START_EXTRACTION = partial(
    pages.start_extraction, selectors=default_selectors(), rules=RULES
)

# Job name -> (start function, input table, arrival-order column, result reader).
JOBS = {
    "crawl health": (
        pages.start_health_watch,
        "crawl_pages",
        "landed_at",
        pages.crawl_sessions,
    ),
    "files": (
        partial(files.start_classification, rules=RULES),
        "listing_files",
        "landed_at",
        files.segment_totals,
    ),
    "windows": (
        START_SEGMENT_WINDOWS,
        "listings",
        "loaded_at",
        listings.segment_windows,
    ),
    "first arrivals": (
        listings.start_first_arrivals,
        "listings",
        "loaded_at",
        listings.first_arrivals,
    ),
    "price drops": (
        listings.start_price_drop_alerts,
        "listings",
        "loaded_at",
        listings.price_drop_alerts,
    ),
    "salary bands": (
        vacancies.start_band_counts,
        "vacancy_pages",
        None,
        vacancies.daily_bands,
    ),
}


def create_stream(spark, base_dir: Path) -> Stream:
    return Stream(spark, str(base_dir / "landing"), str(base_dir / "output"))


def make_listing(listing_id: int, crawl_day: float, load_day: float) -> dict:
    timestamps = {
        "snapshot_ts": timestamp_at(days=crawl_day),
        "loaded_at": timestamp_at(days=load_day),
    }
    return {
        "listing_id": listing_id,
        "platform": str(listing_id),
        "img_url": "a",
        **timestamps,
    }


def fail_after_first_write(patch: pytest.MonkeyPatch) -> None:
    original_add = Table.add

    def add_then_fail(*args, **kwargs):
        original_add(*args, **kwargs)
        raise InterruptedError

    patch.setattr(Table, "add", add_then_fail)


@pytest.mark.parametrize("name", JOBS)
def test_restart_after_mid_batch_failure_matches_single_batch(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    job, table, arrival_col, read_result = JOBS[name]
    rows = read_rows(awkward_dir, table)
    if arrival_col:
        rows.sort(key=lambda row: (row[arrival_col], row.get("listing_id", 0)))
    single_batch = create_stream(spark, tmp_path / "at_once")
    multi_batch = create_stream(spark, tmp_path / "in_parts")
    write_rows(Path(single_batch.landing, "all.parquet"), table, rows)
    run_job(job, single_batch)

    for batch in range(3):
        write_rows(
            Path(multi_batch.landing, f"{batch}.parquet"),
            table,
            rows[len(rows) * batch // 3 : len(rows) * (batch + 1) // 3],
        )
        if batch == 1:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                fail_after_first_write(patch)
                run_job(job, multi_batch)
        run_job(job, multi_batch)
    assert_same_rows(read_result(multi_batch), read_result(single_batch))


@pytest.mark.parametrize(
    ("job", "open_keys"),
    [(START_SEGMENT_WINDOWS, 4), (listings.start_first_arrivals, 1)],
)
def test_evicts_state_for_closed_periods_and_quarantines_late_rows(
    spark, tmp_path, job, open_keys
):
    stream = create_stream(spark, tmp_path)
    write_rows(
        Path(stream.landing, "all.parquet"),
        "listings",
        [make_listing(1, 0, 0), make_listing(2, 9, 9), make_listing(3, 1, 9)],
    )
    queries = job(stream)
    for query in queries:
        query.awaitTermination()
    assert queries[0].lastProgress["stateOperators"][0]["numRowsTotal"] == open_keys
    assert_same_rows(
        listings.read_quarantined_listings(stream).select("listing_id", "reason"),
        [(3, "late")],
    )


@pytest.mark.parametrize(
    ("name", "counted", "missed"),
    [
        ("windows", {"1": 4, "3": 2, "4": 4}, [2, 3]),
        ("first arrivals", {"1": 1, "4": 1}, [2, 3]),
    ],
)
def test_out_of_order_rows_are_counted_or_quarantined(
    spark, tmp_path, name, counted, missed
):
    job, _, _, read_result = JOBS[name]
    stream = create_stream(spark, tmp_path)
    for batch, rows in enumerate(
        [
            [make_listing(1, 9, 9)],
            [
                make_listing(2, 0, 0),
                make_listing(3, 7.6, 7.6),
                make_listing(4, 8.1, 8.1),
            ],
        ]
    ):
        write_rows(Path(stream.landing, f"{batch}.parquet"), "listings", rows)
        run_job(job, stream)
    assert dict(read_result(stream).groupBy("platform").count().collect()) == counted
    assert_same_rows(
        listings.read_quarantined_listings(stream).select("listing_id", "reason"),
        [(n, "out_of_order") for n in missed],
    )


def test_extraction_writes_listings_and_rejected_pages_from_single_scan(
    spark, awkward_dir, tmp_path
):
    stream = create_stream(spark, tmp_path)
    rows = read_rows(awkward_dir, "crawl_pages")
    write_rows(Path(stream.landing, "all.parquet"), "crawl_pages", rows)
    (query,) = START_EXTRACTION(stream)
    query.awaitTermination()
    assert query.lastProgress["numInputRows"] == len(rows)
    assert pages.read_extracted_listings(stream).count()
    verdicts_df = get_page_verdicts(read_table(spark, awkward_dir, "crawl_pages"))
    assert_same_rows(
        pages.rejected_pages(stream), verdicts_df.filter("verdict <> 'ok'")
    )


def test_running_stream_ingests_new_files_and_merges_sessions_on_late_page(
    spark, tmp_path
):
    def make_page(minute: int) -> dict:
        return {
            "page_id": minute,
            "site": "ozon",
            "html": "<p>",
            "fetched_at": timestamp_at(minutes=minute),
        }

    stream = replace(create_stream(spark, tmp_path), interval="1 second")
    (query,) = pages.start_health_watch(stream)
    try:
        for name, minutes, expected_sizes in (
            ("first", [5, 25], [(1,), (1,)]),
            ("late", [15], [(3,)]),
        ):
            write_rows(
                tmp_path / name,
                "crawl_pages",
                [make_page(minute) for minute in minutes],
            )
            (tmp_path / name).rename(Path(stream.landing, f"{name}.parquet"))
            query.processAllAvailable()
            assert_same_rows(
                pages.crawl_sessions(stream).select("n_pages"), expected_sizes
            )
    finally:
        query.stop()


def test_batch_rewrites_only_affected_sessions(spark, tmp_path):
    stream = create_stream(spark, tmp_path)
    # The second batch has one page just before the last session, one inside it, and one a full session gap after it.
    for name, minutes in (
        ("first", [0, 100, 200, 210, 220, 230]),
        ("second", [195, 205, 240]),
    ):
        rows = [
            {
                "page_id": n,
                "site": "ozon",
                "html": "<p>",
                "fetched_at": timestamp_at(minutes=n),
            }
            for n in minutes
        ]
        write_rows(Path(stream.landing, f"{name}.parquet"), "crawl_pages", rows)
        run_job(pages.start_health_watch, stream)
    assert_same_rows(pages.crawl_sessions(stream).select("n_pages"), [(1,), (1,), (7,)])
    written_df = spark.read.parquet(stream.table("sessions").find())
    assert_same_rows(written_df.select("n_pages", "absorbed"), [(7, False), (4, True)])


def test_offer_upsert_is_idempotent_and_order_independent(spark, awkward_dir, tmp_path):
    listings_df = read_table(spark, awkward_dir, "listings")
    for batch in (2, 0, 2, 1, 0):
        offer_store.upsert_offers(
            listings_df.filter(f"pmod(listing_id, 3) = {batch}"),
            f"load_{batch}",
            RULES,
            str(tmp_path),
        )
    offers_df = offer_store.read_current_offers(spark, str(tmp_path))
    assert_same_rows(offers_df, run_sql(awkward_dir, offers_sql.UPSERT_CURRENT_OFFERS))
    quarantined_df = Table(spark, f"{tmp_path}/set_aside").appended(SCHEMAS["listings"])
    assert (
        quarantined_df.count() + offers_df.groupBy().sum("n_sightings").first()[0]
        == listings_df.count()
    )


def test_vacancy_upsert_is_idempotent_and_order_independent(
    spark, awkward_dir, tmp_path
):
    responses_df = read_table(spark, awkward_dir, "vacancy_pages")
    results = []
    for store_dir, predicates in (
        ("at_once", ["true"]),
        ("in_parts", ["page_no >= 2", "page_no <= 2", "page_no = 3"]),
    ):
        vacancy_plans.seed_store(
            read_table(spark, awkward_dir, "vacancies"), f"{tmp_path}/{store_dir}"
        )
        results.append(
            [
                vacancy_plans.upsert_vacancy_pages(
                    responses_df.filter(predicate), f"{tmp_path}/{store_dir}"
                )
                for predicate in predicates
            ][-1]
        )
    assert_same_rows(*results)


def test_extend_training_set_is_idempotent(spark, awkward_dir, tmp_path):
    classification.seed_training_set(
        read_table(spark, awkward_dir, "labeled_listings"), str(tmp_path)
    )
    snapshots_df = read_table(spark, awkward_dir, "listing_files")
    assert_same_rows(
        *(
            classification.extend_training_set(snapshots_df, RULES, str(tmp_path))
            for _ in range(2)
        )
    )
