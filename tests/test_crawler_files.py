"""Tests for streaming ingestion from crawler output folders. All pages and files are synthetic."""

import os
import time
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from shelfwatch.config.rules import default_rules
from shelfwatch.config.selectors import default_selectors
from shelfwatch.sources.store import Table
from shelfwatch.streaming import crawler_files, landing
from shelfwatch.streaming.crawler_files import (
    read_classified_listings,
    read_file_statuses,
    read_rejected_files,
    start_crawler_watch,
)
from shelfwatch.streaming.landing import Stream
from tests.support import assert_same_rows
from tests.test_cli import AVITO_CARDS, DNS_CARD, OZON_CARDS, write_file, run_cli

WATCH_JOB = partial(
    start_crawler_watch, selectors=default_selectors(), rules=default_rules()
)
RECORDS = '[{"name": "Игровой ПК"}, {"name": null, "price": 600000}]'


def listings_with_file_status(stream: Stream):
    return read_classified_listings(stream).join(
        read_file_statuses(stream), ["source_kind", "source_id"]
    )


def test_crawler_files_are_classified_or_rejected_exactly_once(spark, tmp_path):
    first_root = tmp_path / "browser one"
    second_root = tmp_path / "browser two"
    write_file(first_root / "saved/avito1.html", AVITO_CARDS)
    write_file(first_root / "dns/src/res/dns.html", DNS_CARD.ljust(10_000))
    write_file(first_root / "dns/page_2.html", DNS_CARD)
    write_file(first_root / "avito/empty.html", "")
    write_file(first_root / "avito/latin.html", b"\xff" + AVITO_CARDS.encode())
    write_file(first_root / "zakupki_html/page_1.html", AVITO_CARDS)
    write_file(first_root / "wildberries/_pc 2026_01_12_10_00.json", RECORDS)
    write_file(first_root / "ozon/res/cut.json", RECORDS[:-3])
    write_file(first_root / "ozon/classified_1.json", RECORDS)
    write_file(first_root / "ozon/notes.txt", RECORDS)
    command = (
        "watch",
        "--once",
        "--folders",
        first_root,
        second_root,
        "--output",
        tmp_path / "out",
    )
    run_cli(*command)
    # One file arrives with a modification time years in the past.
    os.utime(
        write_file(second_root / "electronics-stores/res/ozon_pc.html", OZON_CARDS),
        (10**9, 10**9),
    )
    write_file(
        second_root / "electronics-stores/wildberries-all.html", "Solve this CAPTCHA"
    )
    write_file(
        second_root / "electronics-stores/41~citilink_pc.json",
        '[{"name": "Неттоп", "price": "5"}]',
    )
    run_cli(*command)
    run_cli(*command)

    stream = Stream(spark, str(first_root), str(tmp_path / "out"))
    assert len(stream.table("classified").folders) == 2
    assert_same_rows(
        listings_with_file_status(stream).select(
            "file_name",
            "item_no",
            "platform",
            "name",
            "amount",
            "predicted_segment",
            "confidence",
        ),
        [
            ("avito1.html", 0, "avito", "Дом", 35_000_000, "Премиум", 0.9),
            ("dns.html", 0, "dns", "Ноутбук", 10_999, "Бюджетный", 0.9),
            (
                "_pc 2026_01_12_10_00.json",
                0,
                "wildberries",
                "Игровой ПК",
                0,
                "Премиум",
                0.7,
            ),
            ("_pc 2026_01_12_10_00.json", 1, "wildberries", None, 600_000, "Люкс", 0.9),
            ("ozon_pc.html", 0, "ozon", "Неттоп", 500, "Бюджетный", 0.9),
            ("41~citilink_pc.json", 0, "citilink", "Неттоп", 0, "Средний", 0.5),
        ],
    )
    assert_same_rows(
        read_classified_listings(stream).filter("source_id = 41").select("platform"),
        [("citilink",)],
    )
    assert_same_rows(
        read_rejected_files(stream).select("folder", "file_name", "status"),
        [
            ("dns", "page_2.html", "too_small"),
            ("avito", "empty.html", "missing"),
            ("avito", "latin.html", "not_utf8"),
            ("zakupki_html", "page_1.html", "other_site"),
            ("ozon/res", "cut.json", "corrupt"),
            ("ozon", "classified_1.json", "excluded_name"),
            ("electronics-stores", "wildberries-all.html", "captcha"),
        ],
    )


def test_failure_between_table_writes_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    stream = Stream(spark, str(tmp_path / "saved"), str(tmp_path / "out"))
    original_add = Table.add

    def fail_on_status_write(table: Table, *args, **kwargs):
        if table.path.endswith("/files"):
            raise InterruptedError
        return original_add(table, *args, **kwargs)

    names = ["a.json", "_b.json", "c.json", "_d.json"]
    for name in names[:2]:
        write_file(tmp_path / "saved/ozon" / name, RECORDS)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "add", fail_on_status_write)
        landing.run_job(WATCH_JOB, stream)
    for name in names[2:]:
        write_file(tmp_path / "saved/ozon" / name, RECORDS)
    landing.run_job(WATCH_JOB, stream)
    assert_same_rows(
        listings_with_file_status(stream).select("file_name", "item_no"),
        [(name, n) for name in names for n in (0, 1)],
    )


def save(path, content: str, mtime: int) -> None:
    os.utime(write_file(path, content), (mtime, mtime))


def snapshot_json_with_price(amount: int) -> str:
    return f'[{{"name": "Неттоп", "price": {amount}}}]'


def test_overwritten_files_are_ingested_as_new_versions(spark, tmp_path):
    root = tmp_path / "saved 100%"
    stream = Stream(spark, str(root), str(tmp_path / "out"))
    save(root / "avito1.html", AVITO_CARDS, 1_000)
    save(root / "avito2.html", "", 1_000)
    save(root / "ozon/7~pc.json", snapshot_json_with_price(1), 1_000)
    save(root / "ozon/_hidden.json", snapshot_json_with_price(2), 1_000)
    save(root / "ozon/untouched.json", snapshot_json_with_price(3), 1_000)
    landing.run_job(WATCH_JOB, stream)
    # The second crawl only overwrites existing paths.
    save(root / "avito1.html", AVITO_CARDS, 1_060)
    save(root / "avito2.html", AVITO_CARDS, 1_060)
    save(root / "ozon/7~pc.json", snapshot_json_with_price(4), 1_060)
    save(root / "ozon/_hidden.json", snapshot_json_with_price(50), 1_000)
    landing.run_job(WATCH_JOB, stream)
    landing.run_job(WATCH_JOB, stream)

    actual_df = listings_with_file_status(stream).select("file_name", "amount")
    html_rows = [("avito1.html", 35_000_000)] * 2 + [("avito2.html", 35_000_000)]
    json_rows = [
        ("7~pc.json", 1),
        ("7~pc.json", 4),
        ("_hidden.json", 2),
        ("_hidden.json", 50),
        ("untouched.json", 3),
    ]
    assert_same_rows(actual_df, html_rows + json_rows)
    statuses_df = read_file_statuses(stream).filter("file_name = 'avito2.html'")
    assert_same_rows(
        statuses_df.selectExpr("unix_seconds(saved_at)", "status"),
        [(1_000, "missing"), (1_060, "ok")],
    )
    assert len(stream.table("classified").folders) == 2


def test_partially_written_files_are_deferred_until_complete(spark, tmp_path):
    root = tmp_path / "saved"
    stream = Stream(spark, str(tmp_path / "saved"), str(tmp_path / "out"))
    command = (
        "watch",
        "--once",
        "--settle",
        "600",
        "--folders",
        root,
        "--output",
        tmp_path / "out",
    )
    save(root / "ozon/old.json", snapshot_json_with_price(1), 1_000)
    write_file(root / "ozon/growing.json", snapshot_json_with_price(2)[:10])
    write_file(root / "ozon/opened.json", "")
    run_cli(*command)
    assert_same_rows(read_file_statuses(stream).select("file_name"), [("old.json",)])
    save(root / "ozon/growing.json", snapshot_json_with_price(2), 2_000)
    save(root / "ozon/opened.json", snapshot_json_with_price(3), 2_000)
    run_cli(*command)
    assert read_rejected_files(stream).isEmpty()
    assert_same_rows(
        listings_with_file_status(stream).select("file_name", "amount"),
        [("old.json", 1), ("growing.json", 2), ("opened.json", 3)],
    )


def test_file_version_overwritten_before_batch_retry_is_not_lost(
    spark, tmp_path, monkeypatch
):
    stream = Stream(spark, str(tmp_path / "saved"), str(tmp_path / "out"))
    original_add = Table.add

    def fail_on_listings_write(table: Table, *args, **kwargs):
        if table.path.endswith("/classified"):
            raise InterruptedError
        return original_add(table, *args, **kwargs)

    save(tmp_path / "saved/ozon/pc.json", snapshot_json_with_price(1), 1_000)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "add", fail_on_listings_write)
        landing.run_job(WATCH_JOB, stream)
    save(tmp_path / "saved/ozon/pc.json", snapshot_json_with_price(2), 1_060)
    landing.run_job(WATCH_JOB, stream)
    assert_same_rows(
        listings_with_file_status(stream).select("file_name", "amount"),
        [("pc.json", 1), ("pc.json", 2)],
    )


def wait_for_batches(query, num_batches: int, timeout_seconds: int = 120) -> None:
    """Wait for `num_batches` more micro-batches to finish. Every trigger runs one, so the query never goes idle."""
    target_count = len(query.recentProgress) + num_batches
    deadline = time.monotonic() + timeout_seconds
    while len(query.recentProgress) < target_count:
        assert not query.awaitTermination(1) and time.monotonic() < deadline


def test_running_watcher_ingests_new_and_modified_files_and_skips_empty_batches(
    spark, tmp_path
):
    root = tmp_path / "saved"
    stream = Stream(spark, str(tmp_path / "saved"), str(tmp_path / "out"), "1 second")
    save(root / "ozon/pc.json", snapshot_json_with_price(1), 1_000)
    (query,) = WATCH_JOB(stream, settle_seconds=600)
    try:
        wait_for_batches(query, 1)
        save(root / "ozon/pc.json", snapshot_json_with_price(2), 1_060)
        save(root / "ozon/new.json", snapshot_json_with_price(3), 1_060)
        wait_for_batches(query, 3)
    finally:
        query.stop()
    assert_same_rows(
        listings_with_file_status(stream).select("file_name", "amount"),
        [("pc.json", 1), ("pc.json", 2), ("new.json", 3)],
    )
    assert len(stream.table("classified").folders) < len(query.recentProgress)


def test_file_paths_are_not_tracked_in_driver_checkpoint_log(spark, tmp_path):
    stream = Stream(spark, str(tmp_path / "saved"), str(tmp_path / "out"))
    for name in ("whole.json", "_temporary/half.json", ".work/half.json"):
        write_file(tmp_path / "saved/ozon" / name, snapshot_json_with_price(1))
    landing.run_job(WATCH_JOB, stream)
    assert_same_rows(
        listings_with_file_status(stream).select("file_name", "amount"),
        [("whole.json", 1)],
    )
    logs = [
        path.read_bytes()
        for path in (tmp_path / "out/checkpoints").rglob("*")
        if path.is_file()
    ]
    assert logs and not any(b"whole.json" in log for log in logs)


def test_backlog_is_drained_oldest_first_in_size_limited_batches(spark, tmp_path):
    stream = Stream(
        spark,
        str(tmp_path / "saved"),
        str(tmp_path / "out"),
        batch_bytes=2 * len(snapshot_json_with_price(1).encode()),
    )
    for amount in (1, 2, 3):
        save(
            tmp_path / f"saved/ozon/{9 - amount}.json",
            snapshot_json_with_price(amount),
            1_000 + amount,
        )
    landing.run_job(WATCH_JOB, stream)
    batches = (
        spark.read.parquet(folder).collect()
        for folder in stream.table("classified").folders
    )
    assert [sorted(row.amount for row in batch) for batch in batches] == [[1, 2], [3]]


def test_falls_back_to_spark_file_source_when_tasks_cannot_list_storage(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        crawler_files, "can_open", lambda _, root: root.endswith("near")
    )
    stream = Stream(spark, str(tmp_path / "far"), str(tmp_path / "out"))
    write_file(tmp_path / "far/ozon/a.json", snapshot_json_with_price(1))
    write_file(tmp_path / "near/ozon/b.json", snapshot_json_with_price(2))
    landing.run_job(partial(WATCH_JOB, more_roots=[str(tmp_path / "near")]), stream)
    assert_same_rows(
        listings_with_file_status(stream).select("file_name", "amount"),
        [("a.json", 1), ("b.json", 2)],
    )
