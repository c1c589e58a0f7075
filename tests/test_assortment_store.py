"""Tests for stored weekly assortment sketches against hand-computed rows and exact Python sets."""

from datetime import date

from pyspark.sql.functions import lit

from shelfwatch.operators.assortments import (
    build_assortment_sketches,
    estimate_assortment_turnover,
    compare_assortments,
)
from shelfwatch.plans.assortment_store import read_assortment_sketches
from shelfwatch.sources.store import Table
from tests.support import assert_same_rows, timestamp_at, collect_tuples, write_rows
from tests.test_cli import run_cli


def make_weekly_listings(platform: str, week: int, *names: str | None) -> list[dict]:
    return [
        {
            "listing_id": 1,
            "platform": platform,
            "snapshot_ts": timestamp_at(weeks=week),
            "name": name,
        }
        for name in names
    ]


def test_merges_late_overlapping_and_replayed_loads_without_double_counting(
    spark, tmp_path
):
    # Ozon isn't crawled in the third week.
    recent_rows = [
        *make_weekly_listings("ozon", 1, "PC one", "c"),
        *make_weekly_listings("ozon", 3, "b", "c", "d"),
        *make_weekly_listings("dns", 1, "c", "e", None, "?"),
    ]
    late_rows = [
        *make_weekly_listings("ozon", 0, "one, pc", "b"),
        *make_weekly_listings("ozon", 1, "c", "f"),
        *make_weekly_listings("avito", 1, "f"),
    ]
    for load_name, rows in (
        ("recent", recent_rows),
        ("late", late_rows),
        ("recent", recent_rows),
    ):
        write_rows(tmp_path / f"{load_name}.parquet", "listings", rows)
        run_cli(
            "merge-assortments",
            "--listings",
            tmp_path / f"{load_name}.parquet",
            "--name",
            load_name,
            "--output",
            tmp_path / "s",
        )

    assert len(Table(spark, str(tmp_path / "s")).folders) == 2
    sketches_df = read_assortment_sketches(spark, str(tmp_path / "s"))
    assert_same_rows(
        estimate_assortment_turnover(sketches_df),
        [
            ("ozon", date(2026, 1, 12), 2, 0, 0, 2, 0, 2),
            ("ozon", date(2026, 1, 19), 3, 1, 0, 2, 1, 2),
            ("ozon", date(2026, 2, 2), 3, 1, 1, 1, 2, 3),
            ("dns", date(2026, 1, 19), 2, 0, 0, 2, 0, 1),
        ],
    )
    predicates = (
        "platform = 'ozon' AND month(week_start) = 1",
        "platform = 'dns' OR month(week_start) = 2",
    )
    run_cli(
        "compare-assortments",
        *predicates,
        "--sketches",
        tmp_path / "s",
        "--output",
        tmp_path / "compared",
    )
    assert_same_rows(
        spark.read.parquet(Table(spark, str(tmp_path / "compared")).find()), [(2, 2, 2)]
    )
    assert_same_rows(
        compare_assortments(sketches_df, lit(True), lit(False)), [(0, 6, 0)]
    )


def test_empty_store_has_no_products(spark, tmp_path):
    sketches_df = read_assortment_sketches(spark, str(tmp_path / "none"))
    assert_same_rows(
        compare_assortments(sketches_df, lit(True), lit(True)), [(0, 0, 0)]
    )


def test_turnover_error_is_within_one_percent_of_all_products_above_sketch_capacity(
    spark,
):
    id_ranges = {
        ("a", 0): range(400_000),
        ("a", 1): range(300_000, 600_000),
        ("a", 2): range(200_000, 700_000, 2),
        ("b", 2): range(500_000, 800_000),
    }
    weeks_df = spark.createDataFrame(
        [
            (platform, timestamp_at(weeks=week), ids.start, ids.stop, ids.step)
            for (platform, week), ids in id_ranges.items()
        ],
        "platform string, snapshot_ts timestamp, start int, stop int, step int",
    )
    listings_df = weeks_df.selectExpr(
        "*", "explode(CAST(sequence(start, stop - 1, step) AS array<string>)) AS name"
    )
    turnover_df = estimate_assortment_turnover(build_assortment_sketches(listings_df))
    ((_, _, *estimates),) = collect_tuples(
        turnover_df.filter("platform = 'a' AND week_start = DATE '2026-01-26'")
    )
    first, previous, current, competitor = map(set, id_ranges.values())
    exact_sets = (
        current,
        current & previous,
        current & first - previous,
        current - first - previous,
        previous - current,
        current - competitor,
    )
    for estimate, products in zip(estimates, exact_sets, strict=True):
        assert abs(estimate - len(products)) <= min(0.05 * len(products), 8_000)
