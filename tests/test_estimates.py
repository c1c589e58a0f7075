"""Tests that sketches stay within their error bounds and iterative fits match reference implementations."""

import math
from collections import Counter
from datetime import timedelta
from fractions import Fraction
from itertools import pairwise
from operator import itemgetter
from statistics import fmean, median

from pyspark.sql.functions import col, desc, expr

from shelfwatch.config.rules import SEGMENTS, default_rules, load_rules
from shelfwatch.ml.price_model import classify_unpriced_listings
from shelfwatch.ml.price_tiers import tiers_to_thresholds
from shelfwatch.operators import components, skew
from shelfwatch.operators.listings import filter_priced
from shelfwatch.operators.reports import estimate_distinct_offers
from shelfwatch.operators.segments import classify
from shelfwatch.queries import listings, models, offers, vacancies
from shelfwatch.sources.tables import read_table
from tests.brute_force.values import finite_or_none, first_non_null
from tests.support import (
    assert_same_rows,
    timestamp_at,
    collect_dicts,
    group_by,
    read_rows,
    write_rows,
)


def read_listings(data_dir: str) -> list[dict]:
    return [
        {**row, "amount": first_non_null(row["price"], row["price_sell"], 0)}
        for row in read_rows(data_dir, "listings")
    ]


def read_offer_observations(data_dir: str) -> list[dict]:
    return [
        row for row in read_listings(data_dir) if row["img_url"] and row["snapshot_ts"]
    ]


def assert_near_rank(
    estimate: float, values: list, quantile: float, rank_error: float
) -> None:
    assert estimate in values
    assert sum(value < estimate for value in values) <= (quantile + rank_error) * len(
        values
    )
    assert sum(value <= estimate for value in values) >= (quantile - rank_error) * len(
        values
    )


def test_price_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    rows_by_platform = group_by(
        (row for row in read_listings(data_dir) if row["amount"] > 0),
        itemgetter("platform"),
    )
    result = group_by(
        collect_dicts(listings.approx_price_quantiles(spark, data_dir).orderBy("pct")),
        itemgetter("platform"),
    )
    assert result.keys() == rows_by_platform.keys()
    for platform, rows in result.items():
        amounts = [row["amount"] for row in rows_by_platform[platform]]
        assert [(row["pct"], row["n_priced"]) for row in rows] == [
            (pct, len(amounts)) for pct in (5, 25, 50, 75, 90, 99)
        ]
        assert rows == sorted(rows, key=itemgetter("price"))
        for row in rows:
            assert_near_rank(row["price"], amounts, row["pct"] / 100, 0.005)


def test_salary_percentile_rank_error_is_within_one_percent(spark, data_dir):
    midpoints = {}
    for row in read_rows(data_dir, "vacancies"):
        salary = row["salary"] or {}
        if bounds := [
            salary[bound]
            for bound in ("from", "to")
            if finite_or_none(salary.get(bound)) is not None
        ]:
            key = (row["name"] or "").strip().lower(), first_non_null(
                salary["currency"], "unknown"
            )
            midpoints.setdefault(key, []).append(fmean(bounds))
    result = collect_dicts(vacancies.approx_salary_percentiles(spark, data_dir))
    assert len(result) == len(midpoints)
    for row in result:
        group_midpoints = midpoints[row["title"], row["currency"]]
        assert row["n_salaried"] == len(group_midpoints)
        assert row["p25"] <= row["p50"] <= row["p75"] <= row["p90"]
        for pct in (25, 50, 75, 90):
            assert_near_rank(row[f"p{pct}"], group_midpoints, pct / 100, 0.01)


def test_distinct_offer_estimates_are_within_five_percent(spark, data_dir):
    rows_by_day = group_by(
        read_offer_observations(data_dir),
        lambda row: (row["platform"], row["snapshot_ts"].date()),
    )
    result = collect_dicts(offers.approx_distinct_offers(spark, data_dir))
    assert {
        (row["platform"], row["crawl_day"]): row["n_sightings"] for row in result
    } == {k: len(v) for k, v in rows_by_day.items()}
    for row in result:
        for column, window_days in (
            ("offers_day", 1),
            ("offers_week", 7),
            ("offers_to_date", 1_000),
        ):
            window_keys = [
                (row["platform"], row["crawl_day"] - timedelta(offset))
                for offset in range(window_days)
            ]
            exact = len(
                {
                    observation["img_url"]
                    for key in window_keys
                    for observation in rows_by_day.get(key, [])
                }
            )
            assert abs(row[column] - exact) <= max(0.05 * exact, 2)


def test_high_cardinality_estimates_are_invariant_to_duplicates_order_and_partitioning(
    spark,
):
    df = spark.range(60_000).selectExpr(
        "'ozon' AS platform",
        "string(id) AS img_url",
        "timestamp_seconds(id) AS snapshot_ts",
    )
    baseline_df = estimate_distinct_offers(df.coalesce(1)).drop("n_sightings")
    assert abs(baseline_df.first().offers_day - 60_000) < 3_000
    for variant_df in (
        df.union(df).repartition(5),
        df.orderBy(desc("img_url")).coalesce(1),
    ):
        assert_same_rows(
            estimate_distinct_offers(variant_df).drop("n_sightings"), baseline_df
        )


def reference_price_tiers(amounts: list[int]) -> list[tuple]:
    points = [math.log(amount) for amount in amounts]
    centroids, labels = [
        sorted(points)[math.ceil(len(points) * (2 * tier + 1) / 8) - 1]
        for tier in range(4)
    ], None
    for _ in range(20):
        previous_labels, labels = labels, [
            min((abs(point - c), tier) for tier, c in enumerate(centroids))[1]
            for point in points
        ]
        for tier, members in group_by(
            zip(labels, points, strict=True), itemgetter(0)
        ).items():
            centroids[tier] = float(
                sum(Fraction(point) for _, point in members) / len(members)
            )
        if previous_labels == labels:
            break
    tiers = [
        [amount for amount, label in zip(amounts, labels, strict=True) if label == tier]
        for tier in range(4)
    ]
    return [
        (
            tier + 1,
            math.exp(centroids[tier]),
            len(prices),
            min(prices, default=None),
            max(prices, default=None),
        )
        for tier, prices in enumerate(tiers)
    ]


def test_price_tiers_match_reference_k_means(spark, data_dir):
    priced = sorted(
        (row for row in read_offer_observations(data_dir) if row["amount"] > 0),
        key=itemgetter("snapshot_ts", "listing_id"),
    )
    latest = {(row["platform"], row["img_url"]): row for row in priced}
    expected = [
        (platform, *tier)
        for platform, rows in group_by(latest.values(), itemgetter("platform")).items()
        for tier in reference_price_tiers([row["amount"] for row in rows])
    ]
    assert_same_rows(models.fit_price_tiers(spark, data_dir), expected)


def test_proposed_thresholds_map_each_tier_to_a_separate_segment(spark, tmp_path):
    tiers_df = spark.createDataFrame(
        [("shop", n, 10.0**n, 1, 10**n, 10**n) for n in (2, 1, 4, 3)],
        "platform string, tier int, centre_price double, n_offers bigint, min_price bigint, max_price bigint",
    )
    tiers_to_thresholds(tiers_df).write.parquet(
        f"{tmp_path}/segment_thresholds.parquet"
    )
    write_rows(tmp_path / "segment_keywords.parquet", "segment_keywords", [])
    price_ranges = pairwise([0, 32, 317, 3_163, None])
    expected = tuple(
        ("shop", segment, *bounds)
        for segment, bounds in zip(SEGMENTS, price_ranges, strict=True)
    )
    assert load_rules(spark, str(tmp_path)).ranges == expected


def test_empty_and_duplicate_tiers_get_no_price_range(spark, tmp_path):
    prices_by_platform = {"flat": [1_000] * 9, "two": [100] * 7 + [10_000] * 2}
    rows = [
        {
            "listing_id": n,
            "platform": platform,
            "img_url": str(n),
            "snapshot_ts": timestamp_at(),
            "price": price,
        }
        for platform, prices in prices_by_platform.items()
        for n, price in enumerate(prices)
    ]
    write_rows(tmp_path / "listings.parquet", "listings", rows)
    proposed = collect_dicts(
        models.propose_segment_thresholds(spark, str(tmp_path)).orderBy(
            "platform", "priority"
        )
    )
    threshold = proposed[-1]["min_price"]
    assert threshold in (1_000, 1_001)
    assert [tuple(row.values()) for row in proposed] == [
        ("flat", 1, SEGMENTS[0], 0, None),
        ("two", 1, SEGMENTS[0], 0, threshold),
        ("two", 2, SEGMENTS[3], threshold, None),
    ]


def test_every_unpriced_listing_gets_an_estimated_segment_even_without_a_name(
    spark, awkward_dir
):
    unpriced = [row for row in read_listings(awkward_dir) if row["amount"] <= 0]
    assert not all(row["name"] for row in unpriced)
    segmented_df = models.segment_unpriced_listings(spark, awkward_dir).filter(
        col("estimated_segment").isin(*SEGMENTS)
    )
    assert_same_rows(
        segmented_df.select("listing_id"), [(row["listing_id"],) for row in unpriced]
    )


def test_relisted_offers_match_reference_connected_components(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(components, "EDGES_PER_TASK", 600)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 20)

    def get_match_keys(row: dict) -> list[tuple]:
        image_keys = [(row["platform"], row["img_url"])] if row["img_url"] else []
        return image_keys + (
            [(row["platform"], row["name"], row["location"] or "")]
            if (row["name"] or "").strip()
            else []
        )

    rows = {row["listing_id"]: row for row in read_rows(data_dir, "listings")}
    unvisited = group_by(
        ((key, row_id) for row_id, row in rows.items() for key in get_match_keys(row)),
        itemgetter(0),
    )
    expected = []
    while rows:
        component = [rows.pop(min(rows))]
        for member in component:
            component += [
                rows.pop(row_id)
                for key in get_match_keys(member)
                for _, row_id in unvisited.pop(key, [])
                if row_id in rows
            ]
        n_images = len({member["img_url"] for member in component} - {None, ""})
        expected += [
            (member["listing_id"], component[0]["listing_id"], len(component), n_images)
            for member in component
        ]
    assert_same_rows(offers.link_relisted_offers(spark, data_dir), expected)


def test_price_estimates_cover_every_named_listing(spark, data_dir):
    named_listings = {
        row["listing_id"]: row for row in read_listings(data_dir) if row["name"]
    }
    result = collect_dicts(models.estimate_missing_prices(spark, data_dir))
    assert Counter(row["listing_id"] for row in result) == Counter(list(named_listings))
    estimates = {}
    for row in result:
        source = named_listings[row["listing_id"]]
        expected_split = (
            "unpriced"
            if source["amount"] <= 0
            else "train" if len(source["name"]) % 5 else "test"
        )
        assert (row["amount"], row["usage"]) == (source["amount"], expected_split)
        assert 0 < row["estimate"] < math.inf
        feature_key = itemgetter("platform", "name", "location")(source)
        assert estimates.setdefault(feature_key, row["estimate"]) == row["estimate"]


def test_price_estimates_outperform_platform_median_on_held_out_titles(
    spark, sample_dir
):
    platforms_df = read_table(spark, sample_dir, "listings").select(
        "listing_id", "platform"
    )
    splits = group_by(
        collect_dicts(
            models.estimate_missing_prices(spark, sample_dir).join(
                platforms_df, "listing_id"
            )
        ),
        itemgetter("usage"),
    )
    platform_medians = {
        p: median(row["amount"] for row in rows)
        for p, rows in group_by(splits["train"], itemgetter("platform")).items()
    }
    model_error = median(
        abs(math.log(row["estimate"] / row["amount"])) for row in splits["test"]
    )
    baseline_error = median(
        abs(math.log(platform_medians[row["platform"]] / row["amount"]))
        for row in splits["test"]
    )
    assert model_error <= 0.5 * baseline_error


def test_estimated_segments_outperform_keyword_rules_on_masked_prices(
    spark, sample_dir
):
    listings_df = read_table(spark, sample_dir, "listings")
    is_holdout = "length(name) % 5 = 0"
    ground_truth_df = classify(
        filter_priced(listings_df.filter(is_holdout)), default_rules()
    ).select("listing_id", "predicted_segment")
    masked_df = listings_df.withColumns(
        {
            column: expr(f"IF({is_holdout}, NULL, {column})")
            for column in ("price", "price_sell")
        }
    )
    model_accuracy, rules_accuracy = (
        classify_unpriced_listings(masked_df, default_rules())
        .join(ground_truth_df, "listing_id")
        .selectExpr(
            *(
                f"avg(int({column} = predicted_segment))"
                for column in ("estimated_segment", "rule_segment")
            )
        )
        .first()
    )
    assert model_accuracy > max(rules_accuracy + 0.1, 0.7)
