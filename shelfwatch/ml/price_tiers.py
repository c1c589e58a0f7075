"""Propose segment thresholds by clustering each platform's log prices into tiers with k-means.

All platforms are fitted together. Each iteration is a single aggregation over the distinct prices, and only
the centroids, a few numbers per platform, are collected to the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    element_at,
    expr,
    inline,
    log,
    try_element_at,
)

from shelfwatch.config.rules import SEGMENTS
from shelfwatch.functions.json_values import typed_literal
from shelfwatch.operators.listings import get_latest_offers
from shelfwatch.operators.ordering import compute_order_statistics
from shelfwatch.sources.tables import collect_settings
from shelfwatch.sources.workspace import materialize

N_TIERS = len(SEGMENTS)
MAX_ITERATIONS = 20

_TIERS_SCHEMA = """array<struct<
    platform: string, tier: int, centre: double, n_offers: bigint, min_price: bigint, max_price: bigint>>"""

Centroids = dict[str, list[float]]


def _init_centroids(points: DataFrame) -> Centroids:
    """Initialize each platform's centroids to the medians of equal-frequency bins of its points."""
    ranks = {
        f"start_{t}": f"(n_values * {2 * t + 1} + {2 * N_TIERS - 1}) div {2 * N_TIERS}"
        for t in range(N_TIERS)
    }
    initial_prices = compute_order_statistics(
        points, ["platform"], "amount", ranks, "count"
    )
    return dict(
        collect_settings(
            initial_prices.select("platform", array(*map(log, ranks))), "platforms"
        )
    )


def _compute_cluster_stats(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Assign points to the nearest centroid (lower tier on ties) and return cluster sizes, price ranges and means."""
    platform_centroids = try_element_at(
        typed_literal(centroids, "map<string, array<double>>"), "platform"
    )
    distances_sql = ", ".join(f"abs(point - centres[{t}])" for t in range(N_TIERS))
    return (
        points.withColumn("centres", platform_centroids)
        .groupBy(
            "platform",
            expr(
                f"int(array_position(array({distances_sql}), least({distances_sql}))) AS tier"
            ),
        )
        .agg(
            # Clamp the mean, or rounding error could reassign identical points to an empty tier with the same centroid.
            expr(
                "least(greatest(sum(point * count) / sum(count), min(point)), max(point)) AS centre"
            ),
            expr("sum(count) AS n_offers"),
            expr("min(amount) AS min_price"),
            expr("max(amount) AS max_price"),
        )
    )


def fit_tiers(listings: DataFrame) -> DataFrame:
    """Cluster each platform's latest offer prices and return each tier's ``centre_price``, size and price range."""
    price_counts = get_latest_offers(listings).groupBy("platform", "amount").count()
    points = materialize(price_counts.selectExpr("*", "ln(amount) AS point"))
    centroids, nonempty_tiers = _init_centroids(points), {}
    for _ in range(MAX_ITERATIONS):
        # Tiers are price intervals, so unchanged ranges mean the assignments have converged.
        previous_ranges = {
            key: (tier.min_price, tier.max_price)
            for key, tier in nonempty_tiers.items()
        }
        nonempty_tiers = {
            (tier.platform, tier.tier): tier
            for tier in _compute_cluster_stats(points, centroids).collect()
        }
        for tier in nonempty_tiers.values():
            centroids[tier.platform][tier.tier - 1] = tier.centre
        if previous_ranges == {
            key: (tier.min_price, tier.max_price)
            for key, tier in nonempty_tiers.items()
        }:
            break

    tiers = [tier.asDict() for tier in nonempty_tiers.values()] + [
        {"platform": platform, "tier": tier_no, "centre": centroid, "n_offers": 0}
        for platform, platform_centroids in centroids.items()
        for tier_no, centroid in enumerate(platform_centroids, 1)
        if (platform, tier_no) not in nonempty_tiers
    ]
    return (
        listings.sparkSession.range(1, numPartitions=1)
        .select(inline(typed_literal(tiers, _TIERS_SCHEMA)))
        .selectExpr(
            "platform",
            "tier",
            "exp(centre) AS centre_price",
            "n_offers",
            "min_price",
            "max_price",
        )
    )


def tiers_to_thresholds(tiers: DataFrame) -> DataFrame:
    """Convert tiers to ``segment_thresholds`` rows that map every offer to the segment of its tier.

    Ranges start at 0, with boundaries at the log-scale midpoint of adjacent centroids. Empty tiers are skipped.
    """
    window_sql = "OVER (PARTITION BY platform ORDER BY min_price)"
    midpoint_sql = f"ceil(sqrt(centre_price * lag(centre_price) {window_sql}))"
    lower_bound_sql = f"least(coalesce(greatest({midpoint_sql}, lag(max_price) {window_sql} + 1), 0), min_price)"
    segment = element_at(typed_literal(SEGMENTS, "array<string>"), col("tier"))
    return (
        tiers.filter("n_offers > 0")
        .select(
            "platform",
            segment.alias("segment"),
            expr(f"{lower_bound_sql} AS min_price"),
        )
        .selectExpr(
            "platform",
            f"bigint(row_number() {window_sql}) AS priority",
            "segment",
            "min_price",
            f"lead(min_price) {window_sql} AS max_price",
        )
    )
