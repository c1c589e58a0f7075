"""Track offers across crawls: current state, price history and daily changes.

A regular offer's history fits in one window partition. A promoted offer can make up a large share of every
crawl and cause skew, so its rows are first deduplicated by aggregation and then processed in hourly chunks.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    desc,
    expr,
    lit,
    product,
    xxhash64,
)

from shelfwatch.config.rules import MIDDLE, SegmentRules
from shelfwatch.functions.times import HOUR, SECOND, period_index, utc_day
from shelfwatch.operators.intervals import with_overlap_stats
from shelfwatch.operators.listings import (
    PARTITION_BY_OFFER,
    HASHED_OFFER_KEYS,
    IS_OBSERVATION,
    OFFER_KEYS,
    filter_priced_observations,
    with_amount,
)
from shelfwatch.operators.ordering import with_preceding_max
from shelfwatch.operators.periods import compare_periods
from shelfwatch.operators.refetch import find_failed_runs
from shelfwatch.operators.segments import classify, segment_by_price
from shelfwatch.operators.skew import max_by_group, apply_with_hot_key_isolation
from shelfwatch.sources.workspace import materialize

DAYS_UNTIL_DELISTED = 3


def merge_observations(
    state: DataFrame, listings: DataFrame, rules: SegmentRules
) -> DataFrame:
    """Merge new listings into the offer state. The merge is associative, so load order and batching don't matter."""
    updates = with_amount(listings.filter(IS_OBSERVATION)).selectExpr(
        *OFFER_KEYS,
        "listing_id",
        "name",
        "amount",
        "snapshot_ts AS first_seen",
        "snapshot_ts AS last_seen",
        "1L AS n_sightings",
    )
    agg_exprs = ("min(first_seen) AS first_seen", "sum(n_sightings) AS n_sightings")
    merged = max_by_group(
        state.select(*updates.columns).union(updates),
        OFFER_KEYS,
        ["last_seen", "listing_id"],
        ["name", "amount"],
        agg_exprs,
    )
    return classify(merged, rules).select(
        *OFFER_KEYS,
        "listing_id",
        "name",
        "amount",
        "predicted_segment",
        "first_seen",
        "last_seen",
        "n_sightings",
    )


def _get_price_points(sightings: DataFrame) -> DataFrame:
    """Deduplicate to one amount per offer and snapshot timestamp, keeping the last listing loaded."""
    return sightings.groupBy(*HASHED_OFFER_KEYS, "snapshot_ts").agg(
        expr("max_by(amount, listing_id) AS amount")
    )


def _find_price_runs(
    price_points: DataFrame, partition_clause: str = PARTITION_BY_OFFER
) -> DataFrame:
    """Find runs of consecutive equal amounts within each window partition."""
    over_clause = f"OVER ({partition_clause} ORDER BY snapshot_ts)"
    return (
        price_points.selectExpr(
            "*",
            f"lag(amount) {over_clause} AS previous_amount",
            f"count(*) OVER ({partition_clause}) - row_number() {over_clause} + 1 AS n_left",
        )
        .filter("NOT amount <=> previous_amount")
        .selectExpr(
            *HASHED_OFFER_KEYS,
            "snapshot_ts AS valid_from",
            f"lead(snapshot_ts) {over_clause} AS valid_to",
            "amount",
            "previous_amount",
            f"n_left - lead(n_left, 1, 0) {over_clause} AS n_snapshots",
        )
    )


def _find_price_runs_by_hour(sightings: DataFrame) -> DataFrame:
    """Find price runs per hour, then merge those that span hours. Only an hour's first and last runs can do so."""
    price_points = _get_price_points(sightings).withColumn(
        "hour", period_index("snapshot_ts", HOUR)
    )
    runs = materialize(_find_price_runs(price_points, f"{PARTITION_BY_OFFER}, hour"))
    is_boundary_run = "previous_amount IS NULL OR valid_to IS NULL"
    window_spec = f"{PARTITION_BY_OFFER} ORDER BY valid_from"
    merged_runs = (
        runs.filter(is_boundary_run)
        .selectExpr(
            "* EXCEPT (previous_amount, valid_to)",
            f"coalesce(previous_amount, lag(amount) OVER ({window_spec})) AS previous_amount",
            f"coalesce(valid_to, lead(valid_from) OVER ({window_spec})) AS valid_to",
        )
        .selectExpr(
            "*",
            f"count_if(NOT amount <=> previous_amount) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS run",
        )
        .groupBy(*HASHED_OFFER_KEYS, "run")
        .agg(
            expr("min(valid_from) AS valid_from"),
            expr("max_by(valid_to, valid_from) AS valid_to"),
            expr("min(amount) AS amount"),
            expr("min_by(previous_amount, valid_from) AS previous_amount"),
            expr("sum(n_snapshots) AS n_snapshots"),
        )
    )
    return runs.filter(f"NOT ({is_boundary_run})").unionByName(merged_runs.drop("run"))


def build_price_history(listings: DataFrame) -> DataFrame:
    """Build each offer's SCD Type 2 price history: one row per constant-price period, the last one open-ended."""
    observations = filter_priced_observations(listings)
    periods = apply_with_hot_key_isolation(
        observations,
        OFFER_KEYS,
        lambda df: _find_price_runs(_get_price_points(df)),
        _find_price_runs_by_hour,
    )
    return periods.drop("key_hash")


def compute_crawl_downtime(history: DataFrame, pages: DataFrame) -> DataFrame:
    """Count the site's failed crawl runs, and the time they cover, in each :func:`build_price_history` period.

    A price change during that time may have been missed.
    """
    periods = history.select(*OFFER_KEYS, "valid_from", "valid_to", "amount")
    failed_runs = find_failed_runs(pages).withColumnRenamed("site", "platform")
    interval_cols = ("valid_from", "valid_to"), ("first_fetch", "last_fetch")
    return with_overlap_stats(
        periods, failed_runs, ["platform"], *interval_cols, row_id="img_url"
    ).selectExpr(
        *periods.columns,
        "n_spans AS n_failed_runs",
        f"covered_micros div {SECOND} AS blind_seconds",
    )


def _with_previous_amount(
    sightings: DataFrame, chunk: Column | None = None
) -> DataFrame:
    """Return each price point with its offer's ``previous_amount``."""
    price_points = _get_price_points(sightings).selectExpr(
        "*", "struct(snapshot_ts, amount) AS point"
    )
    lagged = with_preceding_max(
        price_points, HASHED_OFFER_KEYS, ["snapshot_ts"], "point", chunk
    )
    return lagged.selectExpr(
        *OFFER_KEYS, "amount", "greatest_before.amount AS previous_amount"
    )


def segment_transitions(listings: DataFrame, rules: SegmentRules) -> DataFrame:
    """Compute the count and mean price ratio of offers' segment transitions between crawls."""
    with_previous_amount_by_hour = partial(
        _with_previous_amount, chunk=period_index("snapshot_ts", HOUR)
    )
    segment_cols = {"from_segment": "previous_amount", "to_segment": "amount"}
    return (
        apply_with_hot_key_isolation(
            filter_priced_observations(listings),
            OFFER_KEYS,
            _with_previous_amount,
            with_previous_amount_by_hour,
        )
        .filter("amount <> previous_amount")
        .withColumns(
            {
                name: coalesce(segment_by_price(rules, amount_col), lit(MIDDLE))
                for name, amount_col in segment_cols.items()
            }
        )
        .filter("from_segment <> to_segment")
        .groupBy("platform", *segment_cols)
        .agg(
            expr("count(*) AS n_moves"),
            expr("count(DISTINCT img_url) AS n_offers"),
            expr("avg(amount / previous_amount) AS mean_ratio"),
        )
    )


def _compare_crawl_days(listings: DataFrame, sums: dict[str, str]) -> DataFrame:
    observations = filter_priced_observations(listings).withColumn(
        "crawl_day", utc_day("snapshot_ts")
    )
    closing_prices = max_by_group(
        observations,
        [*OFFER_KEYS, "crawl_day"],
        ["snapshot_ts", "listing_id"],
        ["amount"],
    )
    return compare_periods(
        closing_prices, ["platform"], "img_url", "crawl_day", ["amount"], sums
    )


def compute_daily_changes(listings: DataFrame) -> DataFrame:
    """Count new offers, removed offers and closing price changes per platform since the previous crawl day."""
    comparisons = {"n_cheaper": "<", "n_dearer": ">", "n_same": "="}
    daily_stats = _compare_crawl_days(
        listings,
        {name: f"int(amount {op} previous_amount)" for name, op in comparisons.items()},
    )
    return daily_stats.filter("previous_period IS NOT NULL").selectExpr(
        "platform",
        "crawl_day",
        "previous_period AS previous_day",
        "n_members - n_kept AS n_new",
        "n_previous - n_kept AS n_gone",
        *comparisons,
    )


def compute_price_index(listings: DataFrame) -> DataFrame:
    """Compute a chained Jevons index (base 100) per platform, using only offers seen on consecutive crawl days."""
    daily_stats = _compare_crawl_days(
        listings, {"log_ratios": "ln(amount / previous_amount)"}
    )
    return daily_stats.selectExpr(
        "*", "log_ratios / greatest(n_kept, 1) AS log_ratio"
    ).selectExpr(
        "platform",
        "crawl_day",
        "n_kept AS n_matched",
        "exp(log_ratio) AS day_ratio",
        "100 * exp(sum(log_ratio) OVER (PARTITION BY platform ORDER BY crawl_day)) AS price_index",
    )


def compute_time_on_market(listings: DataFrame, rules: SegmentRules) -> DataFrame:
    """Compute Kaplan-Meier curves of how many days offers stay listed, per platform and initial segment.

    An offer is delisted if its platform was still crawled ``DAYS_UNTIL_DELISTED`` days after its last observation.
    Otherwise it is still open, and is right-censored at its last observation.
    """
    offers = (
        classify(with_amount(listings.filter(IS_OBSERVATION)), rules)
        .groupBy(xxhash64(*OFFER_KEYS), *OFFER_KEYS)
        .agg(
            expr(
                "min(struct(snapshot_ts, listing_id, predicted_segment AS segment)) AS first"
            ),
            F.max(utc_day("snapshot_ts")).alias("last_day"),
        )
    )
    n_days = (datediff("last_day", utc_day("first.snapshot_ts")) + 1).alias("n_days")
    is_delisted = f"datediff(max(last_day) OVER (PARTITION BY platform), last_day) >= {DAYS_UNTIL_DELISTED}"
    segment_window = Window.partitionBy("platform", "segment")
    return (
        offers.groupBy(
            "platform", col("first.segment").alias("segment"), n_days, "last_day"
        )
        .count()
        .selectExpr("*", f"{is_delisted} AS has_ended")
        .groupBy("platform", "segment", "n_days")
        .agg(
            expr("sum(IF(has_ended, count, 0)) AS n_ended"),
            expr("sum(IF(has_ended, 0, count)) AS n_open"),
        )
        .withColumn(
            "n_at_risk",
            expr("sum(n_ended + n_open)").over(segment_window.orderBy(desc("n_days"))),
        )
        .withColumn(
            "share_listed",
            product(expr("1 - n_ended / n_at_risk")).over(
                segment_window.orderBy("n_days")
            ),
        )
        .select(
            "platform",
            "segment",
            "n_days",
            "n_at_risk",
            "n_ended",
            "n_open",
            "share_listed",
        )
    )
