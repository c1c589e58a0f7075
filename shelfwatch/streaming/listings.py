"""Streaming jobs on loaded listings. Input files are expected to arrive in ``loaded_at`` order."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, when
from pyspark.sql.streaming import StreamingQuery

from shelfwatch.config.rules import SegmentRules
from shelfwatch.functions.times import HOUR, period_index, utc_day
from shelfwatch.ml.segment_model import SegmentModel, score
from shelfwatch.operators.listings import (
    HASHED_OFFER_KEYS,
    OFFER_KEYS,
    filter_priced_observations,
    with_amount,
)
from shelfwatch.operators.ordering import with_preceding_max
from shelfwatch.operators.segments import classify
from shelfwatch.operators.skew import max_by_group, apply_with_hot_key_isolation
from shelfwatch.sources.keyed import KeyedTable
from shelfwatch.sources.tables import SCHEMAS
from shelfwatch.streaming.landing import Stream

MAX_DELAY_HOURS = 24
WINDOW_HOURS, WINDOW_STEP_HOURS = 24, 6
MIN_DROP_PERCENT = 10

WINDOW_SCHEMA = """
    window_start timestamp, platform string, predicted_segment string, n_listings bigint, mean_price double"""
FIRST_ARRIVAL_SCHEMA = """
    platform string, img_url string, crawl_day date, listing_id bigint, snapshot_ts timestamp, amount bigint"""
ALERT_SCHEMA = """
    listing_id bigint, platform string, img_url string, snapshot_ts timestamp, amount bigint, previous_amount bigint"""
LAST_PRICE_SCHEMA = """
    platform string, img_url string, snapshot_ts timestamp, loaded_at timestamp, listing_id bigint, amount bigint"""
QUARANTINE_SCHEMA = f"{SCHEMAS['listings']}, reason string"

_TIMING_ERROR_EXPR = f"""CASE
    WHEN snapshot_ts IS NULL THEN 'no_snapshot_time'
    WHEN loaded_at < snapshot_ts THEN 'early'
    WHEN unix_micros(loaded_at) - unix_micros(snapshot_ts) > {MAX_DELAY_HOURS * HOUR} THEN 'late' END"""


def _start_windowed_aggregation(
    stream: Stream,
    name: str,
    error_expr: str,
    slide_hours: int,
    aggregate: Callable[[DataFrame, Column], DataFrame],
    finalize: Callable[[DataFrame], DataFrame],
) -> list[StreamingQuery]:
    """Aggregate valid listings over 24-hour windows and publish the updated windows after applying ``finalize``.

    A listing is valid if ``error_expr`` is null. The watermark evicts the state of closed windows. If files arrive
    in order, no on-time row can fall behind it. Otherwise Spark would drop such rows silently, so each batch also
    includes its input rows: a row whose earliest window starts before every updated window has missed that window,
    and is quarantined in ``set_aside`` along with the invalid rows.
    """
    listings = stream.read("listings").selectExpr("*", f"{error_expr} AS reason")
    valid = listings.filter("reason IS NULL").withWatermark(
        "snapshot_ts", f"{MAX_DELAY_HOURS} hours"
    )
    updates = aggregate(
        valid, F.window("snapshot_ts", f"{WINDOW_HOURS} hours", f"{slide_hours} hours")
    )
    combined = updates.selectExpr("struct(*) AS change").unionByName(
        listings, allowMissingColumns=True
    )
    first_window = (
        period_index("snapshot_ts", slide_hours * HOUR) + 1
    ) * slide_hours * HOUR - WINDOW_HOURS * HOUR

    def split_batch(batch: DataFrame) -> dict[str, DataFrame]:
        updated_windows = batch.filter("change IS NOT NULL").select("change.*")
        (oldest_open_window,) = updated_windows.selectExpr(
            "unix_micros(min(window.start))"
        ).first()
        order_error = when(first_window >= lit(oldest_open_window), None).otherwise(
            "out_of_order"
        )
        inputs = (
            batch.filter("change IS NULL")
            .drop("change")
            .withColumn("reason", coalesce("reason", order_error))
        )
        return {
            name: finalize(updated_windows),
            "set_aside": inputs.filter("reason IS NOT NULL"),
        }

    return [stream.publish(combined, name, split_batch, "update")]


def read_quarantined_listings(stream: Stream) -> DataFrame:
    """Return the listings quarantined by a windowed job, with the ``reason``.

    An 'out_of_order' row was on time, but its file arrived after newer files had closed its day or earliest window.
    It is still counted in any of its windows that were open.
    """
    return stream.table("set_aside").appended(QUARANTINE_SCHEMA)


def start_segment_windows(stream: Stream, rules: SegmentRules) -> list[StreamingQuery]:
    """Maintain sliding-window counts and mean prices per platform and segment.

    Each batch appends its updated windows to ``window_updates``. Rows with timing errors go to ``set_aside``.
    """

    def aggregate(listings: DataFrame, window: Column) -> DataFrame:
        grouped = classify(with_amount(listings), rules).groupBy(
            window, "platform", "predicted_segment"
        )
        return grouped.agg(
            expr("count(*) AS n_listings"),
            expr("avg(IF(amount > 0, amount, NULL)) AS mean_price"),
        )

    def flatten_window(updates: DataFrame) -> DataFrame:
        return updates.selectExpr("window.start AS window_start", "* EXCEPT (window)")

    return _start_windowed_aggregation(
        stream,
        "window_updates",
        _TIMING_ERROR_EXPR,
        WINDOW_STEP_HOURS,
        aggregate,
        flatten_window,
    )


def segment_windows(stream: Stream) -> DataFrame:
    """Return the latest update for each window, which is the one with the highest count."""
    updates = stream.table("window_updates").appended(WINDOW_SCHEMA)
    return max_by_group(
        updates,
        ["window_start", "platform", "predicted_segment"],
        ["n_listings"],
        ["mean_price"],
    )


def _select_first_arrivals(touched: DataFrame) -> DataFrame:
    return touched.filter("first_batch = last_batch").select(
        *OFFER_KEYS,
        utc_day("window.start").alias("crawl_day"),
        "first.listing_id",
        "first.snapshot_ts",
        "first.amount",
    )


def start_first_arrivals(stream: Stream) -> list[StreamingQuery]:
    """Append the first row per offer and crawl day to ``first_arrivals``, and invalid rows to ``set_aside``.

    ``dropDuplicates`` would keep an arbitrary row from the batch and send all rows of a promoted offer (a hot key)
    to one task. An aggregation keeps the earliest row and deduplicates map-side, before the shuffle. The watermark
    evicts the state of closed days.
    """

    def deduplicate(listings: DataFrame, day_window: Column) -> DataFrame:
        return (
            listings.selectExpr(
                "*",
                "coalesce(price, price_sell) AS amount",
                "current_timestamp() AS batch_time",
            )
            .groupBy("img_url", "platform", day_window)
            .agg(
                expr(
                    "min(struct(loaded_at, listing_id, snapshot_ts, amount)) AS first"
                ),
                expr("min(batch_time) AS first_batch"),
                expr("max(batch_time) AS last_batch"),
            )
        )

    error_expr = f"IF(img_url <> '', {_TIMING_ERROR_EXPR}, 'no_image')"
    return _start_windowed_aggregation(
        stream,
        "first_arrivals",
        error_expr,
        WINDOW_HOURS,
        deduplicate,
        _select_first_arrivals,
    )


def first_arrivals(stream: Stream) -> DataFrame:
    """Return all deduplicated rows emitted so far."""
    return stream.table("first_arrivals").appended(FIRST_ARRIVAL_SCHEMA)


def _with_previous_price(arrivals: DataFrame, chunk: Column | None = None) -> DataFrame:
    """Keep the first row per offer and crawl, adding the time and amount of the latest crawl that arrived before it."""
    deduplicated = (
        arrivals.groupBy(*HASHED_OFFER_KEYS, "snapshot_ts")
        .agg(expr("min(struct(loaded_at, listing_id, amount)) AS first"))
        .selectExpr(
            *HASHED_OFFER_KEYS,
            "snapshot_ts",
            "first.*",
            "struct(snapshot_ts, first.amount) AS seen",
        )
    )
    return with_preceding_max(
        deduplicated, HASHED_OFFER_KEYS, ["loaded_at", "listing_id"], "seen", chunk
    )


def detect_price_drops(arrivals: DataFrame) -> DataFrame:
    """Return rows priced at least ``MIN_DROP_PERCENT`` percent below the offer's latest previously received snapshot.

    A row only qualifies if its ``snapshot_ts`` is newer than that of every earlier arrival for the offer.
    """
    hot_key_transform = partial(
        _with_previous_price, chunk=period_index("loaded_at", HOUR)
    )
    return (
        apply_with_hot_key_isolation(
            arrivals, OFFER_KEYS, _with_previous_price, hot_key_transform
        )
        .filter("snapshot_ts > greatest_before.snapshot_ts")
        .filter(
            f"100BD * amount <= {100 - MIN_DROP_PERCENT}BD * greatest_before.amount"
        )
        .selectExpr(
            "listing_id",
            *OFFER_KEYS,
            "snapshot_ts",
            "amount",
            "greatest_before.amount AS previous_amount",
        )
    )


def start_price_drop_alerts(stream: Stream) -> list[StreamingQuery]:
    """Append to ``alerts`` whenever an offer's price drops by 10% or more from its last known price.

    Last prices are stored in a table rather than per-key state, because a stateful function would receive all rows
    of a promoted offer (a hot key) in one task. Alerts are written before the prices are upserted, so a retried
    batch computes its alerts from the same starting prices.
    """
    alerts = stream.table("alerts")
    last_prices = KeyedTable(stream.table("last_prices"), LAST_PRICE_SCHEMA, OFFER_KEYS)

    def write_batch(batch: DataFrame, label: str) -> None:
        stored_prices = last_prices.rows_for(batch)
        arrivals = batch.select(*stored_prices.columns).union(stored_prices)
        alerts.add(detect_price_drops(arrivals), label)
        with_tiebreaker = arrivals.selectExpr(
            "*", "struct(-unix_micros(loaded_at), ~listing_id) AS earliness"
        )
        latest_prices = max_by_group(
            with_tiebreaker,
            OFFER_KEYS,
            ["snapshot_ts", "earliness"],
            ["loaded_at", "listing_id", "amount"],
        )
        last_prices.update(latest_prices.drop("earliness"), label)

    observations = filter_priced_observations(stream.read("listings")).select(
        *OFFER_KEYS, "snapshot_ts", "loaded_at", "listing_id", "amount"
    )
    return [stream.for_each_batch(observations, "alerts", write_batch)]


def price_drop_alerts(stream: Stream) -> DataFrame:
    """Return all price drop alerts emitted so far."""
    return stream.table("alerts").appended(ALERT_SCHEMA)


def start_scoring(
    stream: Stream, model: SegmentModel | None, rules: SegmentRules
) -> list[StreamingQuery]:
    """Append incoming listings to ``scored`` with the model's prediction and the rule-based ``rule_segment``."""
    # Repartition because a batch may be a few highly compressed files, which would leave most cores idle in inference.
    listings = stream.read("listings").repartition(
        stream.spark.sparkContext.defaultParallelism, "listing_id"
    )
    classified = classify(with_amount(listings), rules)
    with_rule_segment = classified.withColumnRenamed(
        "predicted_segment", "rule_segment"
    ).drop("confidence")
    return [stream.append(score(with_rule_segment, model, rules), "scored")]


def read_model_drift(stream: Stream) -> DataFrame:
    """Return, per platform and load day, how many listings the model scored and how often it disagreed with rules."""
    return (
        stream.appended("scored")
        .groupBy("platform", utc_day("loaded_at").alias("load_day"))
        .agg(
            expr("count(*) AS n_listings"),
            expr("count_if(method = 'model') AS n_by_model"),
            expr("count_if(predicted_segment <> rule_segment) AS n_disagree"),
            expr("avg(confidence) AS mean_confidence"),
        )
    )
