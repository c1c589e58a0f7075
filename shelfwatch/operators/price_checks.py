"""Validate listing prices against their offer's history to detect price outliers and fake discounts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from shelfwatch.functions.times import DAY, HOUR, period_index
from shelfwatch.operators.listings import (
    PARTITION_BY_OFFER,
    HASHED_OFFER_KEYS,
    OFFER_KEYS,
    filter_priced,
    filter_priced_observations,
)
from shelfwatch.operators.ordering import LOWER_MEDIAN, compute_order_statistics
from shelfwatch.operators.skew import salted_join, apply_with_hot_key_isolation

OUTLIER_FACTOR = 10
MIN_OBSERVATIONS_FOR_MEDIAN = 3
DISCOUNT_LOOKBACK = 14 * DAY

_HAS_CLAIMED_DISCOUNT = "price > 0 AND old_price > price"
_CLAIM_COLUMNS = ("listing_id", "price", "old_price")


def _with_median_by_window(rows: DataFrame) -> DataFrame:
    """Add ``usual_amount``, the offer's lower median amount, and ``n_values``, its row count."""
    ranked = rows.selectExpr(
        "*",
        f"row_number() OVER ({PARTITION_BY_OFFER} ORDER BY amount) AS place",
        f"count(*) OVER ({PARTITION_BY_OFFER}) AS n_values",
    )
    return ranked.selectExpr(
        "* EXCEPT (place)",
        f"max(IF(place = {LOWER_MEDIAN}, amount, NULL)) OVER ({PARTITION_BY_OFFER}) AS usual_amount",
    )


def _with_median_for_hot_offers(rows: DataFrame) -> DataFrame:
    medians = compute_order_statistics(
        rows, OFFER_KEYS, "amount", {"usual_amount": LOWER_MEDIAN}
    )
    # Safe to broadcast: one row per hot offer, and there are at most 1,000 of those.
    return rows.join(broadcast(medians), list(OFFER_KEYS))


def price_outliers(listings: DataFrame) -> DataFrame:
    """Find listings priced at least 10x above or below their offer's median, such as kopecks parsed as roubles."""
    priced_listings = filter_priced(listings.filter("img_url <> ''")).select(
        "listing_id", *OFFER_KEYS, "amount"
    )
    direction_expr = f"""CASE WHEN amount div {OUTLIER_FACTOR} >= usual_amount THEN 'high'
                         WHEN usual_amount div {OUTLIER_FACTOR} >= amount THEN 'low' END AS direction"""
    return (
        apply_with_hot_key_isolation(
            priced_listings,
            OFFER_KEYS,
            _with_median_by_window,
            _with_median_for_hot_offers,
        )
        .filter(f"n_values >= {MIN_OBSERVATIONS_FOR_MEDIAN}")
        .selectExpr("listing_id", "platform", "amount", "usual_amount", direction_expr)
        .filter("direction IS NOT NULL")
    )


def _compute_lookback_max(sightings: DataFrame, period_micros: int) -> DataFrame:
    """Return each non-null ``claim`` with the offer's maximum amount in the preceding lookback window.

    With time bucketed into periods, a lookback window consists of the start of the observation's own period,
    zero or more whole periods, and the end of the period in which the window starts. Each observation is
    therefore emitted twice: as ``recent`` in its own period, and as ``expiring`` one lookback later. Running
    maxima then give the result in linear time, whereas a sliding window would take quadratic time.
    """
    n_periods = DISCOUNT_LOOKBACK // period_micros
    bucketed = sightings.withColumn(
        "period", period_index("snapshot_ts", period_micros)
    )
    events = bucketed.selectExpr(
        *HASHED_OFFER_KEYS,
        f"pmod(unix_micros(snapshot_ts), {period_micros}) AS moment",
        f"""stack(2, period, claim, amount, NULL,
                     period + {n_periods}, NULL, NULL, amount) AS (period, claim, recent, expiring)""",
    )
    max_exprs = [
        f"max(recent) OVER ({PARTITION_BY_OFFER}, period ORDER BY moment RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
        f"max(expiring) OVER ({PARTITION_BY_OFFER}, period ORDER BY moment DESC)",
    ]
    if n_periods > 1:
        over_clause = f"OVER ({PARTITION_BY_OFFER} ORDER BY period RANGE BETWEEN {n_periods - 1} PRECEDING AND 1 PRECEDING)"
        whole_period_maxima = (
            bucketed.groupBy(*HASHED_OFFER_KEYS, "period")
            .agg(expr("max(amount) AS amount"), expr("count(claim) AS n_claims"))
            .selectExpr(
                "* EXCEPT (amount)", f"max(amount) {over_clause} AS in_whole_periods"
            )
        )
        events = events.join(
            whole_period_maxima.filter("n_claims > 0"), [*HASHED_OFFER_KEYS, "period"]
        )
        max_exprs.append("in_whole_periods")
    lookback_maxima = events.selectExpr(
        *OFFER_KEYS, "claim", f"greatest({', '.join(max_exprs)}) AS highest_before"
    )
    return lookback_maxima.filter("claim IS NOT NULL")


def _get_claims_for_regular_offers(sightings: DataFrame) -> DataFrame:
    flagged = sightings.selectExpr(
        "*",
        f"IF({_HAS_CLAIMED_DISCOUNT}, struct({', '.join(_CLAIM_COLUMNS)}), NULL) AS claim",
        f"bool_or({_HAS_CLAIMED_DISCOUNT}) OVER ({PARTITION_BY_OFFER}) AS ever_claims",
    )
    return _compute_lookback_max(
        flagged.filter("ever_claims"), DISCOUNT_LOOKBACK
    ).select("claim.*", "highest_before")


def _get_claims_for_hot_offers(sightings: DataFrame) -> DataFrame:
    """Compute the lookback maximum once per offer and snapshot, then join it back to the individual claims."""
    snapshots = sightings.groupBy(*HASHED_OFFER_KEYS, "snapshot_ts").agg(
        expr("max(amount) AS amount"),
        expr(f"IF(bool_or({_HAS_CLAIMED_DISCOUNT}), snapshot_ts, NULL) AS claim"),
    )
    lookback_maxima = _compute_lookback_max(snapshots, HOUR).withColumnRenamed(
        "claim", "snapshot_ts"
    )
    claims = salted_join(
        sightings.filter(_HAS_CLAIMED_DISCOUNT),
        lookback_maxima,
        [*OFFER_KEYS, "snapshot_ts"],
        "listing_id",
    )
    return claims.select(*_CLAIM_COLUMNS, "highest_before")


def check_claimed_discounts(listings: DataFrame) -> DataFrame:
    """Check whether the offer's price reached each advertised ``old_price`` in the preceding two weeks."""
    claims = apply_with_hot_key_isolation(
        filter_priced_observations(listings),
        OFFER_KEYS,
        _get_claims_for_regular_offers,
        _get_claims_for_hot_offers,
    )
    verdict = """CASE WHEN highest_before IS NULL THEN 'no_history'
                      WHEN highest_before >= old_price THEN 'confirmed' ELSE 'unconfirmed' END"""
    return claims.withColumn("verdict", expr(verdict))
