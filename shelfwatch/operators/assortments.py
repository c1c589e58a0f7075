"""Weekly assortment analytics per platform: top title terms, product overlap and turnover."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    date_add,
    theta_sketch_agg,
    theta_union_agg,
    when,
)

from shelfwatch.functions.text import PRODUCT_WORD, unigrams_and_bigrams_sql, word_set
from shelfwatch.functions.times import utc_week
from shelfwatch.operators.frequent import find_most_frequent_items, count_items
from shelfwatch.operators.listings import IS_OBSERVATION, OFFER_KEYS, PROPERTY_PLATFORM
from shelfwatch.operators.skew import max_by_group
from shelfwatch.sources.workspace import materialize

WEEK_KEYS = ["platform", "week_start"]
# A sketch is exact up to 2 ** 17 products, at which point it takes 1 MB. The standard error of an estimate is 0.28% of
# the geometric mean of its true count and the number of distinct products across both sketches.
PRODUCT_SKETCH_BITS = 17

_OVERLAP_EXPRS = (
    "theta_sketch_estimate(theta_intersection(a, b)) AS n_shared",
    "theta_sketch_estimate(theta_difference(a, b)) AS n_only_a",
    "theta_sketch_estimate(theta_difference(b, a)) AS n_only_b",
)


def _shift_weeks(df: DataFrame, n_weeks: int) -> DataFrame:
    return df.withColumn("week_start", date_add("week_start", 7 * n_weeks))


def compute_title_trends(listings: DataFrame, top_n: int = 50) -> DataFrame:
    """Return the top unigrams and bigrams per platform and week, with their current and previous share of offers.

    Offers are deduplicated to their latest title in each week. ``previous_share`` is null if the platform had no
    offers in the previous week.
    """
    observations = listings.filter(IS_OBSERVATION).withColumn(
        "week_start", utc_week("snapshot_ts")
    )
    latest = max_by_group(
        observations,
        [*OFFER_KEYS, "week_start"],
        ["snapshot_ts", "listing_id"],
        ["name"],
    )
    offers = materialize(
        latest.selectExpr(
            *WEEK_KEYS,
            "listing_id",
            f"array_distinct({unigrams_and_bigrams_sql('name')}) AS terms",
        )
    )
    offer_counts = offers.groupBy(*WEEK_KEYS).agg(F.expr("count(*) AS n_all"))
    top_terms = materialize(
        find_most_frequent_items(offers, WEEK_KEYS, "terms", "listing_id", top_n)
    )
    previous_counts = count_items(
        offers,
        WEEK_KEYS,
        "terms",
        "listing_id",
        _shift_weeks(top_terms, -1).select(*WEEK_KEYS, "item"),
    )
    return (
        top_terms.join(offer_counts, WEEK_KEYS)
        .join(
            _shift_weeks(offer_counts, 1).withColumnRenamed("n_all", "n_all_before"),
            WEEK_KEYS,
            "left",
        )
        .join(
            _shift_weeks(previous_counts, 1).withColumnRenamed("n_rows", "n_before"),
            [*WEEK_KEYS, "item"],
            "left",
        )
        .selectExpr(
            *WEEK_KEYS,
            "place",
            "item AS term",
            "n_rows AS n_offers",
            "n_rows / n_all AS share",
            "coalesce(n_before, 0) / n_all_before AS previous_share",
        )
    )


def build_assortment_sketches(
    listings: DataFrame, lg_nom_entries: int = PRODUCT_SKETCH_BITS
) -> DataFrame:
    """Build a theta sketch of ``products`` per platform and week. A product is identified by its set of title words."""
    dated_listings = listings.filter(
        f"platform <> '{PROPERTY_PLATFORM}' AND snapshot_ts IS NOT NULL"
    )
    product_listings = dated_listings.filter(col("name").rlike(PRODUCT_WORD))
    sketch_agg = theta_sketch_agg(
        array_join(word_set("name"), " "), lg_nom_entries
    ).alias("products")
    return product_listings.groupBy(
        "platform", utc_week("snapshot_ts").alias("week_start")
    ).agg(sketch_agg)


def merge_assortment_sketches(
    existing: DataFrame, incoming: DataFrame, lg_nom_entries: int = PRODUCT_SKETCH_BITS
) -> DataFrame:
    """Merge the sketches of two loads without rescanning earlier listings. The loads may overlap."""
    return (
        existing.unionByName(incoming)
        .groupBy(*WEEK_KEYS)
        .agg(theta_union_agg("products", lg_nom_entries).alias("products"))
    )


def estimate_assortment_overlaps(sketches: DataFrame) -> DataFrame:
    """Estimate shared and exclusive product counts for platform pairs within a week and week pairs within a platform."""
    materialized = materialize(sketches)
    left = materialized.toDF("platform_a", "week_a", "a")
    right = materialized.toDF("platform_b", "week_b", "b")
    platform_pairs = left.join(
        right, F.expr("week_a = week_b AND platform_a < platform_b")
    )
    week_pairs = left.join(right, F.expr("platform_a = platform_b AND week_a < week_b"))
    return platform_pairs.union(week_pairs).selectExpr(
        "* EXCEPT (a, b)", *_OVERLAP_EXPRS
    )


def compare_assortments(
    sketches: DataFrame,
    filter_a: Column,
    filter_b: Column,
    lg_nom_entries: int = PRODUCT_SKETCH_BITS,
) -> DataFrame:
    """Return one row with the estimated shared and exclusive product counts of two filtered sets of sketches.

    Each filter is a predicate on ``platform`` and ``week_start``. They may overlap, and either may match no rows.
    """
    a, b = (
        theta_union_agg(when(predicate, col("products")), lg_nom_entries)
        for predicate in (filter_a, filter_b)
    )
    return (
        sketches.filter(filter_a | filter_b)
        .agg(a.alias("a"), b.alias("b"))
        .selectExpr(*_OVERLAP_EXPRS)
    )


def estimate_assortment_turnover(
    sketches: DataFrame, lg_nom_entries: int = PRODUCT_SKETCH_BITS
) -> DataFrame:
    """Estimate product turnover and the number of platform-exclusive products per platform and week.

    A product is *kept* if it was listed in the platform's previous crawled week, *returned* if it was listed only
    before that, and otherwise *new*. Products from the previous crawled week that are now missing are *dropped*.
    """
    union_sql = f"theta_union_agg(products, {lg_nom_entries:d})"
    week_window = "PARTITION BY platform ORDER BY week_start"
    platform_window = "PARTITION BY week_start ORDER BY platform"
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    sketch_exprs = {
        "n_products": "products",
        "n_kept": "theta_intersection(products, previous)",
        "n_returned": "theta_difference(theta_intersection(products, earlier), previous)",
        "n_new": "theta_difference(products, earlier)",
        "n_dropped": "theta_difference(previous, products)",
        "n_exclusive": "theta_difference(theta_difference(products, rivals_before), rivals_after)",
    }
    return (
        sketches.selectExpr(
            "*",
            f"lag(products) OVER ({week_window}) AS previous",
            f"{union_sql} OVER ({week_window} {preceding_frame}) AS earlier",
            f"{union_sql} OVER ({platform_window} {preceding_frame}) AS rivals_before",
            f"{union_sql} OVER ({platform_window} DESC {preceding_frame}) AS rivals_after",
        )
        # In a platform's first week, ``previous`` is null and ``earlier`` is the empty sketch.
        .withColumn("previous", coalesce("previous", "earlier")).selectExpr(
            *WEEK_KEYS,
            *(
                f"theta_sketch_estimate({expr}) AS {name}"
                for name, expr in sketch_exprs.items()
            ),
        )
    )
