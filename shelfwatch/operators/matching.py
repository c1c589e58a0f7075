"""Entity resolution: link relisted offers within a platform and match products across platforms."""

from fractions import Fraction
from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, explode, expr, lit, pmod, sequence, when

from shelfwatch.config.rules import SegmentRules
from shelfwatch.functions.text import (
    digest,
    is_blank,
    non_empty,
    null_to_empty,
    word_set,
)
from shelfwatch.operators.components import connected_components
from shelfwatch.operators.listings import PROPERTY_PLATFORM, get_latest_offers
from shelfwatch.operators.segments import classify
from shelfwatch.operators.similarity import find_similar_sets
from shelfwatch.operators.skew import find_hot_keys, salt_count, salted_join
from shelfwatch.sources.tables import compute_task_count
from shelfwatch.sources.workspace import materialize, materialize_with_count

MIN_SIMILARITY = Fraction(4, 5)
OFFERS_PER_BLOCK = 256
ROWS_PER_TASK = 100_000
_SALTS = 64


def link_relisted(listings: DataFrame) -> DataFrame:
    """Group a platform's listings that are transitively linked by the same image URL, or the same title and location.

    Graph nodes are images and titles rather than listings, so an offer's duplicates collapse into one edge.
    """
    keyed_listings = materialize(
        listings.select(
            "listing_id",
            digest(lit("image"), "platform", non_empty("img_url")).alias("image"),
            when(
                ~is_blank("name"),
                digest(lit("title"), "platform", "name", null_to_empty("location")),
            ).alias("title"),
        ).selectExpr("*", "coalesce(image, title, binary(string(listing_id))) AS node")
    )
    variants, n_edges = materialize_with_count(
        keyed_listings.groupBy("node", "image", "title").agg(
            expr("min(listing_id) AS first_id"), expr("count(*) AS n_rows")
        ),
        "image <> title",
    )
    components = connected_components(
        variants.filter("image <> title").selectExpr("image AS a", "title AS b"),
        n_edges,
    )
    nodes = materialize(
        variants.groupBy("node", "image")
        .agg(expr("min(first_id) AS first_id"), expr("sum(n_rows) AS n_rows"))
        .join(components, "node", "left")
        .selectExpr(
            "node",
            "first_id",
            "n_rows",
            "image IS NOT NULL AS is_image",
            "coalesce(component, node) AS component",
        )
    )
    groups = nodes.groupBy("component").agg(
        expr("min(first_id) AS group_id"),
        expr("sum(n_rows) AS group_size"),
        expr("count_if(is_image) AS n_images"),
    )
    node_groups = salted_join(nodes, groups, ["component"], "node")
    linked_listings = salted_join(keyed_listings, node_groups, ["node"], "listing_id")
    return linked_listings.select("listing_id", "group_id", "group_size", "n_images")


def _get_product_offers(listings: DataFrame) -> DataFrame:
    """Return each non-property offer's latest priced observation with its title ``words``, dropping those with none."""
    offers = get_latest_offers(
        listings.filter(f"platform <> '{PROPERTY_PLATFORM}'"), ["name"]
    )
    return offers.filter(r"name RLIKE r'[\p{L}\p{N}]'").withColumn(
        "words", word_set("name")
    )


def compute_price_gaps(listings: DataFrame, rules: SegmentRules) -> DataFrame:
    """Compute the price range and cheapest platform for products with the same title words on multiple platforms."""
    products = (
        classify(_get_product_offers(listings), rules)
        .groupBy(expr("array_join(words, ' ') AS product_key"))
        .agg(
            expr("bigint(array_size(collect_set(platform))) AS n_platforms"),
            expr("count(*) AS n_offers"),
            expr("bigint(array_size(collect_set(predicted_segment))) AS n_segments"),
            expr("min(amount) AS min_price"),
            expr("max(amount) AS max_price"),
            expr("min(struct(amount, platform)).platform AS cheapest_platform"),
        )
    )
    return products.filter("n_platforms > 1")


def _build_offer_blocks(offers: DataFrame, n_tasks: int) -> DataFrame:
    """Collect each word set's offers into blocks of at most ``OFFERS_PER_BLOCK``."""
    return (
        offers.selectExpr("*", f"pmod(hash(listing_id), {_SALTS}) AS salt")
        .repartition(n_tasks, "set_id", "salt")
        .selectExpr(
            "*",
            f"(row_number() OVER (PARTITION BY set_id, salt ORDER BY listing_id) - 1) div {OFFERS_PER_BLOCK} AS block",
        )
        .groupBy("set_id", "salt", "block")
        .agg(expr("collect_list(struct(listing_id, amount)) AS offers"))
    )


def _build_block_pairs(pairs: DataFrame, offers: DataFrame, n_tasks: int) -> DataFrame:
    """Expand each pair of sets into the cross product of their blocks, salting sets with many offers or matches."""
    blocks = _build_offer_blocks(offers, n_tasks)
    hot_sets = find_hot_keys(offers, ["set_id"])
    joined = pairs
    for side, other_side in permutations(("larger", "smaller")):
        n_salts = salt_count([side], hot_sets)
        join_keys = [side, "part"]
        side_blocks = blocks.selectExpr(f"set_id AS {side}", f"offers AS {side}_offers")
        salted_blocks = side_blocks.withColumn(
            "part", pmod(F.hash(f"{side}_offers"), n_salts)
        )
        exploded_salts = explode(sequence(lit(0), n_salts - 1))
        hot_keys = find_hot_keys(pairs.withColumn("part", exploded_salts), join_keys)
        replicated_pairs = joined.withColumn("part", exploded_salts)
        joined = salted_join(
            replicated_pairs,
            salted_blocks,
            join_keys,
            other_side,
            hot=hot_keys,
            n_tasks=n_tasks,
        ).drop("part")
    return joined


def find_similar_products(
    listings: DataFrame, min_similarity: Fraction = MIN_SIMILARITY
) -> DataFrame:
    """Find all cross-platform offer pairs whose title similarity is at least ``min_similarity``, with their price gap.

    Word sets are deduplicated per platform before comparison. Matching sets are then expanded into offer
    pairs block by block, so a very common title is spread across many tasks.
    """
    offers, n_offers = materialize_with_count(
        _get_product_offers(listings).select(
            "listing_id",
            "amount",
            "platform",
            "words",
            digest("platform", array_join("words", " ")).alias("set_id"),
        )
    )
    n_tasks = compute_task_count(listings.sparkSession, n_offers, ROWS_PER_TASK)
    word_sets = (
        offers.selectExpr("set_id", "platform AS source", "words")
        .repartition(n_tasks, "set_id")
        .distinct()
    )
    set_pairs, n_set_pairs = materialize_with_count(
        find_similar_sets(word_sets, min_similarity)
    )
    block_pairs = _build_block_pairs(
        set_pairs,
        offers,
        compute_task_count(
            listings.sparkSession, n_offers + n_set_pairs, ROWS_PER_TASK
        ),
    )
    return (
        block_pairs.repartition(
            expr("larger_offers[0].listing_id"), expr("smaller_offers[0].listing_id")
        )
        .selectExpr("similarity", "smaller_offers", "explode(larger_offers) AS one")
        .selectExpr("similarity", "one", "explode(smaller_offers) AS other")
        .selectExpr("similarity", "least(one, other) AS a", "greatest(one, other) AS b")
        .selectExpr(
            "a.listing_id AS listing_id_a",
            "b.listing_id AS listing_id_b",
            "similarity",
            "b.amount - a.amount AS price_gap",
        )
    )
