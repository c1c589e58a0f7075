"""Estimate prices for unpriced listings from their platform, title and location.

Price effects are multiplicative: twice the area or a better graphics card scales the price. The model is therefore
a ridge regression on log price. It uses feature hashing, so even the rarest model number gets a weight.
"""

import math

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, concat, expr, floor, lit, log2, when

from shelfwatch.config.rules import SegmentRules
from shelfwatch.functions.printed import floor_area
from shelfwatch.functions.text import digest, null_to_empty, tokens_sql
from shelfwatch.operators.listings import PROPERTY_PLATFORM, with_amount
from shelfwatch.operators.segments import classify, segment_by_price
from shelfwatch.operators.skew import salted_join
from shelfwatch.sources.workspace import materialize_with_count

NUM_HASH_FEATURES = 2**18
RIDGE_PENALTY = 0.01
MAX_ITERATIONS = 30
AREA_BUCKETS_PER_DOUBLING = 4
# Titles whose length is a multiple of this form the test set, so duplicate titles never leak across the split.
HELD_OUT_LENGTH_STEP = 5
_MAX_LOG_PRICE = math.log(2**63)
_TITLE_COLUMNS = ("title", "platform", "name", "location")


def with_train_test_split(listings: DataFrame) -> DataFrame:
    """Add ``amount`` and the split column ``usage``: 'unpriced', 'test' or 'train'."""
    split_sql = f"""CASE WHEN amount <= 0 THEN 'unpriced'
                     WHEN length(name) % {HELD_OUT_LENGTH_STEP} = 0 THEN 'test' ELSE 'train' END AS usage"""
    return with_amount(listings.fillna({"name": ""})).selectExpr("*", split_sql)


def _with_terms(df: DataFrame) -> DataFrame:
    """Add ``terms``: the title and location tokens, the platform and, for property listings, a floor area bucket."""
    area_bucket = floor(log2(floor_area("name")) * AREA_BUCKETS_PER_DOUBLING)
    area_term = when(
        expr(f"platform = '{PROPERTY_PLATFORM}'"), concat(lit("area:"), area_bucket)
    )
    extra_terms = array(
        expr("concat('platform:', platform)"), coalesce(area_term, lit("area:none"))
    )
    return df.withColumn(
        "terms", concat(expr(tokens_sql("concat_ws(' ', name, location)")), extra_terms)
    )


def with_price_estimate(
    listings: DataFrame, n_features: int = NUM_HASH_FEATURES
) -> DataFrame:
    """Apply :func:`with_train_test_split` and add ``estimate`` from a model fitted on the 'train' rows only.

    The estimate is null if there are no training rows. Titles are deduplicated before tokenizing, training and
    scoring, and labeled with their most frequent price, so promoted offers get no extra weight and misparsed prices
    are ignored. Listings without a name are excluded from training and scored on platform and location alone.
    """
    split_df = with_train_test_split(listings).withColumn(
        "title", digest("platform", "name", null_to_empty("location"))
    )
    train_amount = expr("IF(usage = 'train', amount, NULL) AS amount")
    price_counts = (
        split_df.fillna({"location": ""}).groupBy(*_TITLE_COLUMNS, train_amount).count()
    )
    log_mode_price = expr(
        "ln(max(IF(amount > 0, struct(count, -amount, amount), NULL)).amount) AS label"
    )
    titles, n_examples = materialize_with_count(
        _with_terms(price_counts.groupBy(*_TITLE_COLUMNS).agg(log_mode_price)).select(
            "title", "label", "terms"
        ),
        "label IS NOT NULL",
    )
    if not n_examples:
        return split_df.selectExpr("* EXCEPT (title)", "double(NULL) AS estimate")

    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=n_features, binary=True
    )
    features_df = hashing_tf.transform(titles)
    regression = LinearRegression(
        regParam=RIDGE_PENALTY, solver="l-bfgs", maxIter=MAX_ITERATIONS
    )
    model = regression.fit(features_df.filter("label IS NOT NULL"))
    estimates = model.transform(features_df).selectExpr(
        "title", f"exp(least(greatest(prediction, 0), {_MAX_LOG_PRICE}D)) AS estimate"
    )
    return salted_join(split_df, estimates, ["title"], "listing_id").drop("title")


def classify_unpriced_listings(listings: DataFrame, rules: SegmentRules) -> DataFrame:
    """Return each unpriced listing with the segment of its estimated price and its rule-based segment."""
    return classify(
        with_price_estimate(listings).filter("usage = 'unpriced'"), rules
    ).select(
        "listing_id",
        "platform",
        "estimate",
        segment_by_price(rules, "estimate").alias("estimated_segment"),
        expr("predicted_segment AS rule_segment"),
        expr("confidence AS rule_confidence"),
    )
