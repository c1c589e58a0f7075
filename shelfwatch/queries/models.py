"""Queries that build features, and train, evaluate and apply models."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfwatch.config.rules import SegmentRules, load_keywords, load_rules
from shelfwatch.ml import evaluation, features, keywords, price_model, price_tiers
from shelfwatch.ml.segment_model import SegmentModel, TooFewExamples, train
from shelfwatch.ml.split import with_split
from shelfwatch.operators.labels import usable_examples
from shelfwatch.operators.listings import with_amount
from shelfwatch.plans import classification
from shelfwatch.sources.store import Table, create_empty_df
from shelfwatch.sources.tables import read_table, repartition_small_scan
from shelfwatch.sources.workspace import materialize, new_scratch_path

log = logging.getLogger(__name__)


def _read_labeled_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labeled_listings")


def _tokenize_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    examples_df = usable_examples(
        repartition_small_scan(_read_labeled_listings(spark, data_dir))
    )
    return examples_df.select(
        "label_id",
        features.tokenize_title().alias("words"),
        features.extract_title_terms().alias("terms"),
    )


def _load_keyword_rules(spark: SparkSession, data_dir: str) -> SegmentRules:
    return SegmentRules(ranges=(), keywords=load_keywords(spark, data_dir))


def _run_if_trainable(
    spark: SparkSession, result: Callable[[], DataFrame], schema: str
) -> DataFrame:
    try:
        return result()
    except TooFewExamples as exc:
        log.warning("%s", exc)
        return create_empty_df(spark, schema)


def listing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the segment model's twelve numeric features for each listing."""
    listings_df = with_amount(
        repartition_small_scan(read_table(spark, data_dir, "listings"))
    )
    return features.with_numeric_features(
        listings_df, load_keywords(spark, data_dir)
    ).select("listing_id", "numeric.*")


def tfidf_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the fifty most frequent title terms in the labelled set, and compute their IDF weights."""
    return features.compute_top_terms(_tokenize_titles(spark, data_dir))


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute L2-normalised TF-IDF weights from each labelled listing's platform and title."""
    documents_df = _tokenize_titles(spark, data_dir)
    return features.explode_term_weights(
        documents_df, features.fit_vocabulary(documents_df), "label_id"
    )


def scale_prices_encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the training prices and encode the segment labels as indices."""
    examples_df = usable_examples(_read_labeled_listings(spark, data_dir))
    labels, mean, stddev = features.compute_training_stats(examples_df)
    return examples_df.select(
        "label_id",
        "segment",
        features.encode_label(labels).alias("label_index"),
        features.standardize_price("greatest(price, 0)", mean, stddev).alias(
            "price_scaled"
        ),
        lit(mean).alias("price_mean"),
        lit(stddev).alias("price_std"),
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled listings into reproducible random 80/20 train and test sets, stratified by segment."""
    examples_df = usable_examples(_read_labeled_listings(spark, data_dir))
    return with_split(examples_df, ["label_id"]).select(
        "label_id", "segment", "split", "n_segment", "n_test"
    )


def train_segment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the random forest, and score every labelled listing; return no rows if there are too few."""
    labeled_df = _read_labeled_listings(spark, data_dir)
    rules = load_rules(spark, data_dir)
    return _run_if_trainable(
        spark,
        lambda: classification.train_and_save(
            labeled_df, rules, new_scratch_path(spark, "model")
        ).predictions,
        "label_id bigint, segment string, split string, predicted_segment string, confidence double",
    )


def model_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trained model's held-out accuracy, with precision and recall per segment."""
    return _run_if_trainable(
        spark,
        lambda: evaluation.class_report(
            train(
                _read_labeled_listings(spark, data_dir),
                _load_keyword_rules(spark, data_dir),
            )
        ),
        """segment string, n_train bigint, n_test bigint, n_predicted bigint, n_correct bigint,
           class_precision double, class_recall double, accuracy double""",
    )


def model_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trained model's feature importances for numeric features and title terms."""
    labeled_df = _read_labeled_listings(spark, data_dir)
    rules = _load_keyword_rules(spark, data_dir)
    return _run_if_trainable(
        spark,
        lambda: evaluation.feature_importance(spark, train(labeled_df, rules).model),
        "kind string, feature string, importance double, place int",
    )


def tune_segment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the random forest's number of trees and maximum depth."""
    return _run_if_trainable(
        spark,
        lambda: evaluation.cross_validate(
            _read_labeled_listings(spark, data_dir),
            _load_keyword_rules(spark, data_dir),
        ),
        "n_trees int, max_depth int, n_scored bigint, n_correct bigint, accuracy double, is_best boolean",
    )


def classify_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the model, then score every listing, falling back to the rules where it cannot predict."""
    rules = load_rules(spark, data_dir)
    output_dir = new_scratch_path(spark, "scored-listings")
    classification.train_if_possible(
        _read_labeled_listings(spark, data_dir), rules, f"{output_dir}/model"
    )
    listings_df = read_table(spark, data_dir, "listings")
    model = SegmentModel.load(spark, f"{output_dir}/model")
    scored_df = classification.classify_listings(listings_df, rules, output_dir, model)
    return scored_df.select("listing_id", "method", "predicted_segment", "confidence")


def label_train_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a model: auto-label the loaded listings with the rules, train on them, and classify all listings."""
    files_df = repartition_small_scan(read_table(spark, data_dir, "listing_files"))
    return classification.bootstrap(
        files_df, load_rules(spark, data_dir), new_scratch_path(spark, "bootstrap")
    ).select(
        "file_id",
        "record_no",
        "rule_segment",
        "auto_labeled",
        "method",
        "predicted_segment",
        "confidence",
    )


def estimate_missing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a price model on titles to impute missing prices, as an alternative to the keyword fallback."""
    estimates_df = price_model.with_price_estimate(
        read_table(spark, data_dir, "listings").filter("name <> ''")
    )
    return estimates_df.select("listing_id", "amount", "usage", "estimate")


def segment_unpriced_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign unpriced listings a segment from their estimated price, alongside the keyword-based segment."""
    return price_model.classify_unpriced_listings(
        read_table(spark, data_dir, "listings"), load_rules(spark, data_dir)
    )


def fit_price_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit four price tiers per platform as candidate segment thresholds."""
    return price_tiers.fit_tiers(read_table(spark, data_dir, "listings"))


def propose_segment_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the fitted price tiers to a table that can replace ``segment_thresholds``."""
    return price_tiers.tiers_to_thresholds(fit_price_tiers(spark, data_dir))


def propose_segment_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new title keywords that predict the segment, and write a table that can replace ``segment_keywords``."""
    rules = load_rules(spark, data_dir)
    proposals_df = materialize(
        keywords.propose_keywords(read_table(spark, data_dir, "listings"), rules)
    )
    Table(spark, new_scratch_path(spark, "segment-keywords")).add(
        keywords.extend_keywords(proposals_df, rules)
    )
    return proposals_df
