"""Tests for the segment model: train/test splits, test accuracy, persistence and scoring."""

from collections import Counter
from operator import itemgetter

import pytest

from shelfwatch.config.rules import SegmentRules, default_rules
from shelfwatch.operators.listings import with_amount
from shelfwatch.plans import classification
from shelfwatch.queries import listings, models, streams
from shelfwatch.sources.tables import read_table
from shelfwatch.streaming.landing import backfill
from shelfwatch.streaming.listings import read_model_drift, start_scoring
from tests.support import assert_same_rows, collect_dicts, group_by, read_rows

EMPTY_RULES = SegmentRules((), ())
PREDICTION_COLUMNS = ("listing_id", "method", "predicted_segment", "confidence")


@pytest.fixture(scope="module")
def model_path(tmp_path_factory):
    return str(tmp_path_factory.mktemp("model"))


@pytest.fixture(scope="module")
def training(spark, sample_dir, model_path):
    return classification.train_and_save(
        read_table(spark, sample_dir, "labeled_listings"), default_rules(), model_path
    )


def test_stratified_split_holds_out_20_percent_of_each_segment(spark, data_dir):
    segment_counts = Counter(
        row["segment"]
        for row in read_rows(data_dir, "labeled_listings")
        if row["segment"]
    )
    rows_by_segment = group_by(
        collect_dicts(models.stratified_split(spark, data_dir)), itemgetter("segment")
    )
    assert {
        segment: len(rows) for segment, rows in rows_by_segment.items()
    } == segment_counts
    for rows in rows_by_segment.values():
        assert {(row["n_segment"], row["n_test"]) for row in rows} == {
            (len(rows), round(len(rows) / 5))
        }
        assert sum(row["split"] == "test" for row in rows) == round(len(rows) / 5)


def test_random_forest_is_accurate_on_test_set(spark, sample_dir, training):
    assert training.test_accuracy() >= 0.8
    assert (training.model.forest.getNumTrees, training.model.forest.getMaxDepth()) == (
        100,
        10,
    )
    columns = ["label_id", "segment", "split"]
    assert_same_rows(
        training.predictions.select(columns),
        models.stratified_split(spark, sample_dir).select(columns),
    )


def test_training_query_is_accurate_on_large_dataset(spark, large_dir):
    rows = collect_dicts(models.train_segment_model(spark, large_dir))
    is_correct = [
        row["predicted_segment"] == row["segment"]
        for row in rows
        if row["split"] == "test"
    ]
    assert len(rows) >= 10_000
    assert sum(is_correct) >= 0.78 * len(is_correct)


def test_report_queries_return_class_metrics_and_feature_importance(spark, small_dir):
    segment_counts = Counter(
        row["segment"]
        for row in read_rows(small_dir, "labeled_listings")
        if row["segment"]
    )
    report = collect_dicts(models.model_class_report(spark, small_dir))
    assert {
        row["segment"]: row["n_train"] + row["n_test"] for row in report
    } == segment_counts
    assert report[0]["accuracy"] == sum(row["n_correct"] for row in report) / sum(
        row["n_test"] for row in report
    )
    assert (
        models.model_feature_importance(spark, small_dir)
        .filter("place = 1")
        .first()
        .feature
        == "price"
    )


def test_batch_and_streaming_scoring_match(spark, small_dir):
    expected_method_counts = Counter(
        "rules" if row["name"] is None else "model"
        for row in read_rows(small_dir, "listings")
    )
    scored_rows = collect_dicts(models.classify_with_saved_model(spark, small_dir))
    drift_df = streams.stream_model_scoring(spark, small_dir)
    assert Counter(row["method"] for row in scored_rows) == expected_method_counts
    assert drift_df.selectExpr(
        "sum(n_by_model)", "sum(n_listings * mean_confidence)"
    ).first() == pytest.approx(
        (expected_method_counts["model"], sum(row["confidence"] for row in scored_rows))
    )


def test_bootstrap_predictions_mostly_match_auto_labels(spark, small_dir):
    labeled_df = models.label_train_classify(spark, small_dir).filter(
        "auto_labeled AND method = 'model'"
    )
    assert (
        labeled_df.selectExpr("avg(int(predicted_segment = rule_segment))").first()[0]
        >= 0.8
    )


def make_labeled_examples(count: int, segment: str = "Люкс") -> list[dict]:
    return [
        {"label_id": n, "name": "x", "platform": "", "price": 5, "segment": segment}
        for n in range(count)
    ]


def test_cross_validation_scores_all_rows_for_each_hyperparameter_combination(
    spark, small_dir
):
    rows = collect_dicts(models.tune_segment_model(spark, small_dir))
    n_labeled = sum(
        bool(row["segment"]) for row in read_rows(small_dir, "labeled_listings")
    )
    assert sorted(
        itemgetter("n_trees", "max_depth", "n_scored")(row) for row in rows
    ) == [
        (n_trees, max_depth, n_labeled)
        for n_trees in (20, 100)
        for max_depth in (5, 10)
    ]
    best = min(
        rows, key=lambda row: (-row["n_correct"], row["n_trees"], row["max_depth"])
    )
    assert [row for row in rows if row["is_best"]] == [best]
    assert best["accuracy"] == best["n_correct"] / n_labeled > 0.6


def test_bootstrap_resumes_after_last_completed_stage(
    spark, sample_dir, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    files_df = read_table(spark, sample_dir, "listing_files")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(classification, "score", raise_interrupted)
        classification.bootstrap(files_df, default_rules(), str(tmp_path))
    monkeypatch.setattr(classification, "train", raise_interrupted)
    rows = collect_dicts(
        classification.bootstrap(files_df, default_rules(), str(tmp_path))
    )

    assert [
        len(list(stage_dir.glob("version=*"))) for stage_dir in tmp_path.iterdir()
    ] == [1, 1, 1, 1]
    assert {row["method"] for row in rows if row["name"] is not None} == {"model"}
    label_matches = [
        row["predicted_segment"] == row["rule_segment"]
        for row in rows
        if row["auto_labeled"]
    ]
    assert (
        len(label_matches)
        == classification.read_labeled_set(spark, f"{tmp_path}/labeled").count()
        < len(rows)
    )
    assert sum(label_matches) >= 0.9 * len(label_matches)
