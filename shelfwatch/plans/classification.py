"""Jobs that load snapshot files, classify listings, and maintain the labelled set and the model."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from shelfwatch.config.rules import SegmentRules
from shelfwatch.ml.segment_model import (
    TEST_ACCURACY,
    SegmentModel,
    TooFewExamples,
    Training,
    score,
    score_batch,
    train,
)
from shelfwatch.operators.labels import (
    EXAMPLE,
    confident_labels,
    distinct_examples,
    new_examples,
)
from shelfwatch.operators.listings import with_amount
from shelfwatch.operators.segments import BY_DEFAULT, classify, compute_segment_shares
from shelfwatch.operators.snapshot_files import (
    RECORD_COLUMNS,
    UNREADABLE_STATUSES,
    get_loaded_records,
    parse_files,
    get_unreadable_files,
)
from shelfwatch.operators.whole_records import attach_record_ids, with_record_json
from shelfwatch.plans.exports import write_display_table
from shelfwatch.sources import filesystem
from shelfwatch.sources.folders import (
    read_labeled_file,
    read_snapshot_lines,
    write_snapshot_lines,
)
from shelfwatch.sources.keyed import KeyedTable
from shelfwatch.sources.store import Table, run_concurrently
from shelfwatch.sources.tables import SCHEMAS
from shelfwatch.sources.workspace import materialize

log = logging.getLogger(__name__)

RECORD_KEY = ("file_id", "record_no")
LABELED_SCHEMA = "file_id bigint, record_no int, name string, price bigint, platform string, segment string"
TRAINING_SET_SCHEMA = "platform string, name string, price bigint, segment string, origin string, label_id bigint"

# Column-to-header mappings for the classifier's two CSV exports, in output order.
SHEET_HEADERS = {
    "platform": "platform",
    **{column: key for key, column in RECORD_COLUMNS.items()},
    "predicted_segment": "predicted_segment",
    "confidence": "confidence",
}
STATISTICS_HEADERS = {
    "predicted_segment": "predicted_segment",
    "n_listings": "Количество",
    "percent": "Процент",
}


def _parse_and_cache(
    files: DataFrame, keep_cells: bool = False, keep_extras: bool = False
) -> tuple[DataFrame, int]:
    """Return the result of :func:`parse_files`, materialized for reuse across outputs, and its record count."""
    observation = Observation()
    counts = expr("count(record_no) AS records"), expr(
        f"count_if(status IN {UNREADABLE_STATUSES}) AS unreadable"
    )
    parsed = materialize(
        parse_files(files, keep_cells, keep_extras).observe(observation, *counts)
    )
    log.info(
        "Loaded %(records)d records; skipped %(unreadable)d unreadable files.",
        observation.get,
    )
    return parsed, observation.get["records"]


def load_files(files: DataFrame, output: str) -> DataFrame:
    """Write records from all platforms to the ``listings`` table, and unreadable files to ``quarantine``.

    Undeclared fields and values that don't match their declared type are preserved in the ``extras`` column.
    """
    spark, (parsed, _) = files.sparkSession, _parse_and_cache(files, keep_extras=True)
    listings, _ = run_concurrently(
        spark,
        lambda: Table(spark, f"{output}/listings").write(get_loaded_records(parsed)),
        lambda: Table(spark, f"{output}/quarantine").add(get_unreadable_files(parsed)),
    )
    return listings


def classify_listings(
    listings: DataFrame,
    rules: SegmentRules,
    output: str,
    model: SegmentModel | None = None,
    use_sale_price: bool = True,
) -> DataFrame:
    """Write the listings with their predicted segments to ``classified``, and segment shares to ``statistics``."""
    spark = listings.sparkSession
    scored = score_batch(
        with_amount(listings, use_sale_price), model, rules, "listing_id"
    )
    classified = Table(spark, f"{output}/classified").write(scored)
    Table(spark, f"{output}/statistics").add(
        compute_segment_shares(classified, ["listing_id"])
    )
    return classified


def classify_files(
    files: DataFrame,
    rules: SegmentRules,
    output: str,
    model: SegmentModel | None = None,
    use_sale_price: bool = True,
) -> DataFrame:
    """Classify snapshot file records like :func:`classify_listings`, and also write a 'classified' JSON snapshot.

    The snapshot preserves each full record, including undeclared keys and type-mismatched values, and the table stores
    the same JSON in ``record``. Both tables are also exported as CSV, to ``sheet`` and ``statistics_sheet``. Unreadable
    files go to ``quarantine``. Nothing is written if no records are loaded.
    """
    spark, (parsed, n_records) = files.sparkSession, _parse_and_cache(
        files, keep_cells=True
    )
    scored = with_record_json(
        score(with_amount(get_loaded_records(parsed), use_sale_price), model, rules)
    )
    if not n_records:
        log.warning("There are no records to classify, so nothing is written.")
        return scored
    classified = Table(spark, f"{output}/classified").write(scored)

    def write_statistics() -> None:
        shares = Table(spark, f"{output}/statistics").write(
            compute_segment_shares(classified, RECORD_KEY)
        )
        sorted_shares = shares.coalesce(1).sortWithinPartitions("place")
        write_display_table(
            sorted_shares, STATISTICS_HEADERS, f"{output}/statistics_sheet"
        )

    run_concurrently(
        spark,
        write_statistics,
        lambda: write_snapshot_lines(classified.select("record"), output, "classified"),
        lambda: write_display_table(classified, SHEET_HEADERS, f"{output}/sheet"),
        lambda: Table(spark, f"{output}/quarantine").add(get_unreadable_files(parsed)),
    )
    return classified


def read_classified_records(spark: SparkSession, output: str) -> DataFrame:
    """Read each ``record`` of the latest 'classified' snapshot, with its ``file_id`` and ``record_no``."""
    classified = Table(spark, f"{output}/classified").latest(
        "file_id bigint, record_no int, record string"
    )
    return attach_record_ids(
        read_snapshot_lines(spark, output, "classified"), classified
    )


def read_labeled_set(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest labelled set at ``path``, or an empty DataFrame if there is none."""
    return Table(spark, path, "json").latest(LABELED_SCHEMA)


def auto_label(
    files: DataFrame, rules: SegmentRules, path: str, use_sale_price: bool = True
) -> DataFrame:
    """Replace the labelled set at ``path`` with the records that the rules classify confidently, and read it back."""
    records = with_amount(get_loaded_records(parse_files(files)), use_sale_price)
    Table(files.sparkSession, path, "json").add(
        confident_labels(classify(records, rules))
    )
    return read_labeled_set(files.sparkSession, path)


def _get_training_set_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(Table(spark, path), TRAINING_SET_SCHEMA, EXAMPLE)


def seed_training_set(labeled: DataFrame, path: str) -> None:
    """Initialize the training set at ``path`` from labelled listings, unless it already exists."""
    training_set = _get_training_set_table(labeled.sparkSession, path)
    if training_set.table.find() is None:
        training_set.update(distinct_examples(labeled))


def extend_training_set(files: DataFrame, rules: SegmentRules, path: str) -> DataFrame:
    """Add the files' confidently classified records to the training set at ``path``, and return the updated set.

    Only new examples are inserted, so existing labels never change.
    """
    training_set = _get_training_set_table(files.sparkSession, path)
    candidates = materialize(
        confident_labels(
            classify(with_amount(get_loaded_records(parse_files(files))), rules)
        )
    )
    training_set.update(new_examples(training_set.rows_for(candidates), candidates))
    return training_set.current()


def read_examples(spark: SparkSession, path: str) -> tuple[DataFrame, Sequence[str]]:
    """Return the labelled listings at ``path`` and their key columns. The DataFrame is empty if the path is missing.

    The path may contain a JSON array, a labelled set, a merged training set or a ``labeled_listings`` table.
    """
    if path.endswith(".json") or not filesystem.exists(spark, path):
        return read_labeled_file(spark, path), RECORD_KEY
    version_path = Table(spark, path).find()
    if version_path is None:
        return spark.read.schema(SCHEMAS["labeled_listings"]).parquet(path), [
            "label_id"
        ]
    if any(
        name.endswith(".parquet")
        for name in filesystem.list_children(spark, version_path)
    ):
        return _get_training_set_table(spark, path).current(), EXAMPLE
    return read_labeled_set(spark, path), RECORD_KEY


def train_and_save(
    labeled: DataFrame,
    rules: SegmentRules,
    path: str,
    keys: Sequence[str] = ("label_id",),
    version_label: str | None = None,
    held_out_only: bool = False,
) -> Training:
    """Train and save the segment model, and log its held-out accuracy. Raises if there are too few examples.

    With ``held_out_only``, predictions cover only the test split, which is enough to compute the accuracy.
    """
    spark = labeled.sparkSession
    training = train(labeled, rules, keys)
    selected_predictions = (
        training.predictions.filter("split = 'test'")
        if held_out_only
        else training.predictions
    )
    observation = Observation()
    observed = selected_predictions.observe(
        observation, expr(f"{TEST_ACCURACY} AS accuracy")
    )
    predictions, _ = run_concurrently(
        spark,
        lambda: materialize(observed),
        lambda: training.model.save(spark, path, version_label),
    )
    log.info(
        "Saved a model to %s; its accuracy on the held-out rows is %s.",
        path,
        observation.get["accuracy"],
    )
    return training._replace(predictions=predictions)


def train_if_possible(
    labeled: DataFrame,
    rules: SegmentRules,
    path: str,
    keys: Sequence[str] = ("label_id",),
    version_label: str | None = None,
) -> None:
    """Call :func:`train_and_save`, but only warn if there are too few examples, so jobs can fall back to the rules."""
    try:
        train_and_save(labeled, rules, path, keys, version_label, held_out_only=True)
    except TooFewExamples as error:
        log.warning("%s The rules will answer instead.", error)


def bootstrap(
    files: DataFrame, rules: SegmentRules, output: str, run_name: str = "first"
) -> DataFrame:
    """Label records with the rules, train an initial model on those labels, and classify all records with it.

    Each stage is committed under ``run_name``, so a rerun resumes after the last completed stage.
    """
    spark = files.sparkSession
    model_path = f"{output}/model"
    rule_predictions = classify(
        with_amount(get_loaded_records(parse_files(files))), rules
    )
    records = Table(spark, f"{output}/records").write(rule_predictions, run_name)
    labeled = Table(spark, f"{output}/labeled", "json").write(
        confident_labels(records), run_name
    )
    if Table(spark, model_path).find(run_name) is None:
        train_if_possible(labeled, rules, model_path, RECORD_KEY, run_name)
    baseline = records.selectExpr(
        "* EXCEPT (predicted_segment, confidence)",
        "predicted_segment AS rule_segment",
        f"confidence > {BY_DEFAULT} AS auto_labeled",
    )
    return Table(spark, f"{output}/classified").write(
        score(baseline, SegmentModel.load(spark, model_path, run_name), rules), run_name
    )
