"""Toxicity scoring with a classifier chain: one linear model per category, fed the preceding models' probabilities.

During training, each model receives out-of-fold predictions from the earlier ones, so it relies on them only as
far as they generalise to unseen text. Spark draws a bounded sample of the labelled documents and extracts its
features. The fitted chain is a few small arrays, so every task can score its documents locally.

The models score *windows* of up to 200 words, so scores don't grow with text length. A text takes the score of
its most toxic window (max pooling), with the odds discounted by the window count to correct for multiple comparisons.
"""

import json
import string
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exists,
    lit,
    octet_length,
    shiftrightunsigned,
    when,
    xxhash64,
)

from shelfwatch.functions.text import null_to_empty
from shelfwatch.llm.batches import (
    hash_strings,
    run_starts,
    split_words,
    stretches,
    slice_batches,
)
from shelfwatch.llm.documents import ROW_KEY, row_key, schema_with_doc_id
from shelfwatch.llm.logistic import (
    FEATURE_BITS,
    LinearModel,
    SparseRows,
    fit_logistic,
    sigmoid,
)
from shelfwatch.operators.skew import size_aware_join
from shelfwatch.sources import filesystem
from shelfwatch.sources.workspace import materialize

STEM_LENGTHS, ENDING_LENGTH = (4, 5), 3
WINDOW_WORDS, LENGTH_POWER = 200, 0.5
# Cost of a false negative relative to a false positive.
MISS_COST = 2
THRESHOLD = 0.5


class SampleLimits(NamedTuple):
    """Upper limits on the training sample: document count, total bytes and bytes per document."""

    documents: int = 20_000
    text_bytes: int = 40_000_000
    longest_text: int = 2_000_000


def _pool_window_logits(logits: np.ndarray, n_windows: np.ndarray) -> np.ndarray:
    return np.maximum.reduceat(
        logits, np.cumsum(n_windows) - n_windows
    ) - LENGTH_POWER * np.log(n_windows)


class ClassifierChain(NamedTuple):
    """The categories in prediction order, their models, and the logit thresholds that map to probability 0.5."""

    categories: list[str]
    models: list[LinearModel]
    cuts: list[float]

    def predict(self, windows: SparseRows, n_windows: np.ndarray) -> np.ndarray:
        """Return probabilities with one row per category and one column per text."""
        previous_probs = np.zeros((windows.n_rows, 0))
        text_probs = []
        for model, logit_threshold in zip(self.models, self.cuts, strict=True):
            logits = model.logits(windows, previous_probs)
            previous_probs = np.column_stack([previous_probs, sigmoid(logits)])
            text_probs.append(
                sigmoid(_pool_window_logits(logits, n_windows) - logit_threshold)
            )
        return np.array(text_probs)


def save_chain(spark: SparkSession, chain: ClassifierChain, path: str) -> None:
    """Write the chain to a new JSON file."""
    payload = {
        name: [*model, logit_threshold]
        for name, model, logit_threshold in zip(*chain, strict=True)
    }
    filesystem.write_text(spark, path, json.dumps(payload, default=np.ndarray.tolist))


def load_chain(spark: SparkSession, path: str) -> ClassifierChain:
    payload = json.loads(filesystem.read_text(spark, path))
    models = [LinearModel.of(*entry[:-1]) for entry in payload.values()]
    thresholds = [entry[-1] for entry in payload.values()]
    return ClassifierChain(list(payload), models, thresholds)


def extract_window_features(texts: pa.Array) -> tuple[SparseRows, np.ndarray]:
    """Return one sparse feature row per window, and the window count per text.

    Each text is split evenly into as few windows as possible, and always at least one. Features are the per-window
    counts of hashed words, stems and suffixes.
    """
    words = split_words(texts)
    n_windows = np.maximum(-(-words.counts // WINDOW_WORDS), 1)
    per_text = n_windows.cumsum() - n_windows, n_windows, words.counts
    first_window, n_text_windows, n_words = (
        np.repeat(values, words.counts) for values in per_text
    )
    window_index = (
        first_window
        + stretches(np.zeros(len(texts), np.int64), words.counts)
        * n_text_windows
        // n_words
    )
    lowercased = pc.utf8_lower(words.distinct)
    stripped = pc.utf8_trim(lowercased, string.punctuation)
    stems = [pc.utf8_slice_codeunits(stripped, 0, length) for length in STEM_LENGTHS]
    row_bits = window_index.astype(np.uint64) << np.uint64(FEATURE_BITS)
    flat_indices = []
    for feature_type, terms in enumerate(
        [stripped, *stems, pc.utf8_slice_codeunits(lowercased, -ENDING_LENGTH)]
    ):
        encoded = terms.dictionary_encode()
        features = (
            hash_strings(encoded.dictionary) + np.uint64(feature_type)
        ) % np.uint64(2**FEATURE_BITS)
        flat_indices.append(
            row_bits | features[encoded.indices.to_numpy()][words.codes]
        )
    flat_indices = np.sort(np.concatenate(flat_indices)).view(np.int64)
    starts = run_starts(flat_indices)
    rows, features = np.divmod(flat_indices[starts], 2**FEATURE_BITS)
    counts = np.diff(starts, append=len(flat_indices)).astype(np.int16)
    return (
        SparseRows(
            n_windows.sum(), rows.astype(np.int32), features.astype(np.int32), counts
        ),
        n_windows,
    )


def _add_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        windows, n_windows = extract_window_features(batch["text"])
        window_offsets = np.append(0, n_windows.cumsum())
        feature_offsets = np.searchsorted(windows.rows, np.arange(windows.n_rows + 1))
        feature_columns = {
            "features": pa.ListArray.from_arrays(
                feature_offsets[window_offsets], windows.features
            ),
            "counts": pa.ListArray.from_arrays(
                feature_offsets[window_offsets], windows.values
            ),
            "sizes": pa.ListArray.from_arrays(window_offsets, np.diff(feature_offsets)),
        }
        yield pa.record_batch(
            {name: batch[name] for name in ("content_hash", "truths", "weight")}
            | feature_columns
        )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, categories: Sequence[str], limits: SampleLimits
) -> pa.Table:
    """Draw a stratified sample of deduplicated labelled texts and extract their features.

    Flagged and unflagged texts each get half of the limits. A row's ``weight`` is the inverse of its sampling
    probability. Only ids and hashes are shuffled, never the text.
    """
    size = octet_length(null_to_empty("text")).alias("size")
    targets = array(
        *((labels[name].cast("double") > 0).cast("double") for name in categories)
    ).alias("truths")
    doc_keys = docs.select("doc_id", *row_key("text"), size)
    labelled = doc_keys.join(labels.select("doc_id", targets).distinct(), "doc_id")
    mean_targets = array(
        *(coalesce(avg(col("truths")[i]), lit(np.nan)) for i in range(len(categories)))
    )
    distinct_texts = materialize(
        labelled.groupBy("content_hash", "size")
        .agg(F.min("id_hash").alias("id_hash"), mean_targets.alias("truths"))
        .withColumn("flagged", exists("truths", lambda target: target.between(0.5, 1)))
    )
    sampling_rate = lit(1.0)
    for flagged, n_texts, n_bytes in (
        distinct_texts.groupBy("flagged").agg(count("*"), F.sum("size")).collect()
    ):
        fraction = min(
            limits.documents / 2 / n_texts, limits.text_bytes / 2 / max(n_bytes, 1), 1.0
        )
        sampling_rate = when(col("flagged") == flagged, fraction).otherwise(
            sampling_rate
        )
    sample_key = (
        shiftrightunsigned(xxhash64("content_hash"), 11) / 2**53 / sampling_rate
    )
    candidates = (
        distinct_texts.filter((sample_key < 1) & (col("size") <= limits.longest_text))
        .orderBy(sample_key)
        .limit(limits.documents)
    )
    within_limit = candidates.withColumn(
        "so_far", F.sum("size").over(Window.orderBy(sample_key))
    ).filter(f"so_far <= {limits.text_bytes}")
    selected = within_limit.select(
        *ROW_KEY, "truths", (1 / sampling_rate).alias("weight")
    )
    sample = size_aware_join(docs.select(*row_key("text"), "text"), selected, ROW_KEY)
    schema = """
        content_hash bigint, truths array<double>, weight double,
        features array<int>, counts array<smallint>, sizes array<bigint>"""
    return (
        sample.mapInArrow(_add_features, schema)
        .dropDuplicates(["content_hash"])
        .toArrow()
        .sort_by("content_hash")
    )


def _find_best_threshold(
    logits: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> float:
    """Return the logit threshold with the best F-score, breaking ties towards 0."""
    thresholds = np.array(sorted(np.linspace(-3, 3, 25), key=abs))
    flagged = logits >= thresholds[:, None]
    scores = (
        flagged
        @ (weights * targets)
        / np.maximum(flagged @ weights + MISS_COST * weights @ targets, 1e-9)
    )
    return float(thresholds[scores.argmax()])


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    n_folds: int = 4,
    limits: SampleLimits = SampleLimits(),
) -> ClassifierChain:
    """Fit a classifier chain. ``labels`` has ``doc_id`` and one column per category, where values above 0 are positive.

    Identical texts are merged into one example with the mean of their labels, so duplicates neither gain extra weight
    nor leak across folds. A null label excludes the document from that category only, while a null or unknown id
    excludes it from all. A category with no positive examples is never predicted. Out-of-fold predictions are also
    used to tune the logit threshold that maps to probability 0.5.
    """
    if not categories or n_folds < 2:
        raise ValueError("A chain needs at least one category and two folds.")
    sample = _sample_training_data(docs, labels, categories, limits)
    flattened = (
        pc.list_flatten(sample[name]).to_numpy()
        for name in ("features", "counts", "truths", "sizes")
    )
    features, counts, all_labels, sizes = flattened
    windows = SparseRows(
        len(sizes),
        np.repeat(np.arange(len(sizes), dtype=np.int32), sizes),
        features,
        counts,
    )
    n_windows = pc.list_value_length(sample["sizes"]).to_numpy()
    sample_weights = sample["weight"].to_numpy().copy()
    folds = np.repeat(sample["content_hash"].to_numpy() % n_folds, n_windows)
    del sample
    pa.default_memory_pool().release_unused()

    models = []
    thresholds = []
    previous_probs = np.zeros((windows.n_rows, 0))
    for category_labels in all_labels.reshape(-1, len(categories)).T:
        targets = np.nan_to_num(category_labels)
        text_weights = sample_weights * ~np.isnan(category_labels)
        # Every window of a negative text is a full negative example, whereas a positive text's windows share its weight.
        window_weights = np.repeat(
            text_weights / np.where(targets >= 0.5, n_windows, 1), n_windows
        )
        fit = partial(
            fit_logistic, windows, previous_probs, np.repeat(targets, n_windows)
        )
        oof_logits = np.zeros(windows.n_rows)
        models.append(fit(window_weights))
        for fold in range(n_folds):
            oof_logits[folds == fold] = fit(window_weights * (folds != fold)).logits(
                windows, previous_probs
            )[folds == fold]
        thresholds.append(
            _find_best_threshold(
                _pool_window_logits(oof_logits, n_windows), targets, text_weights
            )
        )
        previous_probs = np.column_stack([previous_probs, sigmoid(oof_logits)])
    return ClassifierChain(list(categories), models, thresholds)


def _predict(
    chain: ClassifierChain, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        columns = zip(
            chain.categories,
            chain.predict(*extract_window_features(batch["text"])),
            strict=True,
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"]}
            | {f"{name}_probability": column for name, column in columns}
        )


def score_documents(
    docs: DataFrame, chain: ClassifierChain, threshold: float = THRESHOLD
) -> DataFrame:
    """Return one row per document with ``doc_id``, plus a ``<category>_probability`` and a boolean flag per category.

    Texts are never truncated, and no shuffle is needed. A null or empty text gets the baseline probability of a text
    with no informative words. The threshold is inclusive. Duplicate rows and null ids are preserved, extra columns
    are ignored, and an empty input yields no rows.
    """
    schema = schema_with_doc_id(
        docs, ", ".join(f"`{name}_probability` double" for name in chain.categories)
    )
    scored = docs.select("doc_id", "text").mapInArrow(partial(_predict, chain), schema)
    return scored.select(
        "*",
        *(
            (scored[f"{name}_probability"] >= threshold).alias(name)
            for name in chain.categories
        ),
    )
