"""Data mixing: sample documents to meet target token shares for source, language and topic simultaneously.

Spark sums the tokens for each combination of the three. Iterative proportional fitting (raking) then adjusts
each combination's sampling probability until all margins match their targets. Sampling is hash-based, so a
retried task selects the same documents.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from shelfwatch.functions.json_values import typed_literal
from shelfwatch.functions.text import null_to_empty
from shelfwatch.llm.documents import WORD, wrap_in_struct
from shelfwatch.llm.raking import fit_probabilities
from shelfwatch.llm.topics import fit_topics, vectorise_text, assign_topic
from shelfwatch.operators.skew import size_aware_join
from shelfwatch.sources.workspace import materialize

VOCABULARY_TOPIC = "vocabulary_topic"


@dataclass(frozen=True)
class FixedShares:
    """Target token shares by value. Nulls and unlisted values split the remaining share in their natural proportions."""

    wanted: Mapping[str, float]
    power = 0.0

    def weigh(self, value: Column) -> tuple[Column, Column]:
        """Return the row's target group (null for unlisted values) and that group's weight."""
        share = try_element_at(
            typed_literal(dict(self.wanted), "map<string, double>"), value
        )
        return when(share.isNotNull(), value), coalesce(
            share, lit(max(1 - math.fsum(self.wanted.values()), 0.0))
        )


@dataclass(frozen=True)
class TemperedShares:
    """Shares proportional to each value's token count raised to ``power``: 1 keeps the corpus mix, 0 is uniform.

    Every distinct value, including null, gets its own share, regardless of cardinality.
    """

    power: float

    def weigh(self, value: Column) -> tuple[Column, Column]:
        return value, lit(1.0)


Target = FixedShares | TemperedShares


def _add_sampling_columns(
    docs: DataFrame, targets: Mapping[str, Target], seed: int
) -> DataFrame:
    """Wrap each document in a struct and add ``tokens``, a uniform draw ``lot`` and, for derived topics, ``vector``."""
    return wrap_in_struct(
        docs,
        (regexp_count(null_to_empty("text"), lit(WORD)) + 1)
        .cast("bigint")
        .alias("tokens"),
        (shiftrightunsigned(xxhash64("doc_id", "text", lit(seed)), 11) / 2**53).alias(
            "lot"
        ),
        *(
            [vectorise_text("text").alias("vector")]
            if VOCABULARY_TOPIC in targets
            else []
        ),
    )


def _sample_documents(
    docs: DataFrame,
    targets: Mapping[str, Target],
    keep_share: float,
    seed: int,
    whole: bool,
) -> DataFrame:
    """Flag the sampled documents. Texts are scanned once into a narrow table, and again only if ``whole`` is set."""
    if not targets or not 0 < keep_share <= 1:
        raise ValueError(
            "Mixing needs at least one target, and a keep_share above 0 and at most 1."
        )
    enriched_df = _add_sampling_columns(docs, targets, seed)
    doc = col("doc")
    fields = (
        doc[name].alias(name)
        for name in docs.columns
        if name in ("doc_id", "lang", *targets)
    )
    narrow_df = materialize(enriched_df.withColumn("doc", struct(*fields)))
    labels = {name: doc[name] for name in targets}
    if VOCABULARY_TOPIC in targets:
        lang = doc["lang"] if "lang" in docs.columns else lit("")
        centroids = docs.sparkSession.sparkContext.broadcast(
            fit_topics(narrow_df, lang, "vector")
        )
        labels[VOCABULARY_TOPIC] = assign_topic(centroids, lang, "vector")

    margins = {}
    for margin, target in enumerate(targets.values()):
        value, weight = target.weigh(col("values")[margin])
        margins |= {f"value_{margin}": xxhash64(value), f"weight_{margin}": weight}

    def assign_cells(df: DataFrame) -> DataFrame:
        labelled_df = df.withColumn(
            "values", array(*(label.cast("string") for label in labels.values()))
        )
        return labelled_df.withColumns(margins).withColumn("cell", xxhash64(*margins))

    cells_df = (
        assign_cells(narrow_df)
        .groupBy("cell", *margins)
        .agg(F.sum("tokens").alias("tokens"))
    )
    rates_df = fit_probabilities(
        cells_df, [target.power for target in targets.values()], keep_share
    )
    joined_df = size_aware_join(
        assign_cells(enriched_df if whole else narrow_df),
        rates_df,
        ["cell"],
        row_id="lot",
    )
    return joined_df.withColumn("sampled", expr("lot < probability"))


def build_mixing_plan(
    docs: DataFrame, targets: Mapping[str, Target], keep_share: float, seed: int = 42
) -> DataFrame:
    """Return one row per document: ``doc_id``, each target column, ``n_tokens``, ``probability`` and ``sampled``.

    ``targets`` maps columns to their target shares in a sample containing ``keep_share`` of all tokens. If the corpus
    has no topic column, use ``VOCABULARY_TOPIC`` to derive topics with :mod:`shelfwatch.llm.topics`. Sampling is
    without replacement, so a value with too few tokens is included in full. If targets conflict, the first has priority.

    The token count is the word count plus one, so a null text counts as one, and texts are never truncated. Each target
    type defines how it handles null values. Rows with the same id and text get the same random draw. Null ids are
    allowed, other columns are ignored, and empty input returns no rows.
    """
    return _sample_documents(docs, targets, keep_share, seed, whole=False).select(
        "doc.doc_id",
        *(col("values")[margin].alias(name) for margin, name in enumerate(targets)),
        col("tokens").alias("n_tokens"),
        "probability",
        "sampled",
    )


def mix_documents(
    docs: DataFrame, targets: Mapping[str, Target], keep_share: float, seed: int = 42
) -> DataFrame:
    """Return the documents sampled by :func:`build_mixing_plan`, with all their columns unchanged."""
    return (
        _sample_documents(docs, targets, keep_share, seed, whole=True)
        .filter("sampled")
        .select("doc.*")
    )
