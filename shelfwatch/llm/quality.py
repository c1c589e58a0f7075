"""Quality filtering: remove template lines repeated across a host's documents, and drop documents left too short.

Texts are scanned once into a narrow table of statistics and line hashes, and all aggregations run on that table.
Only built-in Spark functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    get,
    inline,
    least,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_count,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfwatch.functions.arrays import let
from shelfwatch.functions.text import null_to_empty
from shelfwatch.llm.documents import (
    ROW_KEY,
    WORD,
    wrap_in_struct,
    join_line_edits,
    normalised_lines,
    row_key,
    drop_lines,
    words,
)
from shelfwatch.operators.skew import size_aware_join
from shelfwatch.sources.workspace import materialize

SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 5
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for detecting a host's template lines and for rejecting documents.

    A line is removed if it appears in more than ``max_line_documents`` of its host's documents, or in more than both
    ``free_line_documents`` and ``max_line_percent`` of them. A document must have ``min_words`` before and after
    line removal, retain ``min_kept_percent`` of its words, and repeat at most ``max_repeat_percent`` of them.
    """

    free_line_documents: int = 5
    max_line_percent: float = 1.0
    max_line_documents: int = 2_000
    min_words: int = 10
    min_kept_percent: int = 20
    max_repeat_percent: int = 20


def _count_words_in_repeats(windows: Column) -> Column:
    """Count the words covered by windows whose hash occurs more than once."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                get(sorted_windows, i - 1)["hash"], get(sorted_windows, i + 1)["hash"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(lit(REPEAT_WINDOW), start - get(starts, i - 1)),
        )
        return aggregate(increments, lit(0), lambda total, count: total + count)

    indexed = transform(
        windows,
        lambda window, start: struct(window.alias("hash"), start.alias("start")),
    )
    all_distinct = size(array_distinct(windows)) == size(windows)
    return when(all_distinct, 0).otherwise(
        let(let(sort_array(indexed), find_duplicate_starts), count_covered_words)
    )


def _compute_statistics(text: Column) -> Column:
    def build_statistics(tokens: Column) -> Column:
        window_ends = F.slice(tokens, REPEAT_WINDOW, size(tokens))
        windows = transform(
            window_ends,
            lambda _, start: xxhash64(
                *(tokens[start + i] for i in range(REPEAT_WINDOW))
            ),
        )
        non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
        values = [
            size(tokens),
            length(concat_ws("", tokens)),
            regexp_count(text, lit(SYMBOLS)),
            let(
                non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
            ),
            let(windows, _count_words_in_repeats),
        ]
        return struct(
            *(
                value.cast("bigint").alias(name)
                for name, value in zip(STATISTICS, values, strict=True)
            )
        )

    return let(words(text), build_statistics)


def _line_digest(line: Column) -> Column:
    n_words = octet_length(line) - octet_length(replace(line, lit(" "))) + 1
    return when(
        line != "",
        struct(xxhash64(line).alias("line_hash"), n_words.alias("line_words")),
    )


def _host_row_key(host: str) -> list[Column]:
    return row_key("text", xxhash64(host))


def _find_template_lines(
    profiles: DataFrame, lines: DataFrame, limits: QualityThresholds
) -> DataFrame:
    host_sizes = profiles.groupBy("host_hash").agg(
        count_distinct("content_hash").alias("host_documents")
    )
    line_counts = lines.groupBy("host_hash", "line_hash").agg(
        count_distinct("content_hash").alias("n_documents")
    )
    candidates = line_counts.filter(
        col("n_documents") > min(limits.free_line_documents, limits.max_line_documents)
    )
    threshold = least(
        col("host_documents") * limits.max_line_percent / 100,
        lit(limits.max_line_documents),
    )
    joined_df = size_aware_join(
        candidates, host_sizes, ["host_hash"], row_id="line_hash"
    )
    return joined_df.filter(col("n_documents") > threshold).select(
        "host_hash", "line_hash"
    )


def _compute_verdicts(
    docs: DataFrame, host: str, limits: QualityThresholds
) -> DataFrame:
    profiles = materialize(
        docs.select(
            "doc_id",
            *_host_row_key(host),
            xxhash64(host).alias("host_hash"),
            _compute_statistics(null_to_empty("text")).alias("statistics"),
            transform(normalised_lines("text"), _line_digest).alias("lines"),
        )
    )
    lines = (
        profiles.select(
            *ROW_KEY, "host_hash", posexplode("lines").alias("line_no", "line")
        )
        .filter("line IS NOT NULL")
        .select(*ROW_KEY, "host_hash", "line_no", "line.*")
    )
    matches = size_aware_join(
        lines,
        _find_template_lines(profiles, lines, limits),
        ["host_hash", "line_hash"],
        "semi",
        "id_hash",
    )
    edits = (
        matches.distinct()
        .groupBy(*ROW_KEY)
        .agg(
            collect_list("line_no").alias("removed"),
            F.sum("line_words").alias("removed_words"),
        )
    )
    n_words = col("n_words")
    n_removed = coalesce("removed_words", lit(0))
    base_failed = (n_words < limits.min_words) | (
        100 * col("n_repeat_words") > limits.max_repeat_percent * n_words
    )
    too_short = (n_words - n_removed < limits.min_words) | (
        100 * (n_words - n_removed) < limits.min_kept_percent * n_words
    )
    return join_line_edits(
        profiles.select("doc_id", *ROW_KEY, "statistics.*"), edits
    ).select(
        "doc_id",
        *STATISTICS,
        base_failed.alias("base_failed"),
        (~base_failed & ~too_short).alias("kept"),
        ((n_removed > 0) & too_short).alias("depleted"),
        coalesce(array_size("removed"), lit(0)).cast("bigint").alias("n_removed_lines"),
        n_removed.alias("n_removed_words"),
        "removed",
        *ROW_KEY,
    )


def evaluate_quality(
    docs: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return one row per document: ``doc_id``, its ``STATISTICS``, removed line and word counts, and ``kept``.

    ``base_failed`` flags a text that is too short or repetitive. ``depleted`` flags one with too few words left
    after its host's template lines are removed. Line comparison ignores case and spacing.

    Identical texts from one host count as one document, so exact duplicates don't create template lines. A null text
    is treated as empty and fails; a null host is treated as its own host. Duplicate rows and rows with null or duplicate
    ids each get their own result. Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    return _compute_verdicts(docs, host, limits).drop("removed", *ROW_KEY)


def filter_documents(
    docs: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the documents that pass :func:`evaluate_quality`, with their template lines removed.

    All columns are unchanged, except for ``text`` and ``n_chars`` in documents that had a line removed.
    """
    affected_df = _compute_verdicts(docs, host, limits).filter(
        "removed IS NOT NULL OR NOT kept"
    )
    edits = affected_df.select(*ROW_KEY, "removed", "kept").distinct()
    passed_df = join_line_edits(
        wrap_in_struct(docs, *_host_row_key(host)), edits
    ).filter("kept IS NOT FALSE")
    cleaned_doc = drop_lines(col("doc"), col("removed"), "n_chars" in docs.columns)
    return passed_df.select(inline(array(cleaned_doc)))
