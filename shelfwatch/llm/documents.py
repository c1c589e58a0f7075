"""Spark expressions for tokenizing documents, editing their lines and building row keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from shelfwatch.functions import ColumnOrName
from shelfwatch.functions.arrays import let
from shelfwatch.functions.text import null_to_empty
from shelfwatch.operators.skew import size_aware_join

WORD = r"[^ \t\n\x0B\f\r]+"
_IRREGULAR_WHITESPACE = r"[ \t\x0B\f\r]{2,}|[\t\x0B\f\r]"

ROW_KEY = ["id_hash", "content_hash"]


def words(text: ColumnOrName) -> Column:
    """Split text on ASCII whitespace. Null gives an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(WORD), 0)


def normalised_lines(text: ColumnOrName) -> Column:
    """Split text into lowercased, trimmed lines with whitespace collapsed. Blank lines become ''."""
    single_spaced = regexp_replace(
        lower(null_to_empty(text)), _IRREGULAR_WHITESPACE, " "
    )
    return transform(split(single_spaced, "\n"), lambda line: trim(line))


def row_key(*content: ColumnOrName) -> list[Column]:
    """Build the ``ROW_KEY`` columns. They are never null, and distinguish rows even with null or duplicate ids."""
    return [
        xxhash64("doc_id").alias("id_hash"),
        xxhash64(*content).alias("content_hash"),
    ]


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a stored table that has too few non-empty partitions for the cores. Large tables are unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    # Generated ids start at a new multiple of 2 ** 33 in each partition, so this finds first rows without reading columns.
    first_rows = df.select(monotonically_increasing_id().alias("id")).filter(
        f"id % {2**33} = 0"
    )
    return (
        df
        if len(first_rows.take(cores // 2 + 1)) > cores // 2
        else df.repartition(cores)
    )


def schema_with_doc_id(docs: DataFrame, columns: str) -> str:
    """Return a DDL schema of ``doc_id``, with the type it has in ``docs``, followed by ``columns``."""
    return f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {columns}"


def wrap_in_struct(docs: DataFrame, *columns: Column) -> DataFrame:
    """Nest each row in a ``doc`` struct and add ``columns`` alongside it, avoiding column name collisions."""
    return docs.select(struct("*").alias("doc"), *columns)


def join_line_edits(docs: DataFrame, edits: DataFrame) -> DataFrame:
    """Left join ``edits``, at most one per ``ROW_KEY``. Their ``removed`` column lists zero-based line numbers."""
    return size_aware_join(
        docs, edits, ROW_KEY, "left", entries="1 + size(removed) div 8"
    )


def drop_lines(doc: Column, line_numbers: Column, has_n_chars: bool) -> Column:
    """Remove the given lines from a document struct, recomputing ``n_chars`` if ``has_n_chars`` is set."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    def replace_text(text: Column) -> Column:
        edited_doc = doc.withField("text", text)
        return (
            edited_doc.withField("n_chars", length(text)) if has_n_chars else edited_doc
        )

    return when(line_numbers.isNull(), doc).otherwise(
        let(let(split(doc["text"], "\n"), join_remaining_lines), replace_text)
    )
