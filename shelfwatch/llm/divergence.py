"""Source divergence audit: measure how each source's vocabulary differs from other sources in the same language.

A *group* is a (language, source) pair. Its smoothed share of each term is stored as an integer number of billionths, so
all results are exact. The all-pairs comparison is a group x group x term cube, partitioned along all three axes. A
*cell* covers two blocks of groups and one block of terms. Only those slices of the counts are replicated to it, and
Spark sums the cells' partial divergences along the term axis. No task holds more than one cell, regardless of source
or vocabulary size.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, row_number

from shelfwatch.functions.text import null_to_empty
from shelfwatch.llm.batches import (
    strings_from_buffer,
    run_starts,
    split_words,
    rebatch_by_bytes,
    text_bytes,
)
from shelfwatch.operators.skew import size_aware_join, top_n_per_group
from shelfwatch.sources.workspace import materialize

SCALE = 1_000_000_000
TEXT_BYTES_PER_COUNT_BLOCK = 4 * 2**20

GROUP_KEY = ["lang", "source"]
_CELL_KEY = ["lang", "row_block", "column_block", "term_block"]
# Byte lookup table: lowercase ASCII letters, map other ASCII bytes to a space delimiter, and keep non-ASCII bytes.
_TERM_BYTES = np.array(
    [
        byte if byte > 127 else byte | 32 if chr(byte).isalpha() else 32
        for byte in range(256)
    ],
    "u1",
)


class CubeConfig(NamedTuple):
    """Maximum groups and average terms per block. A cell needs 16 bytes per (group, term) pair."""

    groups_per_block: int = 256
    terms_per_block: int = 8_192


class TermProfiles(NamedTuple):
    """Materialized tables used by both parts of the audit.

    ``groups`` has one row per group, with its language's ``n_terms`` and the ``absent_share`` given to unseen terms.
    ``shares`` has one row per group and retained ``term`` in it, with its ``share`` in the group and its ``lang_share``.
    """

    groups: DataFrame
    shares: DataFrame


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield term and document frequencies per group for each block of texts, plus a null-term marker row per group."""
    for block in rebatch_by_bytes(batches, TEXT_BYTES_PER_COUNT_BLOCK):
        langs, sources = (
            block[name].dictionary_encode().indices.to_numpy().astype(np.int64)
            for name in GROUP_KEY
        )
        _, first_rows, group_ids = np.unique(
            langs * len(block) + sources, return_index=True, return_inverse=True
        )
        data, offsets = text_bytes(block["text"])
        terms = split_words(strings_from_buffer(_TERM_BYTES[data], offsets))
        stride = len(terms.distinct) + 1
        group_doc_keys = np.repeat(
            group_ids * stride * len(block) + np.arange(len(block)), terms.counts
        )
        occurrences = np.sort(
            group_doc_keys + terms.codes.astype(np.int64) * len(block)
        )
        term_starts = run_starts(occurrences // len(block))
        doc_starts = run_starts(occurrences)
        groups, codes = np.divmod(occurrences[term_starts] // len(block), stride)
        count_columns = {
            "term": terms.distinct.take(codes).cast(pa.string()),
            "count": np.diff(term_starts, append=len(occurrences)),
            "n_documents": np.diff(
                np.searchsorted(doc_starts, term_starts), append=len(doc_starts)
            ),
        }
        term_counts = pa.record_batch(
            {name: block[name].take(first_rows[groups]) for name in GROUP_KEY}
            | count_columns
        )
        yield term_counts
        yield pa.RecordBatch.from_pylist(
            block.select(GROUP_KEY).take(first_rows).to_pylist(), term_counts.schema
        )


def _smoothed_share_sql(count: str, total: str) -> str:
    return f"1 + ({SCALE}BD * ({count} + 1)) div greatest({total} + n_terms, 1)"


def build_term_profiles(docs: DataFrame, min_documents: int = 3) -> TermProfiles:
    """Count terms over the full texts, keeping those found in at least ``min_documents`` documents of their language.

    A term is a run of ASCII letters (case-insensitive) and non-ASCII characters. A null ``text``, ``lang`` or ``source``
    is treated as ''. Groups with no retained terms are still included, duplicate rows are each counted, and ids and
    other columns are ignored. Empty input produces no groups.
    """
    texts = docs.select(
        *(
            null_to_empty(col(name).cast("string")).alias(name)
            for name in (*GROUP_KEY, "text")
        )
    )
    term_window = "OVER (PARTITION BY term_hash, lang, term)"
    counts = materialize(
        texts.mapInArrow(
            _count_terms,
            "lang string, source string, term string, count bigint, n_documents bigint",
        )
        .groupBy(*GROUP_KEY, "term")
        .agg(
            expr("sum(count) AS count"),
            expr(f"least(sum(n_documents), {min_documents:d}) AS n_documents"),
        )
        .withColumn("term_hash", F.hash("term"))
        .selectExpr(
            *GROUP_KEY,
            "term",
            "count",
            f"sum(count) {term_window} AS lang_count",
            f"term IS NOT NULL AND source = min(source) {term_window} AS is_first",
            f"sum(n_documents) {term_window} AS n_documents",
        )
        .filter(f"term IS NULL OR n_documents >= {min_documents:d}")
        .drop("n_documents")
    )
    groups = materialize(
        counts.groupBy(*GROUP_KEY)
        .agg(
            expr("coalesce(sum(count), 0) AS total"),
            expr("count_if(is_first) AS n_first"),
        )
        .selectExpr(
            *GROUP_KEY,
            "total",
            "sum(total) OVER (PARTITION BY lang) AS lang_total",
            "sum(n_first) OVER (PARTITION BY lang) AS n_terms",
        )
    )
    shares = size_aware_join(
        counts.filter("term IS NOT NULL"), groups, GROUP_KEY, row_id="term"
    ).selectExpr(
        *GROUP_KEY,
        "term",
        f"{_smoothed_share_sql('count', 'total')} AS share",
        f"{_smoothed_share_sql('lang_count', 'lang_total')} AS lang_share",
    )
    return TermProfiles(
        groups.selectExpr(
            *GROUP_KEY,
            "n_terms",
            f"{_smoothed_share_sql('0', 'total')} AS absent_share",
        ),
        shares,
    )


def _assign_blocks(groups: DataFrame, cube: CubeConfig) -> DataFrame:
    """Number the groups within each language, and compute its number of group blocks and term blocks.

    Every slice is replicated once per group block, so the number of group blocks grows slowly until they are full.
    """
    numbered = groups.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY lang ORDER BY source) AS group_no",
        "count(*) OVER (PARTITION BY lang) AS n_groups",
    )
    return numbered.selectExpr(
        "* EXCEPT (n_groups)",
        f"int(greatest(floor(cbrt(n_groups)), ceil(n_groups / {cube.groups_per_block:d}))) AS n_group_blocks",
        f"int(greatest(ceil(n_terms / {cube.terms_per_block:d}), 1)) AS n_term_blocks",
    )


def _replicate_to_cells(profiles: TermProfiles, cube: CubeConfig) -> DataFrame:
    """Replicate each share to every cell that needs it. Each cell also gets one null-term row per group."""
    group_blocks = materialize(_assign_blocks(profiles.groups, cube))
    block_layout = group_blocks.select(
        *GROUP_KEY, "group_no", "n_group_blocks", "n_term_blocks"
    )
    term_rows = size_aware_join(
        profiles.shares, block_layout, GROUP_KEY, row_id="term"
    ).selectExpr(
        "lang",
        "group_no",
        "n_group_blocks",
        "term",
        "share",
        "int(pmod(xxhash64(term), n_term_blocks)) AS term_block",
    )
    group_rows = group_blocks.selectExpr(
        "* EXCEPT (absent_share, n_term_blocks)",
        "absent_share AS share",
        "explode(sequence(0, n_term_blocks - 1)) AS term_block",
    )
    return (
        term_rows.unionByName(group_rows, allowMissingColumns=True)
        .selectExpr(
            "*",
            "group_no % n_group_blocks AS block",
            "explode(sequence(0, n_group_blocks - 1)) AS partner",
        )
        .selectExpr(
            "* EXCEPT (n_group_blocks, partner)",
            "least(block, partner) AS row_block",
            "greatest(block, partner) AS column_block",
        )
    )


def _chi_squared_terms(shares: np.ndarray, reference_shares: np.ndarray) -> np.ndarray:
    return (shares - reference_shares) ** 2 // reference_shares


def _compute_cell_divergences(cell: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    """Compute the partial divergences, in both directions, between the groups in a cell's two blocks.

    The first term block adds a baseline that treats the whole vocabulary as absent from both groups. Each cell then
    only adds the correction for its own terms, and never needs the terms that none of its groups contains.
    """
    _, row_block, column_block, term_block = (key.as_py() for key in cell)
    group_rows = rows.filter(rows["term"].is_null()).sort_by("group_no")
    term_rows = rows.select(["group_no", "term", "share"]).drop_null()
    absent_shares, blocks, group_numbers = (
        group_rows[name].to_numpy() for name in ("share", "block", "group_no")
    )
    terms = term_rows["term"].combine_chunks().dictionary_encode()
    shares = np.repeat(absent_shares[:, None], len(terms.dictionary), axis=1)
    shares[
        np.searchsorted(group_numbers, term_rows["group_no"]), terms.indices.to_numpy()
    ] = term_rows["share"]
    n_unseen = group_rows["n_terms"][0].as_py() * (term_block == 0) - len(
        terms.dictionary
    )

    sides = group_numbers if row_block == column_block else blocks
    left, right = np.nonzero(sides[:, None] != sides)
    seen_sums = np.fromiter(
        (
            _chi_squared_terms(shares[p], shares[q]).sum()
            for p, q in zip(left, right, strict=True)
        ),
        np.int64,
    )
    pairs = (
        group_rows.select(GROUP_KEY)
        .take(left)
        .append_column("item", group_rows["source"].take(right))
    )
    return pairs.append_column(
        "value",
        pa.array(
            seen_sums
            + n_unseen * _chi_squared_terms(absent_shares[left], absent_shares[right])
        ),
    )


def source_divergences(
    profiles: TermProfiles, cube: CubeConfig = CubeConfig()
) -> DataFrame:
    """Return each group's chi-squared divergence (``value``) from every other source (``item``) in its language.

    The value sums floor((p - q)^2 / q) over all retained terms, where p is the group's share and q the other source's;
    it is 0 if no terms are retained. ``rank`` starts at 1 and orders by descending value, with ties broken by ``item``.
    A language with only one source produces no rows.
    """
    cells = _replicate_to_cells(profiles, cube).groupBy(*_CELL_KEY)
    partial_sums = cells.applyInArrow(
        _compute_cell_divergences,
        "lang string, source string, item string, value bigint",
    )
    rank = row_number().over(
        Window.partitionBy(*GROUP_KEY).orderBy(desc("value"), "item")
    )
    return (
        partial_sums.groupBy(*GROUP_KEY, "item")
        .agg(expr("sum(value) AS value"))
        .withColumn("rank", rank)
    )


def top_overrepresented_terms(profiles: TermProfiles, count: int = 200) -> DataFrame:
    """Return each group's ``count`` most overrepresented terms relative to its language, ranked by chi-squared value."""
    overrepresented = profiles.shares.filter("share > lang_share").selectExpr(
        *GROUP_KEY,
        "term AS item",
        "(share - lang_share) * (share - lang_share) div lang_share AS value",
    )
    return top_n_per_group(
        overrepresented, GROUP_KEY, [desc("value"), "item"], count
    ).withColumnRenamed("place", "rank")


def audit_sources(
    docs: DataFrame,
    min_documents: int = 3,
    n_terms: int = 200,
    cube: CubeConfig = CubeConfig(),
) -> DataFrame:
    """Union :func:`source_divergences` (``part`` 'pair') with :func:`top_overrepresented_terms` (``part`` 'term').

    See :func:`build_term_profiles` for how nulls, duplicates and other edge cases are handled.
    """
    profiles = build_term_profiles(docs, min_documents)
    parts = {
        "pair": source_divergences(profiles, cube),
        "term": top_overrepresented_terms(profiles, n_terms),
    }
    pairs, terms = (rows.withColumn("part", lit(part)) for part, rows in parts.items())
    return pairs.unionByName(terms).select(*GROUP_KEY, "part", "item", "value", "rank")
