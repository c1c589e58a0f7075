"""Sequence packing: pack document pieces into fixed-length training sequences with little padding.

Spark builds a histogram of piece lengths, and :mod:`shelfwatch.llm.packing_plan` solves for packing patterns
that cover it. The plan assigns a slot to the n-th piece of each length, so pieces only need to be ranked within
their length. Common lengths are salted across many partitions to avoid skew.
"""

import math
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    expr,
    lit,
    row_number,
    rpad,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfwatch.functions.arrays import long_array_sql
from shelfwatch.llm.documents import wrap_in_struct
from shelfwatch.llm.packing_plan import PackingPattern, plan_packing
from shelfwatch.sources.workspace import materialize

# Bounds the broadcast table of rank offsets: one row per salted partition, plus at most one more per length.
MAX_PARTS, MIN_PART_PIECES = 100_000, 100
ID_BYTES = 4

_SLOT_COLUMNS = [
    "slot_length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
]


def _build_slots(spark: SparkSession, plan: list[PackingPattern]) -> DataFrame:
    """Return one row per pattern and piece length, with the rank range it covers and its first sequence and offset."""
    slots, ranks, sequence_id = [], Counter(), 0
    for pieces, repeats in plan:
        offset = 0
        for length, n in sorted(pieces.items(), reverse=True):
            slots.append(
                (
                    length,
                    ranks[length],
                    ranks[length] + n * repeats,
                    n,
                    sequence_id,
                    offset,
                )
            )
            ranks[length] += n * repeats
            offset += n * length
        sequence_id += repeats
    columns = {
        name: pa.array([slot[i] for slot in slots], pa.int64())
        for i, name in enumerate(_SLOT_COLUMNS)
    }
    return spark.createDataFrame(pa.table(columns))


def _rank_by_length(
    pieces: DataFrame, histogram: dict[int, int], window: int
) -> DataFrame:
    """Wrap each piece in a struct and add its ``length`` and its zero-based ``rank`` among pieces of that length."""
    pieces_per_salt = max(sum(histogram.values()) / MAX_PARTS, MIN_PART_PIECES)
    n_salts = long_array_sql(
        [
            math.ceil(histogram.get(length, 1) / pieces_per_salt)
            for length in range(window + 1)
        ]
    )
    salt = expr(f"pmod(xxhash64(doc_id, start), {n_salts}[length])")
    salted_df = wrap_in_struct(pieces, col("length"), salt.alias("part"))
    sizes_df = salted_df.groupBy("length", "part").agg(count("*").alias("n"))
    rank_offset = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - col(
        "n"
    )
    row_num = row_number().over(
        Window.partitionBy("length", "part").orderBy(
            "doc.doc_id", "doc.start", "tie_break"
        )
    )
    return (
        salted_df.withColumn("tie_break", xxhash64("doc"))
        .withColumn("place", row_num)
        .join(
            broadcast(sizes_df.select("length", "part", rank_offset.alias("before"))),
            ["length", "part"],
        )
        .selectExpr("doc", "length", "before + place - 1 AS rank")
    )


def pack_pieces(pieces: DataFrame, window: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, both contiguous from 0.

    ``pieces`` must have ``doc_id``, ``start`` and a ``length`` from 1 to ``window``, as produced by
    :func:`shelfwatch.llm.tokens.tokenize_into_pieces`. Pieces are never split further. Duplicate pieces and null ids
    each get their own position, and positions don't depend on the input partitioning. Other columns are passed
    through, except that an existing ``sequence_id`` or ``offset`` is overwritten. Empty input returns no rows.
    """
    pieces = materialize(pieces, compression="zstd")
    length = when(col("length").between(1, window), col("length")).otherwise(0)
    histogram = dict(pieces.groupBy(length).count().collect())
    slots_df = _build_slots(pieces.sparkSession, plan_packing(histogram, window))
    in_slot = expr("length = slot_length AND rank >= first_rank AND rank < end_rank")
    packed = (
        col("doc")
        .withField(
            "sequence_id", expr("first_sequence + (rank - first_rank) div per_sequence")
        )
        .withField(
            "offset", expr("first_offset + (rank - first_rank) % per_sequence * length")
        )
    )
    return (
        _rank_by_length(pieces, histogram, window)
        .join(broadcast(slots_df), in_slot)
        .select(packed.alias("doc"))
        .select("doc.*")
    )


def assemble_sequences(packed_df: DataFrame, window: int, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence: ``ids`` padded to ``window``, ``n_tokens`` excluding padding, and ``pieces``.

    Each piece keeps its ``offset``, ``length``, ``doc_id`` and ``start``, from which an attention mask can be built.
    """
    members = sort_array(
        collect_list(struct("offset", "length", "doc_id", "start", "ids"))
    ).alias("members")
    token_ids = aggregate("members.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        packed_df.groupBy("sequence_id")
        .agg(members, F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            rpad(
                token_ids, window * ID_BYTES, lit(pad_id.to_bytes(ID_BYTES, "little"))
            ).alias("ids"),
            "n_tokens",
            transform("members", lambda piece: piece.dropFields("ids")).alias("pieces"),
        )
    )
