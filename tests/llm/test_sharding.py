"""Tests for document sharding by histogram sort."""

import random
import re
import zlib
from itertools import accumulate

import pyarrow.parquet as pq
import pytest

from shelfwatch.llm import queries, sharding
from shelfwatch.llm.sharding import find_splitters, shard_documents, write_shards
from tests.llm.corpus import (
    create_documents_df,
    make_document,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
    write_documents,
)
from tests.support import assert_same_rows, collect_dicts, group_by, physical_plan


def shard_sizes(sharded_rows: list[dict]) -> dict[int, int]:
    """Return each shard's size in bytes, after asserting that its slots are contiguous from zero."""
    shards = group_by(sharded_rows, lambda row: row["shard"])
    for rows in shards.values():
        assert sorted(row["slot"] for row in rows) == list(range(len(rows)))
    return {shard: sum(row["size"] for row in rows) for shard, rows in shards.items()}


def test_probe_refinement_splits_dense_key_range_exactly(spark):
    keys_df = spark.range(1_000).selectExpr(
        "shiftleft(1L, 40) + id AS key", "IF(id = 500, 1000, 1) AS size"
    )
    splitters = find_splitters(keys_df, [100, 600, 1_400, 1_700], tolerance=0)
    assert [(key - 2**40, n_bytes, n_rows) for key, n_bytes, n_rows in splitters] == [
        (100, 100, 100),
        (500, 500, 500),
        (501, 1_500, 501),
        (701, 1_700, 701),
    ]


def test_splitters_match_nearest_boundaries_from_full_sort(spark):
    rng = random.Random(2)
    keys = (rng.choice([7, rng.randrange(99), rng.getrandbits(60)]) for _ in range(900))
    rows = sorted((key, rng.randrange(1, 50)) for key in keys)
    boundaries = [
        0,
        *accumulate(
            sum(size for _, size in key_rows)
            for key_rows in group_by(rows, lambda row: row[0]).values()
        ),
    ]
    targets = [boundaries[-1] * shard // 9 for shard in range(1, 9)]
    splitters = find_splitters(
        spark.createDataFrame(rows, "key bigint, size bigint"), targets, tolerance=0
    )
    for target, (key, n_bytes, n_rows) in zip(targets, splitters, strict=True):
        preceding_sizes = [size for row_key, size in rows if row_key < key]
        assert (n_bytes, n_rows) == (sum(preceding_sizes), len(preceding_sizes))
        assert abs(n_bytes - target) == min(
            abs(boundary - target) for boundary in boundaries
        )


def test_shards_stay_balanced_when_a_third_of_rows_are_duplicates(
    spark, monkeypatch, written_plans
):
    monkeypatch.setattr(sharding, "RANGE_BYTES", 5_000)
    docs_df = create_documents_df(
        spark,
        [
            make_document(n, generate_text(n if n % 3 else "copy", 20))
            for n in range(3_000)
        ],
    )
    sharded_df = shard_documents(docs_df, 16)
    rows = collect_dicts(sharded_df)
    sizes = shard_sizes(rows)
    max_doc_size = max(row["size"] for row in rows)
    assert sorted(sizes) == list(range(16))
    assert all(
        abs(size - sum(sizes.values()) / 16) <= max_doc_size + 1
        for size in sizes.values()
    )
    assert_same_rows(shard_documents(docs_df.repartition(7), 16), sharded_df)
    assert not re.search(
        "Python|Pandas|Arrow", " ".join([*written_plans, physical_plan(sharded_df)])
    )


def test_manifest_handles_edge_case_documents(spark, tmp_path):
    rows = edge_case_documents()
    manifest_df = queries.shard_manifest(spark, write_documents(tmp_path, rows))
    encoded = [(row["doc_id"], (row["text"] or "").encode()) for row in rows]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in encoded
    ]
    assert_same_rows(manifest_df.drop("shard", "slot"), expected)
    assert set(shard_sizes(collect_dicts(manifest_df))) <= set(range(16))


def test_documents_are_shuffled_once(spark, sample_dir):
    sharded_df = shard_documents(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), 4
    )
    assert physical_plan(sharded_df).count("Exchange") == 1


def test_written_shards_contain_all_documents_in_slot_order(spark, tmp_path):
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, [make_document(n, generate_text(n, 10)) for n in range(200)]
        )
    )
    write_shards(docs_df, str(tmp_path / "shards"), 3)
    passthrough_columns = [
        f"`{name}`" for name in docs_df.columns if name not in ("size", "shard")
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "shards")).select(*passthrough_columns),
        docs_df.select(*passthrough_columns),
    )
    for file in tmp_path.glob("shards/shard=*/*.parquet"):
        slots = pq.ParquetFile(file).read()["slot"].to_pylist()
        assert slots == list(range(slots[0], slots[-1] + 1))


@pytest.mark.parametrize("n_documents", [0, 1])
def test_fewer_documents_than_shards(spark, n_documents):
    sharded_df = shard_documents(
        create_documents_df(spark, [make_document(1, None)] * n_documents), 16
    )
    assert_same_rows(sharded_df.select("size", "slot"), [(1, 0)] * n_documents)
