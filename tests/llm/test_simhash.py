"""Tests for SimHash fingerprints and vantage-point tree search against a brute-force pairwise comparison."""

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from shelfwatch.llm import queries, vantage
from shelfwatch.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import (
    create_documents_df,
    make_document,
    lowercase_words,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
    write_documents,
)
from tests.support import assert_same_rows, collect_dicts, group_by, collect_tuples


def reference_fingerprint(text: str | None) -> int:
    tokens = lowercase_words(text)
    shingles = (
        [" ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, 1))]
        if tokens
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes)
    )


def all_close_pairs(points: np.ndarray, max_distance: int) -> set[tuple[int, int]]:
    left_indices, right_indices = np.nonzero(
        np.triu(np.bitwise_count(points[:, None] ^ points) <= max_distance, 1)
    )
    return set(
        zip(points[left_indices].tolist(), points[right_indices].tolist(), strict=True)
    )


def connected_components(edges) -> dict[int, frozenset]:
    components = {}
    for a, b in edges:
        if b not in components.get(a, ()):
            merged = components.get(a, frozenset([a])) | components.get(
                b, frozenset([b])
            )
            components |= dict.fromkeys(merged, merged)
    return components


def generate_test_fingerprints() -> np.ndarray:
    """Generate random fingerprints with neighbours up to 6 bits away, a dense cluster, and a cluster varying only in even bits."""
    rng = np.random.default_rng(5)

    def random_bit_masks(n: int, n_bits: int, step: int = 1) -> np.ndarray:
        return np.bitwise_or.reduce(
            np.uint64(1) << rng.integers(0, 64 // step, (n_bits, n), np.uint64) * step
        )

    base = rng.integers(0, 2**64 - 1, 1_500, np.uint64)
    neighbours = [
        chunk ^ random_bit_masks(len(chunk), n_bits)
        for n_bits, chunk in enumerate(np.split(base, 6), 1)
    ]
    return np.unique(
        np.concatenate(
            [
                base,
                *neighbours,
                base[0] ^ random_bit_masks(700, 4),
                base[1] ^ random_bit_masks(700, 5, step=2),
            ]
        )
    )


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3, 5])
def test_tree_search_finds_all_close_pairs(max_distance):
    points = generate_test_fingerprints()
    tree_metrics = vantage.build_tree_metrics(max_distance)
    pair_batches = [
        pairs
        for metric in tree_metrics
        for pairs in vantage.find_close_pairs(points, metric, max_distance)
    ]
    assert set(map(tuple, np.concatenate(pair_batches).tolist())) == all_close_pairs(
        points, max_distance
    )


def test_overlapping_shards_preserve_connected_components(spark, monkeypatch):
    monkeypatch.setattr(vantage, "SHARD_POINTS", 500)
    monkeypatch.setattr(vantage, "MAX_PENDING_PAIRS", 50)
    points = generate_test_fingerprints()
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": points.view(np.int64)})
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in collect_tuples(
            vantage.build_fingerprint_edges(fingerprints_df, len(points), 3)
        )
    ]
    assert set(connected_components(edges).values()) == set(
        connected_components(all_close_pairs(points, 3)).values()
    )


@pytest.fixture(scope="module")
def judged() -> list[tuple[dict, int, frozenset]]:
    """Return (document, fingerprint, cluster fingerprints) tuples for a corpus with exact and near duplicates."""
    original = generate_text("original", 600)
    rows = [
        *(
            make_document(n, f"{original} {generate_text(n, n % 7)}")
            for n in range(5, 40)
        ),
        *(
            make_document(
                100 + n,
                generate_text("copy", 30)
                .replace(" ", " \n"[n % 2])
                .replace("k", "kK"[n % 2]),
            )
            for n in range(40)
        ),
        *(make_document(200 + n, generate_text((n, "own"), 50)) for n in range(30)),
        *edge_case_documents(),
    ]
    fingerprints = [reference_fingerprint(row["text"]) for row in rows]
    clusters = connected_components(
        all_close_pairs(np.unique(np.array(fingerprints, np.uint64)), 3)
    )
    assert clusters
    return [
        (row, fingerprint, clusters.get(fingerprint, frozenset([fingerprint])))
        for row, fingerprint in zip(rows, fingerprints, strict=True)
    ]


def min_doc_id_by_cluster(clustered_docs: list[tuple]) -> dict[frozenset, int | None]:
    return {
        cluster: min(
            (row["doc_id"] for row, _, _ in members if row["doc_id"] is not None),
            default=None,
        )
        for cluster, members in group_by(clustered_docs, lambda entry: entry[2]).items()
    }


def test_query_matches_python_reference(spark, judged, tmp_path):
    min_doc_ids = min_doc_id_by_cluster(judged)
    result_df = queries.near_duplicates(
        spark, write_documents(tmp_path, [row for row, _, _ in judged])
    )
    assert_same_rows(
        result_df,
        [
            (row["doc_id"], f"{fingerprint:016x}", min_doc_ids[cluster])
            for row, fingerprint, cluster in judged
        ],
    )


def test_deduplication_keeps_one_row_per_cluster(spark, judged, without_broadcasts):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [row for row, _, _ in judged])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "fingerprint"),
        [(doc_id, "own") for doc_id in min_doc_id_by_cluster(judged).values()],
    )


def test_empty_table(spark):
    assert collect_dicts(near_duplicate_groups(create_documents_df(spark, []))) == []
