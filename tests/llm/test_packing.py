"""Test sequence packing: the solver, the packing plan, and the lossless round trip of tokenized texts."""

import os
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfwatch.llm import queries, recipe
from shelfwatch.llm.packing import assemble_sequences, pack_pieces
from shelfwatch.llm.packing_plan import (
    integer_partitions,
    non_negative_least_squares,
    plan_packing,
)
from shelfwatch.llm.tokens import Encoder, tokenize_into_pieces
from tests.llm.corpus import (
    create_documents_df,
    make_document,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_dicts, group_by, read_rows


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(recipe.tokenizer_path()))


@pytest.fixture(scope="module", params=[recipe.TOKENIZER_FILE, "byte_bpe_50k.json"])
def encoder(request) -> Encoder:
    return Encoder(Path(os.environ["TOKENIZER_DIR"], request.param).read_text())


def encode_with_eos(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text() | st.text(" \n\t\x1f\x85\xa0'sΣİe\u0301.1<|>"),
        min_size=1,
        max_size=5,
    )
)
def test_word_by_word_encoding_matches_whole_text_encoding(encoder, texts):
    ids, counts = encoder.encode(pa.array(texts, pa.string()))
    expected = [encode_with_eos(encoder.tokenizer, text)[:-1] for text in texts]
    assert [
        text_ids.tolist() for text_ids in np.split(ids, np.cumsum(counts)[:-1])
    ] == expected


@pytest.mark.parametrize("seed", range(5))
def test_nnls_solution_satisfies_kkt_conditions(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(0, 3, (12, 30)).astype(float)
    target = rng.uniform(0, 100, 12) ** 2
    solution = non_negative_least_squares(matrix, target)
    negative_gradient = (target - matrix @ solution) @ matrix
    assert (solution >= 0).all()
    assert negative_gradient.max() < 1e-4
    assert np.abs(negative_gradient[solution > 0]).max() < 1e-4


def test_integer_partitions_sum_to_window_size():
    assert list(integer_partitions(6, 3)) == [
        (6,),
        (5, 1),
        (4, 2),
        (4, 1, 1),
        (3, 3),
        (3, 2, 1),
        (2, 2, 2),
    ]


def test_plan_is_optimal_where_greedy_longest_first_is_not():
    plan = plan_packing({896: 10**9, 576: 2 * 10**9}, 2_048)
    assert plan == [(Counter({896: 1, 576: 2}), 10**9)]


@settings(deadline=None, database=None, max_examples=60)
@given(st.data(), st.sampled_from([1, 7, 300, 1_000, 2_048]))
def test_plan_assigns_each_piece_once_without_exceeding_window(data, window):
    histogram = data.draw(
        st.dictionaries(
            st.integers(1, window), st.integers(1, 10) | st.integers(1, 10**12)
        )
    )
    assigned_counts = Counter()
    for pieces, repeats in plan_packing(histogram, window):
        assert repeats > 0
        assert 0 < sum(pieces.elements()) <= window
        assigned_counts.update({length: n * repeats for length, n in pieces.items()})
    assert assigned_counts == histogram


def test_edge_cases_and_duplicates_round_trip_through_sequences(spark, tokenizer):
    rows = [
        *edge_case_documents(),
        *(
            make_document(n, generate_text(n if n % 3 else "copy", 10))
            for n in range(900)
        ),
    ]
    pieces_df = tokenize_into_pieces(
        with_conflicting_columns(create_documents_df(spark, rows)),
        recipe.tokenizer_path(),
        1,
        128,
    )
    packed_df = pack_pieces(with_conflicting_columns(pieces_df), 128)
    actual_pieces = Counter()
    for sequence in collect_dicts(assemble_sequences(packed_df, 128, pad_id=7)):
        ids = np.frombuffer(sequence["ids"], "<u4").tolist()
        assert ids[sequence["n_tokens"] :] == [7] * (128 - sequence["n_tokens"])
        for piece in sequence["pieces"]:
            actual_pieces[
                piece["doc_id"],
                piece["start"],
                *ids[piece["offset"] :][: piece["length"]],
            ] += 1
    encoded_docs = [
        (row["doc_id"], encode_with_eos(tokenizer, row["text"])) for row in rows
    ]
    assert actual_pieces == Counter(
        (doc_id, start, *ids[start : start + 128])
        for doc_id, ids in encoded_docs
        for start in range(0, len(ids), 128)
    )
    assert_same_rows(
        pack_pieces(packed_df.drop("sequence_id", "offset").repartition(5), 128),
        packed_df,
    )


def test_manifest_has_valid_checksums_contiguous_offsets_and_low_padding(
    spark, sample_dir, tokenizer
):
    pieces = collect_dicts(queries.packing_manifest(spark, sample_dir))
    ids_by_doc = {
        row["doc_id"]: encode_with_eos(tokenizer, row["text"])
        for row in read_rows(sample_dir, "documents")
    }
    for piece in pieces:
        ids = ids_by_doc[piece["doc_id"]]
        assert piece["doc_tokens"] == len(ids)
        assert piece["ids_crc32"] == zlib.crc32(
            np.array(ids[piece["start"] :][: piece["length"]], "<u4")
        )
    sequences = group_by(
        sorted(pieces, key=lambda piece: piece["offset"]),
        lambda piece: piece["sequence_id"],
    )
    for sequence_pieces in sequences.values():
        *offsets, total = accumulate(
            (piece["length"] for piece in sequence_pieces), initial=0
        )
        assert [piece["offset"] for piece in sequence_pieces] == offsets
        assert total <= 2_048
    assert sorted(sequences) == list(range(len(sequences)))
    assert (
        sum(piece["length"] for piece in pieces)
        == sum(map(len, ids_by_doc.values()))
        > 0.98 * 2_048 * len(sequences)
    )


def test_empty_table(spark):
    assert (
        collect_dicts(
            pack_pieces(
                tokenize_into_pieces(
                    create_documents_df(spark, []), recipe.tokenizer_path(), 1, 64
                ),
                64,
            )
        )
        == []
    )


def test_rejects_piece_longer_than_window(spark):
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_pieces(spark.sql("SELECT 1 AS doc_id, 0 AS start, 9 AS length"), 8)
