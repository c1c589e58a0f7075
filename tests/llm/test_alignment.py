"""Test cross-tokenizer alignment against a pure Python reference that encodes whole texts."""

import random
from collections import Counter
from functools import cache
from hashlib import sha256
from itertools import accumulate

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfwatch.llm import alignment, queries, recipe
from shelfwatch.llm.alignment import align_tokenizers
from tests.llm.corpus import (
    create_documents_df,
    make_document,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_dicts, read_rows

# Fragments for which word-by-word encoding could differ from whole-text encoding.
EDGE_CASE_FRAGMENTS = [
    *(
        "a",
        "Zy",
        "é",
        "の",
        "😀",
        "7",
        "'s",
        "'",
        ".",
        ");",
        "<s>",
        "</s>",
        "<unk>",
        "<0x41>",
        "<|endoftext|>",
        "\ufffd",
    ),
    *(
        " ",
        " ",
        " ",
        "  ",
        " " * 17,
        "\n",
        "\r",
        "\t",
        "\x00",
        "\x1f",
        "\x85",
        "\xa0",
        "\u180e",
        "\u2003",
        "\u3000",
    ),
]


def tokenizer_paths() -> list[str]:
    return [str(recipe.tokenizer_path(name=name)) for name in recipe.ALIGNED_TOKENIZERS]


@cache
def tokenizers() -> tuple[Tokenizer, SentencePieceProcessor]:
    tokenizer_a = Tokenizer.from_file(tokenizer_paths()[0])
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(model_file=tokenizer_paths()[1])


def align_token_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    tokenizer_a, tokenizer_b = tokenizers()
    encoding_a = tokenizer_a.encode(f" {text}", add_special_tokens=False)
    ids_b = tokenizer_b.encode(text or "")
    token_bytes_b = [
        (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(
            ids_b, map(tokenizer_b.id_to_piece, ids_b), strict=True
        )
    ]
    if not text or b"".join(token_bytes_b) != f" {text}".encode():
        return []
    # Byte-level tokens have one character per byte, so their length is a byte count.
    end_offsets = [
        list(accumulate(map(len, tokens)))
        for tokens in (encoding_a.tokens, token_bytes_b)
    ]
    shared_boundaries = set(end_offsets[0]) & set(end_offsets[1])
    groups = [([], []) for _ in shared_boundaries]
    for side, ids in enumerate((encoding_a.ids, ids_b)):
        group_index = 0
        for token_id, end in zip(ids, end_offsets[side], strict=True):
            groups[group_index][side].append(token_id)
            group_index += end in shared_boundaries
    return groups


def count_token_links(groups: list) -> Counter:
    links = Counter()
    for ids_a, ids_b in groups:
        for id_a, n_a in Counter(ids_a).items():
            for id_b, n_b in Counter(ids_b).items():
                links[id_a, id_b] += n_a * n_b
    return links


def reference_alignment(rows: list[dict]) -> tuple[list[tuple], list[tuple]]:
    groups_per_doc = [align_token_groups(row["text"]) for row in rows]
    links_per_doc = [count_token_links(groups) for groups in groups_per_doc]
    pair_counts = Counter(pair for links in links_per_doc for pair in links)
    max_counts = Counter()
    for (id_a, _), count in pair_counts.items():
        max_counts[id_a] = max(max_counts[id_a], count)
    documents = [
        (
            row["doc_id"],
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            links.total(),
            sum(
                n
                for pair, n in links.items()
                if pair_counts[pair] == max_counts[pair[0]]
            ),
            sum(n * pair_counts[pair] for pair, n in links.items()),
            ";".join(
                "|".join(",".join(map(str, ids)) for ids in group) for group in groups
            ),
        )
        for row, groups, links in zip(rows, groups_per_doc, links_per_doc, strict=True)
    ]
    return documents, [
        (*pair, count, count == max_counts[pair[0]])
        for pair, count in pair_counts.items()
    ]


@pytest.mark.parametrize(("spill_bytes", "fan_in"), [(2**20, 128), (2_000, 4)])
def test_edge_cases_match_reference_across_spill_settings(
    spark, monkeypatch, spill_bytes, fan_in
):
    monkeypatch.setattr(alignment, "TEXT_BYTES_PER_SPILL", spill_bytes)
    monkeypatch.setattr(alignment, "FAN_IN", fan_in)
    rng = random.Random(12)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(1, 14)))
        for _ in range(1_500)
    ]
    texts += [" ", "a ", "one ▁ mark spoils all", *[generate_text("copied", 30)] * 700]
    rows = [
        *edge_case_documents(),
        *(make_document(n, text) for n, text in enumerate(texts)),
    ]
    result = align_tokenizers(
        with_conflicting_columns(create_documents_df(spark, rows)), *tokenizer_paths()
    )
    expected_documents, expected_pairs = reference_alignment(rows)
    assert_same_rows(result.documents, expected_documents)
    assert_same_rows(result.pairs, expected_pairs)


def test_counts_large_token_group_without_materializing_links(spark):
    # The two tokenizers split the first text at alternating offsets.
    rows = [
        make_document(n, pattern * 100_000) for n, pattern in enumerate(["bc", "y"])
    ]
    expected, _ = reference_alignment(rows)
    assert max(n_links for _, _, _, _, n_links, *_ in expected) > 10**8
    assert_same_rows(
        align_tokenizers(
            create_documents_df(spark, rows), *tokenizer_paths()
        ).documents,
        expected,
    )


def test_handles_input_without_tokens(spark):
    assert (
        collect_dicts(
            align_tokenizers(
                create_documents_df(spark, []), *tokenizer_paths()
            ).documents
        )
        == []
    )
    result = align_tokenizers(
        create_documents_df(
            spark, [make_document(1, None), make_document(2, ""), make_document(3, "▁")]
        ),
        *tokenizer_paths(),
    )
    assert_same_rows(result.documents, [(n, 0, 0, 0, 0, 0, 0, "") for n in (1, 2, 3)])
    assert collect_dicts(result.pairs) == []


def test_query_matches_reference(spark, small_dir):
    expected, _ = reference_alignment(read_rows(small_dir, "documents"))
    result = queries.token_alignment(spark, small_dir)
    assert (
        result.columns
        == "doc_id n_a n_b n_groups n_links n_best count_sum groups_sha256".split()
    )
    assert_same_rows(
        result,
        [
            (*row, groups and sha256(groups.encode()).hexdigest())
            for *row, groups in expected
        ],
    )
