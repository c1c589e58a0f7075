"""Tests that word-by-word encoding produces the same token ids as full-text encoding."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfwatch.llm import recipe
from shelfwatch.llm.tokens import Encoder
from tests.support import read_rows

FRAGMENTS = [
    *"abstJSAZ.,.,'4 \n",
    "é",
    "Σ",
    "̌",
    " ",
    "'s",
    "'Re",
    "<|endoftext|>",
    "<|Endoftext|>",
]


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return Encoder(recipe.tokenizer_path().read_text(encoding="utf-8"))


def assert_encodes_like_whole_texts(encoder: Encoder, texts: list[str | None]) -> None:
    expected = [
        encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    ids, counts = encoder.encode(pa.array(texts, pa.string()))
    assert counts.tolist() == list(map(len, expected))
    assert ids.tolist() == [
        token_id for token_ids in expected for token_id in token_ids
    ]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=8,
    )
)
def test_encodes_arbitrary_mix_of_case_punctuation_and_accents(encoder, texts):
    assert_encodes_like_whole_texts(encoder, texts)


def test_encodes_sample_documents(encoder, sample_dir):
    assert encoder.ignores_place_in_sentence
    assert_encodes_like_whole_texts(
        encoder, [row["text"] for row in read_rows(sample_dir, "documents")]
    )


def test_supports_cased_tokenizers_and_abbreviation_tokens(encoder):
    cased_tokenizer, abbreviation_tokenizer = (
        Tokenizer.from_str(encoder.definition) for _ in range(2)
    )
    cased_tokenizer.normalizer = None
    abbreviation_tokenizer.add_tokens(["approx."])
    for tokenizer in (cased_tokenizer, abbreviation_tokenizer):
        assert_encodes_like_whole_texts(
            Encoder(tokenizer.to_str()), ["The price is approx. ten, they say."]
        )
