"""Encode the same bytes with two tokenizers and align their tokens into groups."""

import re
from collections.abc import Sequence
from functools import cached_property
from itertools import chain
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfwatch.functions.text import WHITE_SPACE
from shelfwatch.llm.batches import (
    Words,
    strings_from_buffer,
    run_starts,
    segment_sums,
    stretches,
    text_bytes,
)
from shelfwatch.llm.tokens import ID_TYPE, WordCache, encode_words

SPACE_MARKER = "\u2581"
_DELIMITERS = (",", "|", ";", "")


def _build_word_end_table() -> np.ndarray:
    """Build a lookup table from a text's last two bytes to whether its last character is definitely not whitespace."""
    is_word_end = np.ones((256, 256), bool)
    is_word_end[:, : ord("!")] = False
    for encoded in (
        character.encode() for character in WHITE_SPACE if not character.isascii()
    ):
        is_word_end[encoded[-2], encoded[-1]] = False
    return is_word_end


_WORD_END_TABLE = _build_word_end_table()


def _concat_tokens(vocab: pa.Array, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Concatenate the ``vocab`` entries for each segment of ``ids``, with segment lengths given by ``counts``."""
    data, offsets = text_bytes(vocab.take(ids))
    return strings_from_buffer(data, offsets[np.append(0, np.cumsum(counts))])


class CachedTokenizer:
    """Base class for a tokenizer that is loaded once per worker and caches the token ids of each word."""

    def __init__(self, definition: bytes):
        self.definition = definition
        self.memory = WordCache()

    @cached_property
    def spellings(self) -> pa.Array:
        return pa.array(self.spell(), pa.large_binary())

    @cached_property
    def lengths(self) -> np.ndarray:
        return pc.binary_length(self.spellings).to_numpy()

    def spell(self) -> list[bytes]:
        """Return the decoded bytes of each token id."""
        raise NotImplementedError

    def tokenize(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of space-prefixed words and the token count per word."""
        raise NotImplementedError

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and the token count per text. Words that don't round-trip produce no tokens."""

        def tokenize_lossless(
            uncached_words: pa.Array,
        ) -> tuple[np.ndarray, np.ndarray]:
            ids, counts = self.tokenize(uncached_words.to_numpy(zero_copy_only=False))
            round_trips = pc.equal(
                _concat_tokens(self.spellings, ids, counts), uncached_words
            ).to_numpy(zero_copy_only=False)
            return ids[np.repeat(round_trips, counts)], counts * round_trips

        return self.memory.encode(words, tokenize_lossless)


class ByteLevelTokenizer(CachedTokenizer):
    """A byte-level tokenizer in the format of the ``tokenizers`` library."""

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer

    @cached_property
    def cuts_at_spaces(self) -> bool:
        pre_tokenizer = self.tokenizer.pre_tokenizer
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        is_plain = self.tokenizer.normalizer is None and all(
            token.special for token in added_tokens
        )
        return is_plain and getattr(pre_tokenizer, "use_regex", False)

    def spell(self) -> list[bytes]:
        """Decode the vocabulary, which stores printable bytes as Latin-1 and the others, in order, from U+0100."""
        unprintable_bytes = (
            byte
            for byte in range(256)
            if byte == ord(" ") or not chr(byte).isprintable()
        )
        byte_decoder = dict(enumerate(unprintable_bytes, 256))
        tokens = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        return [
            (token or "").translate(byte_decoder).encode("latin-1", "replace")
            for token in tokens
        ]

    def tokenize(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        return encode_words(self.tokenizer, words)


class SentencePieceTokenizer(CachedTokenizer):
    """A SentencePiece model, which automatically prepends a space to every text."""

    @cached_property
    def model(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.definition)

    @cached_property
    def cuts_at_spaces(self) -> bool:
        return not any(
            re.search(b"[^ ] ", token_bytes)
            for token_bytes in self.spellings.to_pylist()
        )

    def spell(self) -> list[bytes]:
        pieces = enumerate(map(self.model.id_to_piece, range(self.model.vocab_size())))
        return [
            (
                bytes.fromhex(piece[3:-1])
                if self.model.is_byte(token_id)
                else piece.replace(SPACE_MARKER, " ").encode()
            )
            for token_id, piece in pieces
        ]

    def tokenize(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = (
            self.model.encode([word[1:] for word in words], num_threads=1)
            if len(words)
            else []
        )
        return np.fromiter(chain.from_iterable(encoded), ID_TYPE), np.fromiter(
            map(len, encoded), np.int64
        )


def split_space_prefixed_words(texts: pa.Array, split_on_spaces: bool) -> Words:
    """Split empty or space-prefixed texts before each space that follows a word, if ``split_on_spaces`` is set.

    Neither tokenizer has tokens that span such a boundary, so each distinct word only needs to be encoded once.
    """
    data, text_offsets = text_bytes(texts)
    is_word_start = np.zeros(len(data) + 1, bool)
    if split_on_spaces:
        spaces = np.flatnonzero(data == ord(" "))
        is_word_start[spaces] = _WORD_END_TABLE[data[spaces - 2], data[spaces - 1]]
        # Don't split off a trailing space: SentencePiece would treat it as an empty text.
        is_word_start[text_offsets - 1] = False
    is_word_start[text_offsets] = True
    word_offsets = np.flatnonzero(is_word_start)
    words = strings_from_buffer(data, word_offsets).dictionary_encode()
    return Words(
        words.dictionary,
        words.indices.to_numpy(),
        np.diff(np.searchsorted(word_offsets, text_offsets)),
    )


class GroupedTokens(NamedTuple):
    """One tokenizer's token ids for a batch of texts, with token counts per text and per group."""

    ids: np.ndarray
    per_text: np.ndarray
    per_group: np.ndarray

    def folded(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the group index, token id and count of each distinct token in each group."""
        keys = np.sort(
            np.repeat(np.arange(len(self.per_group)) << 32, self.per_group) | self.ids
        )
        starts = run_starts(keys)
        return (
            keys[starts] >> 32,
            keys[starts] & 2**32 - 1,
            np.diff(starts, append=len(keys)),
        )


class AlignedTokens(NamedTuple):
    """Both tokenizers' tokens for a batch of texts, with the number of alignment groups per text."""

    a: GroupedTokens
    b: GroupedTokens
    n_groups: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        tokenizers: tuple[ByteLevelTokenizer, SentencePieceTokenizer],
    ) -> Self:
        """Group tokens at shared token boundaries. Texts that either tokenizer can't round-trip have no tokens."""
        words, (_, offsets) = split_space_prefixed_words(
            texts, all(tok.cuts_at_spaces for tok in tokenizers)
        ), text_bytes(texts)
        encoded = [(tok, *tok.encode(words)) for tok in tokenizers]
        round_trips = [
            segment_sums(tok.lengths[ids], counts) == np.diff(offsets)
            for tok, ids, counts in encoded
        ]
        is_valid = np.logical_and(*round_trips)
        valid_encoded = [
            (tok, ids[np.repeat(is_valid, counts)], counts * is_valid)
            for tok, ids, counts in encoded
        ]
        token_ends = [np.cumsum(tok.lengths[ids]) for tok, ids, _ in valid_encoded]
        boundary_counts = np.zeros(offsets[-1] + 1, np.uint8)
        for ends in token_ends:
            boundary_counts[ends] += 1
        a, b = (
            GroupedTokens(
                ids,
                counts,
                np.diff(np.flatnonzero(boundary_counts[ends] == 2), prepend=-1),
            )
            for (_, ids, counts), ends in zip(valid_encoded, token_ends, strict=True)
        )
        return cls(
            a,
            b,
            np.diff(
                np.searchsorted(np.cumsum(a.per_group), np.cumsum(a.per_text), "right"),
                prepend=0,
            ),
        )

    def n_links(self) -> np.ndarray:
        return segment_sums(self.a.per_group * self.b.per_group, self.n_groups)

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, both token ids and the link count of each distinct token pair in each group.

        A long run of one syllable can form a single group, so counts are multiplied instead of enumerating every pair.
        """
        (groups_a, ids_a, counts_a), (groups_b, ids_b, counts_b) = (
            self.a.folded(),
            self.b.folded(),
        )
        starts = run_starts(groups_b)
        n_matches = np.diff(starts, append=len(groups_b))[groups_a]
        left = np.repeat(np.arange(len(groups_a)), n_matches)
        right = stretches(starts[groups_a], n_matches)
        text_indices = np.repeat(np.arange(len(self.n_groups)), self.n_groups)[groups_a]
        return (
            text_indices[left],
            ids_a[left],
            ids_b[right],
            counts_a[left] * counts_b[right],
        )

    def written(self, number_strings: pa.Array) -> pa.Array:
        """Serialise each text's groups as ``a1,a2|b1;a3|b2,b3``, using the output of :func:`build_number_strings`."""
        sizes = np.column_stack([self.a.per_group, self.b.per_group]).ravel()
        is_b = np.repeat(np.arange(len(sizes)) % 2 == 1, sizes)
        per_text = self.a.per_text + self.b.per_text
        delimiters = np.full(len(is_b), _DELIMITERS.index(","), ID_TYPE)
        last_indices = np.cumsum(sizes) - 1
        delimiters[last_indices[0::2]], delimiters[last_indices[1::2]] = (
            _DELIMITERS.index("|"),
            _DELIMITERS.index(";"),
        )
        delimiters[np.cumsum(per_text)[per_text > 0] - 1] = _DELIMITERS.index("")
        ids = np.empty(len(is_b), ID_TYPE)
        ids[~is_b], ids[is_b] = self.a.ids, self.b.ids
        return _concat_tokens(
            number_strings, ids * len(_DELIMITERS) + delimiters, per_text
        )


def build_number_strings(limit: int) -> pa.Array:
    """Return the decimal string of every number below ``limit``, once with each trailing delimiter."""
    return pa.array(
        (
            f"{number}{delimiter}"
            for number in range(limit)
            for delimiter in _DELIMITERS
        ),
        pa.large_string(),
    )
