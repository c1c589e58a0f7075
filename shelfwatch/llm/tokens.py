"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, partial
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from shelfwatch.llm.batches import (
    Words,
    broadcast,
    hash_strings,
    lookup_sorted,
    segment_sums,
    split_words,
    stretches,
    slice_batches,
)
from shelfwatch.llm.documents import schema_with_doc_id

ID_TYPE = np.dtype("<u4")
# Cache capacity per worker, counted as words plus token ids.
MAX_CACHE_SIZE = 5_000_000
WORDS_PER_CALL = 256

# A tokenizer ignores whitespace if encoding this text whole and word by word gives the same ids.
_WHITESPACE_PROBE = " It's  one,\ttwo\n\nthree\r\n4 5\v é\f. "
_SENTENCE_PROBE = "The cat's asleep. It's Anna's, isn't it. Yes, in the U.S. at 4.30 p.m., e.g. McCoy said so... Zqx."


def _split_case_and_punctuation(words: pa.Array) -> Words:
    """Lowercase each word's leading capital and split off a trailing period or comma as a separate part.

    Both apply only next to a letter from a to z, so accented letters, numbers and punctuation runs stay intact.
    """
    _, offsets_buffer, data_buffer = words.cast(pa.large_string()).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(words) + 1)
    data = np.append(
        np.frombuffer(data_buffer, np.uint8, offsets[-1]), np.zeros(2, np.uint8)
    )
    starts = offsets[:-1]
    ends = offsets[1:]
    has_multiple_bytes = np.diff(offsets) > 1

    def in_range(positions: np.ndarray, first: str, last: str) -> np.ndarray:
        return (
            has_multiple_bytes
            & (data[positions] >= ord(first))
            & (data[positions] <= ord(last))
        )

    data[starts[in_range(starts, "A", "Z") & in_range(starts + 1, "a", "z")]] += ord(
        "a"
    ) - ord("A")
    has_trailing_punct = np.isin(data[ends - 1], list(b".,")) & in_range(
        ends - 2, "a", "z"
    )
    part_offsets = np.insert(
        offsets, np.flatnonzero(has_trailing_punct) + 1, ends[has_trailing_punct] - 1
    )
    parts = pa.LargeStringArray.from_buffers(
        len(part_offsets) - 1, pa.py_buffer(part_offsets), pa.py_buffer(data)
    ).dictionary_encode()
    return Words(parts.dictionary, parts.indices.to_numpy(), 1 + has_trailing_punct)


def _gather_token_ids(
    ids: np.ndarray, sizes: np.ndarray, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the token ids and token counts of the distinct words into those of the full texts."""
    lengths = sizes[words.codes]
    return ids[
        stretches((np.cumsum(sizes) - sizes)[words.codes], lengths)
    ], segment_sums(lengths, words.counts)


class WordCache:
    """Cache of token ids keyed by word hash and stored in flat arrays.

    Common words appear early, so there is no eviction: a full cache stops accepting entries.
    """

    def __init__(self):
        self.keys = np.zeros(0, np.uint64)
        self.numbers = np.zeros(0, np.int32)
        self.ids = np.zeros(0, ID_TYPE)
        self.ends = np.zeros(1, np.int32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the entry index for each key, or -1 on a cache miss."""
        return lookup_sorted(self.keys, self.numbers, keys, missing=-1)

    def recall(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = self.ends[indices + 1] - self.ends[indices]
        return self.ids[stretches(self.ends[indices], sizes)], sizes

    def learn(
        self, sorted_keys: np.ndarray, ids: np.ndarray, sizes: np.ndarray
    ) -> None:
        if len(self.ids) + len(ids) + len(self.keys) <= MAX_CACHE_SIZE:
            positions = np.searchsorted(self.keys, sorted_keys)
            self.numbers = np.insert(
                self.numbers, positions, len(self.keys) + np.arange(len(sizes))
            )
            self.keys = np.insert(self.keys, positions, sorted_keys)
            self.ends = np.concatenate(
                [self.ends, len(self.ids) + np.cumsum(sizes)], dtype=np.int32
            )
            self.ids = np.concatenate([self.ids, ids])

    def encode(
        self, words: Words, encode_uncached: Callable[[pa.Array], tuple]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text, encoding only uncached words."""
        keys = hash_strings(words.distinct)
        sort_order = np.argsort(keys)
        indices = self.find(keys[sort_order])
        hits = sort_order[indices >= 0]
        misses = sort_order[indices < 0]
        encoded_misses = encode_uncached(words.distinct.take(misses))
        self.learn(keys[misses], *encoded_misses)

        ids, sizes = map(
            np.concatenate,
            zip(self.recall(indices[indices >= 0]), encoded_misses, strict=True),
        )
        code_mapping = np.empty(len(keys), np.int32)
        code_mapping[np.concatenate([hits, misses])] = np.arange(len(keys))
        return _gather_token_ids(
            ids, sizes, words._replace(codes=code_mapping[words.codes])
        )


def encode_words(
    tokenizer: Tokenizer, words: Iterable[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Encode each word independently and return the concatenated token ids and the token count per word."""
    ids = [np.zeros(0, ID_TYPE)]
    sizes = [np.zeros(0, int)]
    for batch in batched(words, WORDS_PER_CALL):
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids.append(np.array(encoding.ids, ID_TYPE))
        sizes.append(
            np.bincount(np.array(encoding.word_ids, int), minlength=len(batch))
        )
    return np.concatenate(ids), np.concatenate(sizes)


class Encoder:
    """Wrapper around a serialized ``tokenizers`` tokenizer, loaded once per Python worker.

    If the tokenizer ignores whitespace, a word's ids don't depend on its neighbours. Each distinct word is then
    encoded once and cached, which is many times faster than encoding whole texts. If it also lowercases and
    splits off punctuation, a word shares one cache entry across the start, middle and end of a sentence.
    """

    def __init__(self, tokenizer_json: str):
        self.definition = tokenizer_json
        self.memory = WordCache()

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def drops_white_space(self) -> bool:
        return np.array_equal(
            self._encode_text(_WHITESPACE_PROBE),
            self._encode_words(_WHITESPACE_PROBE.split())[0],
        )

    @cached_property
    def ignores_place_in_sentence(self) -> bool:
        words = [
            *_SENTENCE_PROBE.split(),
            *(
                token.content
                for token in self.tokenizer.get_added_tokens_decoder().values()
            ),
        ]
        parts = _split_case_and_punctuation(pa.array(words))
        normalised = parts.distinct.take(parts.codes).to_pylist()
        return np.array_equal(
            self._encode_words(words)[0], self._encode_words(normalised)[0]
        )

    def _encode_text(self, text: str) -> np.ndarray:
        return np.array(
            self.tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
        )

    def _encode_words(self, words: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        return encode_words(self.tokenizer, words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text. Null texts are treated as empty."""
        if not self.drops_white_space:
            encoded = [self._encode_text(text or "") for text in texts.to_pylist()]
            return np.concatenate(encoded), np.array(list(map(len, encoded)))
        words = split_words(texts)
        if self.ignores_place_in_sentence:
            return _gather_token_ids(
                *self._encode_by_word(_split_case_and_punctuation(words.distinct)),
                words,
            )
        return self._encode_by_word(words)

    def _encode_by_word(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        return self.memory.encode(
            words,
            lambda uncached: self._encode_words(
                uncached.to_numpy(zero_copy_only=False)
            ),
        )


def _tokenize_batches(
    encoder: Broadcast, end_id: int, max_length: int, batches: Iterator[pa.RecordBatch]
):
    for batch in slice_batches(batches):
        ids, counts = encoder.value.encode(batch["text"])
        ids, doc_tokens = np.insert(ids, np.cumsum(counts), end_id), counts + 1
        n_pieces = -(-doc_tokens // max_length)
        doc_index = np.repeat(np.arange(len(batch)), n_pieces)
        start = stretches(np.zeros(len(batch), np.int64), n_pieces) * max_length
        length = np.minimum(doc_tokens[doc_index] - start, max_length)
        packed_ids = pa.array(
            [
                ids[begin:end].tobytes()
                for begin, end in pairwise([0, *np.cumsum(length)])
            ],
            pa.binary(),
        )
        columns = {
            "start": start,
            "length": length,
            "doc_tokens": doc_tokens[doc_index],
            "ids": packed_ids,
        }
        yield pa.record_batch({"doc_id": batch["doc_id"].take(doc_index), **columns})


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str | Path, end_id: int, max_length: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the result into pieces of at most ``max_length`` tokens.

    Each output row has the ``doc_id``, the piece's ``start`` and ``length``, the document's token count
    ``doc_tokens``, and the piece's ``ids`` packed as little-endian uint32. A null or empty text yields one piece
    containing only ``end_id``, long texts are never truncated, and an empty input yields no rows. Duplicate rows and
    null ids are encoded like any others, and extra columns are ignored. The tokenizer is broadcast to the executors,
    so its file only needs to exist on the driver.
    """
    encoder = broadcast(
        docs.sparkSession, Encoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    )
    schema = schema_with_doc_id(
        docs, "start bigint, length bigint, doc_tokens bigint, ids binary"
    )
    return docs.select("doc_id", "text").mapInArrow(
        partial(_tokenize_batches, encoder, end_id, max_length), schema
    )
