"""Tokenize batches of texts and compute hashed n-gram keys."""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfwatch.llm.batches import hash_strings, run_starts, split_by_size, split_words
from shelfwatch.llm.bloom import mix64

# Sentinel keys that mark the start and end of a text.
START, END = np.uint64(2**62), np.uint64(2**63)
# Bounds memory use: processing takes up to 100 bytes per token, and the worker may also be holding a filter.
TOKENS_PER_STEP = 2**17


def is_unigram(keys: np.ndarray) -> np.ndarray:
    """Return a mask of the unigram keys. Unigram keys are even and higher-order n-gram keys are odd."""
    return keys & 1 == 0


class Tokens(NamedTuple):
    """Dictionary-encoded tokens: ``codes`` index into the distinct ``keys``, and ``counts`` holds tokens per text."""

    keys: np.ndarray
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Tokenize each text into ASCII-lowercased words, enclosed in start and end sentinels."""
        words = split_words(pc.ascii_lower(texts))
        keys = np.append(hash_strings(words.distinct) & ~np.uint64(1), [START, END])
        ends = np.cumsum(words.counts)
        sentinels = np.tile([len(keys) - 2, len(keys) - 1], len(texts))
        codes = np.insert(
            words.codes, np.column_stack([ends - words.counts, ends]).ravel(), sentinels
        )
        return cls(keys, codes, words.counts + 2)

    def steps(self) -> Iterator[tuple[slice, Self]]:
        """Yield ``(text slice, tokens)`` chunks of about ``TOKENS_PER_STEP`` tokens, without splitting any text."""
        offsets = np.append(0, np.cumsum(self.counts))
        for text_slice in split_by_size(self.counts, TOKENS_PER_STEP):
            codes = self.codes[offsets[text_slice.start] : offsets[text_slice.stop]]
            yield text_slice, self._replace(codes=codes, counts=self.counts[text_slice])

    def is_start(self) -> np.ndarray:
        return self.codes == len(self.keys) - 2

    def longer_grams(
        self, order: int, key_bits: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For n from 2 to ``order``, yield the key of the n-gram ending at each token and whether it is within one text."""
        unigrams = self.keys[self.codes]
        not_start = ~self.is_start()
        keys = unigrams
        valid = np.ones(len(unigrams), bool)
        for _ in range(order - 1):
            keys = mix64(np.roll(keys, 1)) + unigrams
            valid = np.roll(valid, 1) & not_start
            yield keys & (2**64 - 2 ** (64 - key_bits)) | 1, valid

    def tally(self, order: int, key_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct keys of all n-grams, and their counts."""
        unigram_counts = np.bincount(self.codes, minlength=len(self.keys))
        unigrams = self.keys[unigram_counts > 0]
        unigram_counts = unigram_counts[unigram_counts > 0]
        ngrams = (
            keys[valid]
            for _, chunk in self.steps()
            for keys, valid in chunk.longer_grams(order, key_bits)
        )
        keys = np.concatenate([unigrams, *ngrams])
        keys.sort()
        starts = run_starts(keys)
        keys, counts = keys[starts], np.diff(starts, append=len(keys))
        np.add.at(counts, np.searchsorted(keys, unigrams), unigram_counts - 1)
        return keys, counts
