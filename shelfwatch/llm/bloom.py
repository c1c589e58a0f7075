"""A log-frequency Bloom filter (Talbot and Osborne, "Smoothed Bloom filter language models", 2007).

Each count is quantised to a level on a logarithmic scale, and its key is inserted once for every level up to that
one. A lookup probes successive levels until one is absent, so a count is never underestimated by more than
the quantisation error. Each filter uses the minimum size for the target false positive rate.
"""

import math
from itertools import accumulate
from typing import NamedTuple

import numpy as np

FALSE_POSITIVE_RATE = 1 / 128
BITS_PER_PROBE = round(-math.log2(FALSE_POSITIVE_RATE))
BITS_PER_ENTRY = BITS_PER_PROBE / math.log(2)

# The minimum count of each level (growing by a factor of 1.5), and the estimated count that each level represents.
LEVEL_LOWER_BOUNDS = np.array(
    list(accumulate(range(100), lambda bound, _: (3 * bound + 1) // 2, initial=1))
)
LEVEL_COUNTS = np.append(
    0, np.sqrt(LEVEL_LOWER_BOUNDS[:-1] * (LEVEL_LOWER_BOUNDS[1:] - 1.0))
)
MAX_LEVEL = len(LEVEL_COUNTS) - 1


def mix64(keys: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    keys = (keys ^ (keys >> 30)) * 0xBF58476D1CE4E5B9
    keys = (keys ^ (keys >> 27)) * 0x94D049BB133111EB
    return keys ^ (keys >> 31)


def scale_to_range(keys: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
    """Map keys to ``[0, sizes)`` using their high bits, which preserves their order."""
    return ((keys >> 32) * np.asarray(sizes, np.uint64) >> 32).view(np.int64)


# The SplitMix64 increment, and one odd multiplier per hash function, derived from the generator's first outputs.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_HASH_MULTIPLIERS = (
    mix64(np.arange(1, BITS_PER_PROBE + 1, dtype=np.uint64) * _GOLDEN_GAMMA) | 1
)


def _hash_entries(keys: np.ndarray, level: int) -> np.ndarray:
    return mix64(keys ^ (level * _GOLDEN_GAMMA % 2**64))


def quantise(counts: np.ndarray | int) -> np.ndarray:
    """Map each count to its log-scale level."""
    return np.searchsorted(LEVEL_LOWER_BOUNDS, counts, "right")


def build_filter_words(keys: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Build a filter sized for the given keys and levels, and return its bit array as 64-bit words."""
    bits = np.zeros(64 * (int(levels.sum() * BITS_PER_ENTRY) // 64 + 1), bool)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        hashes = _hash_entries(keys, level)
        for multiplier in _HASH_MULTIPLIERS:
            bits[scale_to_range(hashes * multiplier, len(bits))] = True
    return np.packbits(bits, bitorder="little").view(np.uint64)


class LogFrequencyFilter(NamedTuple):
    """A range-partitioned filter: one Bloom filter per equal-width key range, concatenated in ``words``.

    A shard of a larger filter omits the first ``n_before`` and last ``n_after`` ranges and holds no keys from them.
    """

    words: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    n_before: int = 0
    n_after: int = 0

    @property
    def n_ranges(self) -> int:
        return self.n_before + len(self.sizes) + self.n_after

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's level, or 0 if it is absent. False positives can raise a level but never lower it."""
        key_levels, active_indices, filter_bytes = (
            np.zeros(len(keys), np.uint8),
            np.arange(len(keys)),
            self.words.view(np.uint8),
        )
        range_indices = scale_to_range(keys, self.n_ranges) - self.n_before
        byte_offsets, n_bits = (
            8 * self.starts[range_indices],
            64 * self.sizes[range_indices],
        )
        for level in range(1, MAX_LEVEL + 1):
            if not len(active_indices):
                break
            bit_indices = scale_to_range(
                _HASH_MULTIPLIERS[:, None] * _hash_entries(keys, level), n_bits
            )
            probed = filter_bytes.take(byte_offsets + (bit_indices >> 3)) >> (
                bit_indices.astype(np.uint8) & 7
            )
            hits = np.flatnonzero(np.bitwise_and.reduce(probed, initial=1))
            keys, active_indices, byte_offsets, n_bits = (
                values[hits] for values in (keys, active_indices, byte_offsets, n_bits)
            )
            key_levels[active_indices] = level
        return key_levels
