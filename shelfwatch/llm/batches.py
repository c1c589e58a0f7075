"""Helpers for tasks that process text in Arrow record batches."""

import pickle
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

SLICE_BYTES = 2 * 2**20


class Words(NamedTuple):
    """Dictionary-encoded words: ``codes`` index into ``distinct``, and ``counts`` is the number of words per text."""

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray


class _CloudpickleWrapper(NamedTuple):
    value: object

    def __reduce_ex__(self, protocol: int) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object using cloudpickle, so that its classes don't need to be installed on the executors."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


def mmap_broadcast(broadcast_var: Broadcast, n_bytes: int) -> np.ndarray:
    """Memory-map broadcast bytes so that all Python workers on an executor share a single copy.

    Falls back to a per-worker copy if the executor has no broadcast file to map, e.g. when encryption is enabled.
    """
    trailer = pickle.MEMOIZE + pickle.STOP
    if path := getattr(broadcast_var, "_path", None):
        pickled = np.asarray(np.memmap(path, mode="r"))
        if pickled[-len(trailer) :].tobytes() == trailer:
            return pickled[-len(trailer) - n_bytes : -len(trailer)]
    return np.frombuffer(broadcast_var.value, np.uint8)


def split_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield contiguous slices whose sizes sum to approximately ``target_size``."""
    for start, end in pairwise(
        [*run_starts(np.cumsum(sizes, dtype=np.int64) // target_size), len(sizes)]
    ):
        yield slice(start, end)


def slice_batches(
    batches: Iterable[pa.RecordBatch], n_bytes: int = SLICE_BYTES, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with up to about ``n_bytes`` of data in ``column`` to bound task memory."""
    for batch in batches:
        yield from (
            batch[rows]
            for rows in split_by_size(
                pc.binary_length(batch[column]).fill_null(0).to_numpy(), n_bytes
            )
        )


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], n_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Like :func:`slice_batches`, but also coalesce small batches so that all but the last have about ``n_bytes``."""
    pending, pending_bytes = [], 0
    for batch in slice_batches(batches, n_bytes // 8):
        pending.append(batch)
        if (pending_bytes := pending_bytes + batch.nbytes) >= n_bytes:
            yield pa.concat_batches(pending)
            pending, pending_bytes = [], 0
    if pending:
        yield pa.concat_batches(pending)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous data buffer and zero-based offsets of an array of non-null strings."""
    binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow string array from a data buffer and offsets."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace and dictionary-encode the words. Null texts have no words."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    is_non_empty = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    counts = segment_sums(
        is_non_empty.astype(np.int64), token_lists.value_lengths().to_numpy()
    )
    return Words(encoded.dictionary, encoded.indices.to_numpy()[is_non_empty], counts)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the unsigned 64-bit XXH3 hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of the given lengths. Empty segments sum to 0."""
    sums = np.zeros(len(lengths), values.dtype)
    is_non_empty = lengths > 0
    sums[is_non_empty] = np.add.reduceat(
        values, (np.cumsum(lengths) - lengths)[is_non_empty]
    )
    return sums


def stretches(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges with the given starts and lengths."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, missing: int = 0
) -> np.ndarray:
    """Look up the value for each query key by binary search in ascending ``keys``, defaulting to ``missing``."""
    if not len(keys):
        return np.full(len(query_keys), missing, values.dtype)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], missing)
