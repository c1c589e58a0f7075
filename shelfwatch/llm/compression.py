"""Compress integer arrays to reduce shuffle size."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import zstandard


def pack(values: np.ndarray) -> bytes:
    """Downcast non-negative integers to the smallest dtype that fits, split them into byte planes and zstd-compress."""
    downcast = values.astype(np.min_scalar_type(values.max(initial=0)))
    byte_planes = downcast.view(np.uint8).reshape(-1, downcast.itemsize).T
    return bytes([downcast.itemsize]) + zstandard.compress(byte_planes.tobytes(), 1)


def unpack(packed: pa.BinaryScalar) -> np.ndarray:
    data = packed.as_py()
    byte_planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(
        data[0], -1
    )
    return np.frombuffer(byte_planes.T.tobytes(), f"u{data[0]}")


def unpack_all(column: Iterable[pa.BinaryScalar]) -> np.ndarray:
    """Decompress and concatenate one or more outputs of :func:`pack`."""
    return np.concatenate([unpack(packed) for packed in column])


def pack_keys(ascending: np.ndarray) -> bytes:
    """Delta-encode ascending keys before packing them, which improves compression."""
    return pack(np.diff(ascending, prepend=np.uint64(0)))


def unpack_keys(packed: pa.BinaryScalar) -> np.ndarray:
    return unpack(packed).cumsum(dtype=np.uint64)
