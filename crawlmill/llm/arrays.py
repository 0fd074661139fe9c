"""Ragged array helpers for tasks, including conversion between Arrow and flat numpy arrays."""

import ctypes
import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text is processed in slices of about this size to keep temporary arrays small.
SLICE_BYTES = 1 << 19

# The fractional part of the golden ratio in 64 bits, an odd multiplier with good hash dispersion.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def group_indices(counts: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def positions_in_group(counts: np.ndarray) -> np.ndarray:
    """Return the position of each element within its group."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into consecutive slices, each smaller than ``limit`` excluding its last row."""
    starts = np.flatnonzero(np.diff(counts_to_offsets(sizes)[:-1] // limit, prepend=-1))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def slice_by_bytes(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Apply `slice_by_size` to a string or binary column by byte length. Values are never split."""
    return slice_by_size(pc.binary_length(values).fill_null(0).to_numpy(), limit)


def to_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets of a string or binary column, treating nulls as empty."""
    values = values.cast(pa.binary())
    values = values.fill_null(b"") if values.null_count else values
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary column backed by ``data``. ``offsets`` are in elements, not bytes."""
    if data.nbytes >= 2**31:
        raise OverflowError("a binary column holds less than 2 GiB per batch")
    byte_offsets = pa.py_buffer(offsets.astype(np.int32, copy=False) * data.itemsize)
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(data)]
    )


def release_memory() -> None:
    """Release freed memory to the operating system.

    Workers are reused across tasks. Arrow and glibc each retain freed memory, so a worker would
    otherwise hold the sum of the peak allocations of different stages.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def find_sorted_indices(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in sorted ``keys``, or ``len(keys)`` if it is absent."""
    indices = np.searchsorted(keys, values)
    return (
        np.where(keys.take(indices, mode="clip") == values, indices, len(keys))
        if len(keys)
        else indices
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
