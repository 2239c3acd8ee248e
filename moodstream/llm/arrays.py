"""NumPy helpers for ragged arrays, stored as flat values plus `offsets` that mark where each list starts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:], dtype=np.int64)
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_length_encode(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of a sorted array and their counts."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_boundary[1:-1])
    offsets = is_boundary.nonzero()[0]
    return sorted_values[offsets[:-1]], offsets[1:] - offsets[:-1]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array over the raw bytes of each list."""
    offsets_buffer = pa.py_buffer(offsets * values.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, offsets_buffer, pa.py_buffer(values)],
    )


def batch_by_size[T](
    items: Iterable[T], size_fn: Callable[[T], int], max_size: int
) -> Iterator[list[T]]:
    """Yield batches of consecutive items totalling at most `max_size`. An oversized item gets its own batch."""
    batch: list[T] = []
    batch_size = 0
    for item in items:
        if batch and batch_size + size_fn(item) > max_size:
            yield batch
            batch, batch_size = [], 0
        batch.append(item)
        batch_size += size_fn(item)
    if batch:
        yield batch
