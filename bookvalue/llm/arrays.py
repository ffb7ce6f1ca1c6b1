"""NumPy helpers for ragged arrays: many short sequences stored as flat values plus offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike

# 2**64 divided by the golden ratio: an odd multiplier with well-distributed bits.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of 64-bit values."""
    mixed = values + GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def generate_salts(seed: int, count: int) -> np.ndarray:
    """Generate ``count`` pseudo-random 64-bit salts that depend only on the seed."""
    base = mix64(np.array([seed % 2**64], np.uint64))
    return mix64(base + np.arange(count, dtype=np.uint64))


def sizes_to_bounds(sizes: ArrayLike) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def bounds_to_sequence_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the sequence index of every element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def sequence_ids_at(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the sequence index of the element at each of the given positions."""
    return np.searchsorted(bounds, positions, side="right") - 1


def concat_ranges(starts: ArrayLike, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start .. start + size - 1``."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of equal rows."""
    return np.append(np.flatnonzero(is_run_start(*columns)), len(columns[0]))


def find_consecutive_runs(
    positions: np.ndarray, *groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last row index of each run of consecutive positions within a group."""
    bounds = run_bounds(positions - np.arange(len(positions)), *groups)
    return bounds[:-1], bounds[1:] - 1


def interval_coverage(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Count the half-open intervals that cover each position below ``size``."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size])


def chunk_by_size(sizes: ArrayLike, limit: int) -> Iterator[slice]:
    """Split items into slices whose total size exceeds ``limit`` by less than their last item."""
    bounds = run_bounds(sizes_to_bounds(sizes)[:-1] // limit).tolist()
    return (slice(start, end) for start, end in zip(bounds, bounds[1:]))


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 at each offset from 0 to ``len(data)``, zero-padded."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


def to_list_column(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list column with one list per sequence."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_binary_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary column with the raw bytes of each sequence."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values.tobytes())]
    )


def from_binary_column(
    column: pa.Array | pa.ChunkedArray, dtype: type | str
) -> tuple[np.ndarray, ...]:
    """Decode a column built by :func:`to_binary_column` into its values and bounds."""
    column = column.cast(pa.large_binary())
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize
