"""Conversions between Arrow batches and flat NumPy arrays.

Variable-length sequences are stored as one flat array plus ``offsets`` (also called ``bounds``):
sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

_BATCH_BYTES = 4 << 20


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash, to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def local_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each value within its sequence."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_start)


def window_start_mask(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the start positions where ``width`` values fit within the sequence."""
    lengths = np.diff(offsets)
    window_counts = np.maximum(lengths - width + 1, 0)
    run_lengths = np.column_stack([window_counts, lengths - window_counts]).ravel()
    return np.repeat(np.tile([True, False], len(lengths)), run_lengths)


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list column with one list per sequence."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a numeric Arrow list column into values and offsets, treating null lists as empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def to_matrix(
    lists: pa.Array | pa.ChunkedArray, filler: float, min_width: int = 1
) -> np.ndarray:
    """Convert an Arrow list column to a matrix, right-padding short rows with ``filler``."""
    values, offsets = from_lists(lists)
    lengths = np.diff(offsets)
    matrix = np.full(
        (len(lengths), lengths.max(initial=min_width)), filler, values.dtype
    )
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def iter_tuple_lists(lists: pa.Array) -> Iterator[list[tuple]]:
    """Yield each Arrow list of numeric structs as a list of tuples, treating null lists as empty."""
    fields = [
        field.to_numpy(zero_copy_only=False) for field in lists.flatten().flatten()
    ]
    for start, end in pairwise(
        lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy()).tolist()
    ):
        yield list(zip(*(field[start:end].tolist() for field in fields), strict=True))


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group tuples into Arrow batches of a few megabytes, sized by bytes rather than row count."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += sum(map(sys.getsizeof, row))
        if buffered_bytes >= _BATCH_BYTES:
            yield _to_record_batch(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _to_record_batch(buffer, schema)


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(list(map(list, zip(*rows, strict=True))), schema)
