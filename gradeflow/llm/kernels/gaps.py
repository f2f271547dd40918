"""Delta and variable-byte encoding of sorted integer lists to reduce shuffle size.

Each value is stored as its delta from the previous one, typically in one or two bytes. Each byte
holds seven bits, least significant group first, and the high bit marks a delta's last byte.
"""

import numpy as np
import pyarrow as pa

from gradeflow.llm.kernels.arrays import lengths_to_offsets, local_indices

_PAYLOAD_BITS = 7
_STOP_BIT = 1 << _PAYLOAD_BITS


def delta_encode(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each sequence as one binary value. Each must be non-negative and non-decreasing."""
    deltas = np.diff(values, prepend=0)
    sequence_starts = offsets[:-1][np.diff(offsets) > 0]
    deltas[sequence_starts] = values[sequence_starts]
    if deltas.min(initial=0) < 0:
        raise ValueError("only ascending numbers from 0 can be packed")
    widths = np.ones(len(deltas), np.int64)
    for shift in range(
        _PAYLOAD_BITS, int(deltas.max(initial=0)).bit_length(), _PAYLOAD_BITS
    ):
        widths += (deltas >> shift) > 0
    starts = lengths_to_offsets(widths)
    data = (
        np.repeat(deltas, widths) >> (_PAYLOAD_BITS * local_indices(starts))
    ).astype(np.uint8) % _STOP_BIT
    data[starts[1:] - 1] |= _STOP_BIT
    offsets_buffer = pa.array(starts[offsets], pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def delta_decode(encoded: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `delta_encode` into the original values and offsets."""
    sequences = encoded.to_pylist()
    data = np.frombuffer(b"".join(sequences), np.uint8)
    starts = np.append(0, np.flatnonzero(data >= _STOP_BIT) + 1)
    prefix_sums = lengths_to_offsets(
        (data % _STOP_BIT).astype(np.int64) << (_PAYLOAD_BITS * local_indices(starts))
    )[starts]
    offsets = np.searchsorted(
        starts, lengths_to_offsets(np.fromiter(map(len, sequences), np.int64))
    )
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets)),
        offsets,
    )
