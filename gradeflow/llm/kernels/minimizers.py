"""Minimizer-based anchoring of sliding windows (Schleimer, Wilkerson and Aiken, 2003).

A window's anchor is its n-gram with the lowest hash, the leftmost on a tie. Identical windows have
the same anchor at the same offset, and adjacent windows usually share an anchor.
"""

from collections.abc import Iterator

import numpy as np

from gradeflow.llm.kernels.arrays import mix64, run_starts

MAX_WINDOW = 1 << 16

_HASH_BASE = 0x9E3779B97F4A7C15
_WINDOW_BATCH_SIZE = 1 << 19
_POSITION_MASK = np.uint64((1 << 20) - 1)


class Segmenter:
    """Groups sliding windows of ``window`` units into segments that share a ``gram``-unit anchor."""

    def __init__(self, window: int, gram: int) -> None:
        self._window, self._gram = window, gram
        self._powers, self._inverse_powers = (
            np.cumprod(np.full(_WINDOW_BATCH_SIZE + window, base, np.uint64))
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
        )

    def segments(
        self, units: np.ndarray, wanted: np.ndarray
    ) -> Iterator[dict[str, np.ndarray]]:
        """Yield columnar batches of segments for the windows that start where ``wanted`` is true.

        A segment is ``count`` consecutive windows starting at ``first``. They share the ``anchor``
        that starts ``offset`` units after ``first``, and ``content`` is a hash of all their units.
        Consecutive identical segments, as in periodic text, are run-length encoded as ``repeats``.
        """
        for start in range(0, len(units) - self._window + 1, _WINDOW_BATCH_SIZE):
            chunk = units[start : start + _WINDOW_BATCH_SIZE + self._window - 1]
            columns = self._segments(
                chunk, wanted[start : start + len(chunk) - self._window + 1]
            )
            yield columns | {"first": columns["first"] + start}

    def _segments(self, units: np.ndarray, wanted: np.ndarray) -> dict[str, np.ndarray]:
        prefix_sums = np.zeros(len(units) + 1, np.uint64)
        np.cumsum(units * self._powers[: len(units)], out=prefix_sums[1:])
        gram_hashes = prefix_sums[self._gram :] - prefix_sums[: -self._gram]
        gram_hashes *= self._inverse_powers[: len(gram_hashes)]

        keys = gram_hashes & ~_POSITION_MASK | np.arange(
            len(gram_hashes), dtype=np.uint64
        )
        minimizers = _sliding_minimum(keys, self._window - self._gram + 1)
        anchor_positions = np.where(
            wanted, (minimizers & _POSITION_MASK).view(np.int64), -1
        )
        starts = run_starts(anchor_positions)
        counts = np.diff(starts, append=len(anchor_positions))
        starts, counts = starts[wanted[starts]], counts[wanted[starts]]

        ends = starts + counts + self._window - 1
        content_hashes = mix64(
            (prefix_sums[ends] - prefix_sums[starts]) * self._inverse_powers[starts]
        )
        skipped_windows = starts + counts - np.cumsum(counts)
        rows = run_starts(content_hashes, skipped_windows)
        starts, repeats = starts[rows], np.diff(rows, append=len(starts))
        return {
            "anchor": gram_hashes[anchor_positions[starts]].view(np.int64),
            "content": content_hashes[rows].view(np.int64),
            "first": starts,
            "count": counts[rows],
            "offset": anchor_positions[starts] - starts,
            "repeats": repeats,
        }


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
