"""Exact top-k retrieval by branch and bound over document intervals, using range maximum queries.

The sum of each term's maximum impact within an interval is an upper bound on its documents' scores.
The search selects the intervals with the highest bounds, scores the document with the largest
weighted impact (the pivot), and continues with the subintervals on either side of it, until no
bound can beat the k-th best score.
"""

import numpy as np

from gradeflow.llm.kernels.arrays import parent_indices
from gradeflow.llm.kernels.postings import MAX_DOCUMENTS, DOC_INDEX_BITS

IMPACT_BITS = 20

# Each iteration splits the top half of the pending intervals, but at least this many.
_MIN_INTERVALS = 64
# Cap on range queries per iteration, regardless of query length.
_MAX_CELLS = 1 << 18
# The multiplier is odd, so it permutes the 16-bit document indices.
_HASH_MULTIPLIER = 40503
_START, _END, _BOUND, _PIVOT = range(4)


class ImpactLists:
    """Posting lists with sparse tables for constant-time range maximum queries.

    List ``i`` holds the ascending document indices ``places[offsets[i]:offsets[i + 1]]`` and their
    ``impacts``. The tables store ranks within each list. Ties in impact are broken by a hash of the
    document index, so a run of duplicates is split near its middle, not one document at a time.
    """

    def __init__(
        self, places: np.ndarray, impacts: np.ndarray, offsets: np.ndarray
    ) -> None:
        list_ids = parent_indices(offsets)
        places = places.astype(np.int64)
        self._firsts = offsets[:-1]
        self._impacts = np.append(impacts, 0)
        self._keys = np.append(
            list_ids << DOC_INDEX_BITS | places, np.iinfo(np.int64).max
        )
        tie_breakers = places * _HASH_MULTIPLIER & MAX_DOCUMENTS
        by_rank = np.argsort(
            (list_ids << IMPACT_BITS | impacts) << DOC_INDEX_BITS | tie_breakers
        )
        self._ranked_impacts = impacts[by_rank]
        self._ranked_places = places[by_rank]

        max_length = int(np.diff(offsets).max())
        self._table = np.zeros((max_length.bit_length(), len(places) + 1), np.uint16)
        self._table[0, by_rank] = np.arange(len(places)) - offsets[list_ids]
        for level in range(1, len(self._table)):
            prev_level = self._table[level - 1]
            half = 1 << level - 1
            np.maximum(
                prev_level[:-half], prev_level[half:], out=self._table[level, :-half]
            )
        levels = np.log2(np.maximum(np.arange(max_length + 1), 1)).astype(np.int64)
        # Indexed by range length: the level's offset in the flat table, and that minus its span.
        self._from_start = levels * self._table.shape[1]
        self._from_end = self._from_start - (1 << levels)

    def seek(self, list_ids: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Return the position of each list's first posting at or after each document index."""
        return np.searchsorted(self._keys, list_ids[:, None] << DOC_INDEX_BITS | places)

    def impacts_at(
        self, list_ids: np.ndarray, places: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return each document's impact, or 0 if absent, using the ``positions`` from `seek`."""
        return self._impacts[positions] * (
            self._keys[positions] == list_ids[:, None] << DOC_INDEX_BITS | places
        )

    def maxima(
        self,
        list_ids: np.ndarray,
        weights: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sum of weighted maxima and the pivot document per column of posting ranges."""
        lengths, table = high - low, self._table.ravel()
        left_max = table[low + self._from_start[lengths]]
        right_max = table[high + self._from_end[lengths]]
        is_nonempty = lengths > 0
        max_ranks = (
            np.maximum(left_max, right_max) + self._firsts[list_ids, None]
        ) * is_nonempty
        weighted_impacts = (
            self._ranked_impacts[max_ranks] * is_nonempty * weights[:, None]
        )
        pivot_ranks = max_ranks[
            weighted_impacts.argmax(axis=0), np.arange(max_ranks.shape[1])
        ]
        return weighted_impacts.sum(axis=0), self._ranked_places[pivot_ranks]


def find_top_k_documents(
    index: ImpactLists,
    list_ids: np.ndarray,
    weights: np.ndarray,
    k: int,
    min_score: int = 1,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and scores of the top ``k`` documents scoring at least ``min_score``.

    A score is the weighted sum of the document's impacts in the posting lists ``list_ids``.
    ``weights`` must be positive. Ties go to the lower document index.
    """
    doc_indices = scores = np.empty(0, np.int64)
    full_range = index.seek(list_ids, np.array([0, MAX_DOCUMENTS]))
    upper_bound, pivot = index.maxima(
        list_ids, weights, full_range[:, :1], full_range[:, 1:]
    )
    intervals = np.array([[0], [MAX_DOCUMENTS], upper_bound, pivot])
    max_batch_size = max(_MAX_CELLS // len(list_ids), 1)
    while True:
        threshold, last_doc = (
            (scores[-1], doc_indices[-1])
            if len(scores) == k
            else (min_score, MAX_DOCUMENTS)
        )
        can_win_tie = intervals[_START] < last_doc
        intervals = intervals[:, intervals[_BOUND] + can_win_tie > threshold]
        if not intervals.size:
            return doc_indices, scores
        batch_size = min(max(intervals.shape[1] // 2, _MIN_INTERVALS), max_batch_size)
        order = np.argsort(-intervals[_BOUND])
        batch = intervals[:, order[:batch_size]]
        intervals = intervals[:, order[batch_size:]]
        batch = batch[:, np.argsort(batch[_START])]
        pivot_scores, subintervals = _split_intervals(index, list_ids, weights, batch)
        intervals = np.hstack([intervals, subintervals])
        if (is_candidate := pivot_scores >= threshold).any():
            doc_indices = np.append(doc_indices, batch[_PIVOT, is_candidate])
            scores = np.append(scores, pivot_scores[is_candidate])
            top_k = np.lexsort((doc_indices, -scores))[:k]
            doc_indices = doc_indices[top_k]
            scores = scores[top_k]


def _split_intervals(
    index: ImpactLists, list_ids: np.ndarray, weights: np.ndarray, intervals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split each interval at its pivot, returning the pivot scores and the subintervals."""
    starts, ends, _, pivots = intervals
    positions = index.seek(list_ids, np.column_stack([starts, pivots, ends]).ravel())
    low = positions[:, 0::3]
    middle = positions[:, 1::3]
    high = positions[:, 2::3]
    impacts = index.impacts_at(list_ids, pivots, middle)
    lows = np.hstack([low, middle + (impacts > 0)])
    highs = np.hstack([middle, high])
    endpoints = [np.append(starts, pivots + 1), np.append(pivots, ends)]
    return weights @ impacts, np.array(
        [*endpoints, *index.maxima(list_ids, weights, lows, highs)]
    )
