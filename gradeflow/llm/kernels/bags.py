"""BagMinHash signatures and exact weighted Jaccard similarity for bags of word shingles."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gradeflow.llm.kernels.arrays import (
    lengths_to_offsets,
    mix64,
    parent_indices,
    local_indices,
    run_starts,
    window_start_mask,
)
from gradeflow.llm.kernels.text import ngram_hashes, split_words

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MAX_POINTS_PER_BATCH = 32
_COLUMN_BATCH_SIZE = 4096
_ROUNDING_TOLERANCE = 1e-9


class Bags(NamedTuple):
    """The distinct shingles of each text in ascending order, with their occurrence counts."""

    shingles: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def occurrences(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a distinct hash for every occurrence of each shingle, and the per-bag offsets.

        The resulting sets have the same intersection sizes as the original multisets.
        """
        offsets = lengths_to_offsets(self.weights)
        ordinals = local_indices(offsets).astype(np.uint64)
        return (
            np.repeat(self.shingles, self.weights) + ordinals * _STEP,
            offsets[self.bounds],
        )


def build_shingle_bags(texts: pa.Array, n: int) -> Bags:
    """Build bags of lowercase ``n``-word shingles. Shorter or empty texts yield one shingle."""
    words = split_words(pc.utf8_lower(texts))
    lengths = np.diff(words.bounds)
    offsets = lengths_to_offsets(np.maximum(lengths, n))
    padded = np.insert(
        words.hashes, np.repeat(words.bounds[1:], np.maximum(n - lengths, 0)), 1
    )
    shingles = ngram_hashes(padded, n)[window_start_mask(offsets, n)]
    offsets = lengths_to_offsets(np.diff(offsets) - n + 1)
    for bag in np.split(shingles, offsets[1:-1]):
        bag.sort()
    starts = run_starts(parent_indices(offsets), shingles)
    weights = np.diff(starts, append=len(shingles))
    return Bags(shingles[starts], weights, np.searchsorted(starts, offsets))


def bag_min_hash(bags: Bags, num_registers: int) -> np.ndarray:
    """Compute signatures whose per-register collision probability is the weighted Jaccard index.

    Implements BagMinHash (Ertl, 2018) with integer weights. Each weight level of each shingle has
    a rate-1 Poisson process whose points are assigned to random registers. A register stores the
    earliest point among the levels up to each shingle's weight. Levels are sampled hierarchically
    rather than individually: the ranges 1, 2, 3-4, 5-8, ... each run as one process, and random
    bisection assigns a point to its level. A process stops once its time exceeds every register.
    """
    range_offsets = lengths_to_offsets(np.frexp(bags.weights - 1)[1] + 1)
    shingle_idx = parent_indices(range_offsets)
    depth = local_indices(range_offsets)
    rows = parent_indices(bags.bounds)[shingle_idx]
    levels_below = 1 << depth >> 1
    rates, levels = (
        np.maximum(levels_below, 1),
        bags.weights[shingle_idx] - levels_below,
    )
    states = mix64(bags.shingles[shingle_idx] + depth.astype(np.uint64))
    times = np.zeros(len(states))

    min_times = np.full((len(bags.bounds) - 1, num_registers), np.inf)
    num_drawn = 0
    while len(states):
        # Every text uses the same batch schedule, so a point's time is bit-identical across texts.
        count = min(num_drawn // 2 + 1, _MAX_POINTS_PER_BATCH)
        bits = mix64(
            states
            + np.arange(num_drawn, num_drawn + count, dtype=np.uint64)[:, None] * _STEP
        )
        uniform = ((bits >> 12).view(np.int64) + 0.5) / (1 << 52)
        points = times - np.cumsum(np.log(uniform), axis=0) / rates
        bits = mix64(bits)
        register_idx = ((bits >> 32) * np.uint64(num_registers) >> 32).view(np.int64)
        within_weight = bits.view(np.int64) & (rates - 1) < levels
        flat_idx = (rows * num_registers + register_idx).ravel()
        np.minimum.at(
            min_times.ravel(), flat_idx, np.where(within_weight, points, np.inf).ravel()
        )
        active = np.flatnonzero(points[-1] < min_times.max(axis=1)[rows])
        rows, rates, levels, states = (
            column[active] for column in (rows, rates, levels, states)
        )
        times = points[-1][active]
        num_drawn = num_drawn + count
    return min_times.view(np.uint64)


def cluster_similar_bags(bags: Bags, threshold: float) -> np.ndarray:
    """Label each bag with the lowest bag index in its connected component.

    Two bags are connected if their weighted Jaccard similarity is at least ``threshold``.
    """
    tokens, offsets = bags.occurrences()
    order = np.argsort(tokens)
    doc_freqs = np.diff(run_starts(tokens[order]), append=len(tokens))
    rows = parent_indices(offsets)[order][np.repeat(doc_freqs > 1, doc_freqs)]
    shared_offsets = lengths_to_offsets(doc_freqs[doc_freqs > 1])

    sizes = np.diff(offsets)
    overlaps = np.zeros((len(sizes), len(sizes)))
    for start in range(0, len(shared_offsets) - 1, _COLUMN_BATCH_SIZE):
        column_offsets = shared_offsets[start : start + _COLUMN_BATCH_SIZE + 1]
        incidence = np.zeros((len(sizes), len(column_offsets) - 1), np.float32)
        incidence[
            rows[column_offsets[0] : column_offsets[-1]], parent_indices(column_offsets)
        ] = 1
        overlaps += incidence @ incidence.T
    is_similar = (
        overlaps
        >= threshold * (sizes[:, None] + sizes - overlaps) - _ROUNDING_TOLERANCE
    )

    labels = np.full(len(sizes), -1)
    for bag in range(len(sizes)):
        frontier = [bag] if labels[bag] < 0 else []
        while len(frontier):
            labels[frontier] = bag
            frontier = np.flatnonzero(is_similar[frontier].any(axis=0) & (labels < 0))
    return labels
