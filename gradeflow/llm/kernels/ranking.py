"""Top-k candidate selection per group."""

import numpy as np

from gradeflow.llm.kernels.arrays import local_indices, run_starts

_CANDIDATE_BITS = 42


def distinct_pairs(
    group_ids: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate pairs. Group IDs must be below 2 ** 21, and candidates below 2 ** 42."""
    pairs = np.sort(group_ids << _CANDIDATE_BITS | candidates)
    pairs = pairs[run_starts(pairs)]
    return pairs >> _CANDIDATE_BITS, pairs & ((1 << _CANDIDATE_BITS) - 1)


def top_k_per_group(
    group_ids: np.ndarray, candidates: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each group's top ``k`` candidates, by group and then descending score.

    Ties go to the lower candidate. For duplicate pairs, the first occurrence is used.
    """
    indices = np.unique(group_ids << _CANDIDATE_BITS | candidates, return_index=True)[1]
    indices = indices[np.lexsort((-scores[indices], group_ids[indices]))]
    return indices[
        local_indices(np.append(run_starts(group_ids[indices]), len(indices))) < k
    ]
