"""Vectorized Smith-Waterman local alignment for batches of word sequence pairs."""

import numpy as np

MATCH, MISMATCH, GAP = 2, 1, 1


def best_alignments(
    items: np.ndarray, passages: np.ndarray, reward_mask: np.ndarray | bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best local alignment score and its end position in the passage for each row pair.

    Matching words score `MATCH` where ``reward_mask`` is true for the item's word, and 0 otherwise.
    A substitution costs `MISMATCH`, and an insertion or deletion costs `GAP`. The two matrices must
    use different padding values, neither of which may equal a real word.
    """
    num_pairs, width = passages.shape
    gap_costs = GAP * np.arange(width + 1, dtype=np.int32)
    scores, best_scores = np.zeros((2, num_pairs, width + 1), np.int32)
    rewards = np.broadcast_to(reward_mask, items.shape) * np.int32(MATCH)
    for words, reward in zip(items.T, rewards.T, strict=True):
        match_scores = np.where(
            passages == words[:, None], reward[:, None], np.int32(-MISMATCH)
        )
        scores[:, 1:] = np.maximum(
            np.maximum(scores[:, :-1] + match_scores, scores[:, 1:] - GAP), 0
        )
        # The gap penalty is linear, so the horizontal recurrence reduces to a cumulative maximum.
        scores = np.maximum.accumulate(scores + gap_costs, axis=1) - gap_costs
        np.maximum(best_scores, scores, out=best_scores)
    return best_scores.max(axis=1), best_scores.argmax(axis=1)
