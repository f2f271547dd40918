"""Spaced seeds for text matching: hashes of three words, either contiguous or with gaps.

A seed's hash does not encode its shape, so an original and its copy still share a seed around a
substituted, deleted or inserted word.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gradeflow.llm.kernels.arrays import mix64
from gradeflow.llm.kernels.text import Words, split_normalized_words

Shape = tuple[int, ...]

# Offsets of a seed's words, relative to its first word.
SHAPES: tuple[Shape, ...] = ((0, 1, 2), (0, 1, 3), (0, 2, 4))
SEED_WORDS = 3

# Scripts that are written without spaces between words.
UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)


def tokenize_for_matching(texts: pa.Array) -> Words:
    """Apply `split_normalized_words`, treating each `UNSPACED_SCRIPT_PATTERN` match as a word."""
    return split_normalized_words(
        pc.replace_substring_regex(texts, UNSPACED_SCRIPT_PATTERN, r" \0 ")
    )


def seed_hashes(words: np.ndarray, shape: Shape) -> np.ndarray:
    """Hash the seed of this shape at each position. The last ``shape[-1]`` hashes are invalid."""
    words = words.view(np.uint64)
    seeds = words + np.uint64(len(shape))
    for offset in shape[1:]:
        seeds *= 0x9E3779B97F4A7C15
        seeds[:-offset] += words[offset:]
    return mix64(seeds).view(np.int64)


def to_full_text_seeds(seeds: np.ndarray) -> np.ndarray:
    """Mark seeds as covering an entire text by inverting their bits."""
    return ~seeds


def select_rare_seeds(
    words: np.ndarray, word_bits: np.ndarray, word_mask: np.ndarray, bar: float
) -> np.ndarray:
    """Select the rare seeds of each shape among those whose words are all in ``word_mask``.

    A seed is rare if the sum of its ``word_bits`` reaches ``bar`` or the median for its shape.
    """
    selected = [np.empty(0, np.int64)]
    for shape in SHAPES:
        positions = np.arange(len(words) - shape[-1])[:, None] + shape
        positions = positions[word_mask[positions].all(axis=1)]
        if len(positions):
            rarity = word_bits[positions].sum(axis=1)
            starts = positions[rarity >= min(np.median(rarity), bar), 0]
            selected.append(seed_hashes(words, shape)[starts])
    return np.concatenate(selected)
