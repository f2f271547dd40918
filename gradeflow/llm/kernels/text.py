"""Vectorized tokenization of texts into hashed words and n-grams."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from gradeflow.llm.kernels.arrays import lengths_to_offsets, mix64

BLOCK_BYTES = 1 << 19

_LONG_WORD_BYTES = 64
_NON_WHITESPACE_TABLE = bytes(not bytes([byte]).isspace() for byte in range(256))
_ALPHANUMERIC_TABLE = bytes(
    bytes([byte]).isalnum() or byte > 127 for byte in range(256)
)
# Non-ASCII spaces, quotes, dashes and sentence punctuation: Latin-1, General Punctuation and CJK.
_UNICODE_PUNCTUATION_PATTERN = (
    r"[\x{A0}\x{A1}\x{AB}\x{BB}\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3003}]"
)


class Words(NamedTuple):
    """A batch of tokenized texts: word ``i`` is ``data[starts[i]:ends[i]]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def iter_block_ranges(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive row slices that each hold at most `BLOCK_BYTES`, or one oversized text."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + BLOCK_BYTES, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their ``text`` column to bound memory use per block."""
    for batch in batches:
        for rows in iter_block_ranges(batch["text"]):
            yield batch[rows]


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of the texts, which must be non-null."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, without normalization."""
    return _tokenize(texts, _NON_WHITESPACE_TABLE)


def split_normalized_words(texts: pa.Array) -> Words:
    """Lowercase texts and split them on whitespace and punctuation."""
    return _tokenize(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), _UNICODE_PUNCTUATION_PATTERN, " "
        ),
        _ALPHANUMERIC_TABLE,
    )


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram starting at each position. Mask with `window_start_mask` before use."""
    ngrams = hashes + np.uint64(n)
    for offset in range(1, n):
        ngrams *= 0x9E3779B97F4A7C15
        ngrams[:-offset] += hashes[offset:]
    return mix64(ngrams)


def _tokenize(texts: pa.Array, word_byte_table: bytes) -> Words:
    empty = pa.scalar("", texts.type)
    space = pa.scalar(" ", texts.type)
    padded, text_offsets = utf8_bytes(pc.binary_join_element_wise(empty, texts, space))
    data = padded.tobytes() + b" " * 8
    in_word = np.frombuffer(data.translate(word_byte_table), bool)
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[::2] + 1
    ends = boundaries[1::2] + 1
    offsets = np.searchsorted(starts, text_offsets)
    return Words(
        _hash_words(data, starts, ends),
        offsets,
        np.frombuffer(data, np.uint8),
        starts,
        ends,
    )


def _hash_words(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash words in vectorized 8-byte chunks, falling back to per-word xxHash for very long ones."""
    chunks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    masks = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)
    lengths = ends - starts
    hashes = mix64(chunks[starts] & masks[np.minimum(lengths, 8)]) + lengths.astype(
        np.uint64
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        chunk = chunks[starts[pending] + offset] & masks[np.minimum(remaining_bytes, 8)]
        hashes[pending] = mix64(hashes[pending] ^ chunk)
        pending = pending[remaining_bytes > 8]
    for word_idx in pending:
        hashes[word_idx] = xxhash.xxh3_64_intdigest(
            data[starts[word_idx] : ends[word_idx]]
        )
    return hashes
