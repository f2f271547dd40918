"""Inverted index construction for a bounded set of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gradeflow.llm.kernels.arrays import lengths_to_offsets, run_starts
from gradeflow.llm.kernels.text import iter_block_ranges, utf8_bytes

# Postings store a 16-bit document index ("place"), which limits the documents per segment.
DOC_INDEX_BITS = 16
MAX_DOCUMENTS = (1 << DOC_INDEX_BITS) - 1
POSTING_DTYPE = np.dtype([("place", "<u2"), ("count", "<u4")])

# Translation table that lowercases A-Z and maps ASCII term delimiters to 0.
_TERM_BYTES = bytes(
    bytes([byte]).lower()[0] if bytes([byte]).isalnum() or byte > 127 else 0
    for byte in range(256)
)


class InvertedIndex(NamedTuple):
    """Token counts per text, and each distinct term's `POSTING_DTYPE` records in document order."""

    lengths: np.ndarray
    terms: pa.Array
    holders: np.ndarray
    postings: pa.Array


def build_inverted_index(texts: pa.Array) -> InvertedIndex:
    """Build an inverted index. Requires between 1 and `MAX_DOCUMENTS` texts, all non-null."""
    tokens, lengths = zip(
        *(_tokenize(texts[rows]) for rows in iter_block_ranges(texts)), strict=True
    )
    lengths = np.concatenate(lengths)
    encoded = pa.concat_arrays(tokens).dictionary_encode()
    term_doc_keys = encoded.indices.to_numpy().astype(np.int64) << DOC_INDEX_BITS
    term_doc_keys |= np.repeat(np.arange(len(texts), dtype=np.uint16), lengths)
    term_doc_keys.sort()
    starts = run_starts(term_doc_keys)
    records = np.empty(len(starts), POSTING_DTYPE)
    records["place"] = term_doc_keys[starts] & MAX_DOCUMENTS
    records["count"] = np.diff(starts, append=len(term_doc_keys))
    doc_freqs = np.bincount(term_doc_keys[starts] >> DOC_INDEX_BITS)
    postings = _to_binary_array(
        records.view(np.uint8), doc_freqs * POSTING_DTYPE.itemsize
    )
    return InvertedIndex(
        lengths, encoded.dictionary.cast(pa.string()), doc_freqs, postings
    )


def filter_postings(
    postings: pa.Array, keep_mask: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Filter posting lists to the documents in ``keep_mask``, returning their sizes and records."""
    data, offsets = utf8_bytes(postings)
    records = data.view(POSTING_DTYPE)
    is_kept = keep_mask[records["place"]]
    doc_freqs = np.diff(lengths_to_offsets(is_kept)[offsets // POSTING_DTYPE.itemsize])
    return doc_freqs, _to_binary_array(
        records[is_kept].view(np.uint8), doc_freqs * POSTING_DTYPE.itemsize
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all tokens and the token count of each text."""
    empty = pa.scalar("", texts.type)
    space = pa.scalar(" ", texts.type)
    padded, text_offsets = utf8_bytes(
        pc.binary_join_element_wise(empty, texts, empty, space)
    )
    normalized = np.frombuffer(padded.tobytes().translate(_TERM_BYTES), np.uint8)
    in_token = normalized != 0
    boundaries = np.flatnonzero(in_token[1:] != in_token[:-1])
    starts, ends = boundaries[::2], boundaries[1::2]
    return _to_binary_array(normalized[in_token], ends - starts), np.diff(
        np.searchsorted(starts, text_offsets)
    )


def _to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = pa.array(lengths_to_offsets(lengths), pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets, pa.py_buffer(data)]
    )
