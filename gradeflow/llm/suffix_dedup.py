"""Exact substring deduplication with a distributed suffix sort, removing every occurrence.

The suffix array is sparse: it only holds suffixes at the shared anchors from `anchors`, one of
which lies at the same offset in every occurrence of a repeated substring. Each suffix is truncated
to the length needed to detect a match and stored with a few bytes of left context. Tasks sort their
suffixes into front-coded runs, which are shuffled and then merged by a loser tree that tracks
longest common prefix (LCP) lengths. Two suffixes are an exact match when their LCP and common left
context add up to the minimum length.
"""

import struct
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from gradeflow.llm.anchors import (
    SPAN_SCHEMA,
    SPANS_TYPE,
    collect_parts_by_document,
    iter_segmented_texts,
    join_document_parts,
    with_shared_segments,
)
from gradeflow.llm.corpus import keyed_texts, map_to_rows, get_shuffle_partitions
from gradeflow.llm.kernels.arrays import mix64, iter_rows, iter_tuple_lists
from gradeflow.llm.kernels.spans import merged, remove_spans
from gradeflow.llm.kernels.suffix_runs import Entry, decode_run, encode_run, merge_runs
from gradeflow.llm.kernels.text import iter_blocks, utf8_bytes
from gradeflow.sources.workspace import materialize_with_cleanup

# A suffix's label is this header followed by its left context. The header holds the document key,
# the suffix's start offset, and the number of bytes a periodic repeat extends past the suffix.
_ORIGIN_FORMAT = "<qiii"
_ORIGIN_BYTES = struct.calcsize(_ORIGIN_FORMAT)
_MAX_BUFFER_BYTES = 16 << 20


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 400, max_group: int = 256
) -> DataFrame:
    """Remove all occurrences of repeated substrings that are at least ``min_bytes`` long.

    Texts are compared as UTF-8 bytes, and substrings never cross document boundaries. Occurrences
    may be in the same document and may overlap. Matching ignores ids, so duplicate rows count as
    repeats of each other.

    Args:
        docs: documents of any length. Null text is treated as empty, null ids are kept, other
            columns are ignored, and empty input gives an empty result.
        min_bytes: minimum length of a repeated substring.
        max_group: number of suffixes at which a group with a shared prefix is split across tasks.
            Does not affect the result.

    Returns:
        One row per document: ``doc_id``, the ``kept`` bytes, ``n_bytes`` before removal, and the
        maximal ``removed`` spans. A span may end inside a character, so ``kept`` is binary.
    """
    spark = docs.sparkSession
    texts = keyed_texts(docs)

    def find_repeated_spans() -> DataFrame:
        candidates = with_shared_segments(
            texts, _byte_hashes, min_bytes, max_group, within_documents=True
        )
        num_suffixes = candidates.agg(F.sum(size("parts"))).first()[0] or 0
        buckets = max(
            2 * min_bytes * num_suffixes // _MAX_BUFFER_BYTES,
            get_shuffle_partitions(texts),
        )
        build_runs = partial(_build_sorted_runs, window=min_bytes, buckets=buckets)
        runs = map_to_rows(candidates, build_runs, "bucket long, run binary")
        shuffled = runs.repartition(buckets, "bucket").sortWithinPartitions("bucket")
        spans = map_to_rows(
            shuffled, partial(_merge_buckets, window=min_bytes), SPAN_SCHEMA
        )
        return collect_parts_by_document(spans, "start", "end")

    texts_with_spans = join_document_parts(
        texts, materialize_with_cleanup(spark, find_repeated_spans), "left"
    )
    schema = f"doc_id long, kept binary, n_bytes long, removed {SPANS_TYPE}"
    return map_to_rows(texts_with_spans, _remove_bytes, schema)


def _byte_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = utf8_bytes(texts)
    return mix64(np.arange(1, 257, dtype=np.uint64)).take(data), offsets


def _build_sorted_runs(
    batches: Iterator[pa.RecordBatch], window: int, buckets: int
) -> Iterator[tuple]:
    """Buffer suffixes up to the memory limit, emitting one sorted run per bucket on each flush."""
    suffixes = _generate_suffixes(batches, window, buckets)
    compressor = zstandard.ZstdCompressor(level=1)
    while True:
        buffers, buffered_bytes = defaultdict(list), 0
        for bucket, suffix, label in suffixes:
            buffers[bucket].append((suffix, label))
            buffered_bytes += len(suffix) + len(label)
            if buffered_bytes >= _MAX_BUFFER_BYTES:
                break
        if not buffers:
            return
        yield from (
            (bucket, encode_run(run, compressor)) for bucket, run in buffers.items()
        )


def _generate_suffixes(
    batches: Iterator[pa.RecordBatch], window: int, buckets: int
) -> Iterator[tuple]:
    """Yield each segment's salted bucket, suffix and label, replicating originals to all salts."""
    for key, text, segments, is_repeated_row in iter_segmented_texts(batches):
        for (
            first,
            count,
            offset,
            repeats,
            base_bucket,
            num_salts,
            is_original,
            *_,
        ) in segments:
            salts = (
                range(num_salts)
                if is_original and not is_repeated_row
                else [hash(key) % num_salts]
            )
            # In a periodic region, the second period represents all subsequent periods.
            periods = [(first, 0), (first + count, (repeats - 2) * count)][:repeats]
            for start, extra_bytes in periods:
                suffix = text[start + offset : start + count + window - 1]
                origin = struct.pack(_ORIGIN_FORMAT, *key, start + offset, extra_bytes)
                label = origin + text[start : start + offset]
                for salt in salts:
                    yield (base_bucket + salt) % buckets, suffix, label


def _merge_buckets(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[tuple]:
    """Merge the sorted runs in each bucket and yield the repeated spans.

    A bucket skewed by duplicates is merged in chunks, retaining only distinct entries between them.
    """
    for _, rows in groupby(iter_rows(batches), itemgetter(0)):
        distinct: list[Entry] = []
        for chunk in _chunk_runs(run for _, run in rows):
            distinct, duplicates = _split_duplicates(
                merge_runs([distinct, *map(decode_run, chunk)])
            )
            yield from _merge_match_spans(duplicates)
        yield from _merge_match_spans(_find_overlaps(distinct, window))


def _chunk_runs(runs: Iterable[bytes]) -> Iterator[list[bytes]]:
    chunk, chunk_bytes = [], 0
    for run in map(zstandard.ZstdDecompressor().decompress, runs):
        if chunk_bytes >= 2 * _MAX_BUFFER_BYTES:
            yield chunk
            chunk, chunk_bytes = [], 0
        chunk.append(run)
        chunk_bytes += len(run)
    yield chunk


def _split_duplicates(entries: Iterable[Entry]) -> tuple[list[Entry], list[tuple]]:
    """Return the run deduplicated by suffix and left context, and matches for all duplicates."""
    distinct, matches, previous_suffix, first_labels = [], [], b"", {}
    for entry in entries:
        lcp, suffix, label = entry
        if not lcp == len(suffix) == len(previous_suffix):
            previous_suffix, first_labels = suffix, {}
        context = label[_ORIGIN_BYTES:]
        if context in first_labels:
            matches += [
                (dup_label, len(context), lcp)
                for dup_label in (*first_labels[context], label)
            ]
            first_labels[context] = ()
        else:
            first_labels[context] = (label,)
            distinct.append(entry)
    return distinct, matches


def _find_overlaps(run: list[Entry], window: int) -> Iterator[tuple]:
    """Yield each entry's label and left and right extents for matches of ``window`` bytes or more.

    The LCP with later entries never increases, so the forward scan ends with the anchor's group.
    For an entry without left context, the longest match is always with an adjacent entry.
    """
    context_lengths = [len(label) - _ORIGIN_BYTES for _, _, label in run]
    contexts = [int.from_bytes(label[_ORIGIN_BYTES:], "big") for _, _, label in run]
    max_left = [0] * len(run)
    max_right = [0] * len(run)
    for i, (_, suffix, label) in enumerate(run):
        right = len(suffix)
        for j in range(i + 1, len(run)):
            right = min(right, run[j][0])
            if context_lengths[i] + right < window:
                break
            min_length = min(context_lengths[i], context_lengths[j])
            diff_bits = contexts[i] ^ contexts[j] | 1 << 8 * min_length
            left = ((diff_bits & -diff_bits).bit_length() - 1) // 8
            if left + right >= window:
                for k in (i, j):
                    max_left[k], max_right[k] = max(max_left[k], left), max(
                        max_right[k], right
                    )
            if not context_lengths[i]:
                break
        if max_right[i]:
            yield label, max_left[i], max_right[i]


def _merge_match_spans(matches: Iterable[tuple]) -> Iterator[tuple]:
    """Convert ``(label, left, right)`` matches to spans, merging overlapping or adjacent ones."""
    spans_by_doc = defaultdict(list)
    for label, left, right in matches:
        doc, version, start, extra_bytes = struct.unpack_from(_ORIGIN_FORMAT, label)
        spans_by_doc[doc, version].append((start - left, start + right + extra_bytes))
    return (
        (*key, *span) for key, spans in spans_by_doc.items() for span in merged(spans)
    )


def _remove_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for block in iter_blocks(batches):
        texts = block["text"].cast(pa.large_binary()).to_pylist()
        doc_spans = map(merged, iter_tuple_lists(block["parts"]))
        for doc_id, text, spans in zip(
            block["doc_id"].to_pylist(), texts, doc_spans, strict=True
        ):
            yield doc_id, remove_spans(text, spans), len(text), spans
