"""Word-level substring deduplication across documents using suffix automata.

Passages that later documents may duplicate form the reference set, which is split into small
shards. A suffix automaton is built for each shard. Candidate passages from later documents are
streamed through the automata that `anchors` routes them to, and their matching statistics give the
maximal spans to remove.

The automata are broadcast if the reference set is small. Otherwise, each is built in the tasks its
passages are shuffled to. Both strategies produce the same result.
"""

import pickle
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, lit, pmod, sequence, when

from gradeflow.llm.anchors import (
    SPAN_SCHEMA,
    SPANS_TYPE,
    collect_parts_by_document,
    iter_segmented_texts,
    join_document_parts,
    with_shared_segments,
)
from gradeflow.llm.corpus import KEY, KEY_SCHEMA, keyed_texts, map_to_rows
from gradeflow.llm.kernels.arrays import iter_rows, iter_tuple_lists
from gradeflow.llm.kernels.spans import merged, remove_spans
from gradeflow.llm.kernels.suffix_automaton import (
    SuffixAutomaton,
    build_automaton,
    find_duplicate_spans,
)
from gradeflow.llm.kernels.text import iter_blocks, split_words
from gradeflow.sources.workspace import materialize, materialize_with_cleanup

_PASSAGE_SCHEMA = f"shard long, slices int, is_reference boolean, {KEY_SCHEMA}, start int, end int, words binary"


class _Passage(NamedTuple):
    shard: int
    slices: int
    is_reference: bool
    doc: int
    version: int
    start: int
    end: int
    words: bytes


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    max_broadcast_words: int = 250_000,
    max_group: int = 256,
) -> DataFrame:
    """Remove sequences of ``min_words`` or more words that also occur in a lower-id document.

    Words are split on ASCII whitespace and compared exactly. Matches are computed against the
    original input, ignoring duplicates within one document or under the same id. A document with a
    null id is deduplicated against all other ids but never causes removals from them.

    Args:
        docs: input documents of any length. Duplicate rows each produce a result row, other columns
            are ignored, and empty input returns an empty result.
        min_words: minimum match length in words.
        max_broadcast_words: maximum reference size, in words, for broadcasting the automata.
        max_group: segment count at which a shared phrase is split across tasks. Like
            ``max_broadcast_words``, it does not affect the result.

    Returns:
        One row per document with ``doc_id``, the remaining ``text``, ``n_words`` before removal,
        and the ``removed`` spans as word offsets. Remaining words keep their trailing whitespace,
        and null text becomes an empty string.
    """
    spark = docs.sparkSession
    texts = keyed_texts(docs)

    def find_spans_to_remove() -> DataFrame:
        segmented_texts = with_shared_segments(
            texts, _word_hashes, min_words, max_group, within_documents=False
        )
        build_passages = partial(_build_passages, window=min_words)
        passages = materialize(
            map_to_rows(segmented_texts, build_passages, _PASSAGE_SCHEMA)
        )
        reference_size = (
            passages.filter("is_reference")
            .agg(F.sum(col("end") - col("start")))
            .first()[0]
        )
        match_fn = (
            _match_by_broadcast
            if (reference_size or 0) <= max_broadcast_words
            else _match_by_shuffle
        )
        return collect_parts_by_document(match_fn(passages, min_words), "start", "end")

    texts_with_spans = join_document_parts(
        texts, materialize_with_cleanup(spark, find_spans_to_remove), "left"
    )
    schema = f"doc_id long, text string, n_words long, removed {SPANS_TYPE}"
    return map_to_rows(texts_with_spans, _remove_words, schema)


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts)
    return words.hashes, words.bounds


def _build_passages(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[tuple]:
    """Merge each document's adjacent segments with the same shard and role into passages."""
    for key, text, segments, is_duplicate_row in iter_segmented_texts(batches):
        if is_duplicate_row:
            continue
        words = text.split()
        spans_by_destination = defaultdict(list)
        for segment in segments:
            shard = (segment.home, segment.slices)
            offset = segment.first
            if segment.original and segment.has_later:
                spans_by_destination[(*shard, True)].append(
                    (offset, offset + segment.count + window - 1)
                )
            if segment.has_earlier:
                end = offset + segment.count * segment.repeats + window - 1
                spans_by_destination[(*shard, False)].append((offset, end))
        for destination, spans in spans_by_destination.items():
            for start, end in merged(spans):
                yield *destination, *key, start, end, b" ".join(words[start:end])


def _match_by_broadcast(passages: DataFrame, min_words: int) -> DataFrame:
    def build_automata(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for shard, reference in _group_by_shard(batches):
            yield shard, pickle.dumps(tuple(_build_reference_automaton(reference)))

    def match_candidates(
        batches: Iterator[pa.RecordBatch], automata: Broadcast
    ) -> Iterator[tuple]:
        for shard, candidates in _group_by_shard(batches):
            automaton = SuffixAutomaton(*pickle.loads(automata.value[shard]))
            yield from _find_duplicate_spans(automaton, candidates, min_words)

    shards = passages.filter("is_reference").repartition("shard")
    shards = shards.sortWithinPartitions("shard", "doc")
    serialized_automata = map_to_rows(
        shards, build_automata, "shard long, automaton binary"
    )
    automata = passages.sparkSession.sparkContext.broadcast(
        dict(serialized_automata.collect())
    )
    candidates = passages.filter(~col("is_reference")).sortWithinPartitions("shard")
    return map_to_rows(
        candidates, partial(match_candidates, automata=automata), SPAN_SCHEMA
    )


def _match_by_shuffle(passages: DataFrame, min_words: int) -> DataFrame:
    """Match by salting a shard's candidates across slices and replicating its reference to each."""

    def build_and_match(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for _, shard_passages in _group_by_shard(batches):
            reference: dict[_Passage, None] = {}
            for is_reference, group in groupby(
                shard_passages, attrgetter("is_reference")
            ):
                if is_reference:
                    reference = dict.fromkeys(group)
                else:
                    yield from _find_duplicate_spans(
                        _build_reference_automaton(reference), group, min_words
                    )

    all_slices = sequence(lit(0), col("slices") - 1)
    hashed_slice = array(pmod(F.hash(*KEY, "start"), col("slices")))
    slices = when(col("is_reference"), all_slices).otherwise(hashed_slice)
    salted = passages.withColumn("slice", explode(slices)).repartition("shard", "slice")
    ordered = salted.drop("slice").sortWithinPartitions(
        "shard", desc("is_reference"), "doc"
    )
    return map_to_rows(ordered, build_and_match, SPAN_SCHEMA)


def _group_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[_Passage]]]:
    return groupby(map(_Passage._make, iter_rows(batches)), attrgetter("shard"))


def _build_reference_automaton(reference: Iterable[_Passage]) -> SuffixAutomaton:
    return build_automaton(
        (passage.doc, passage.words.split()) for passage in reference
    )


def _find_duplicate_spans(
    automaton: SuffixAutomaton, candidates: Iterable[_Passage], min_words: int
) -> Iterator[tuple]:
    for passage in candidates:
        for start, end in find_duplicate_spans(
            automaton, passage.doc, passage.words.split(), min_words
        ):
            yield passage.doc, passage.version, passage.start + start, passage.start + end


def _remove_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for block in iter_blocks(batches):
        words = split_words(block["text"])
        texts = block["text"].cast(pa.large_binary()).to_pylist()
        rows = zip(
            block["doc_id"].to_pylist(),
            texts,
            iter_tuple_lists(block["parts"]),
            strict=True,
        )
        for i, (doc_id, text, spans) in enumerate(rows):
            starts, removed = words.starts[
                words.bounds[i] : words.bounds[i + 1]
            ], merged(spans)
            if removed:
                indent = len(text) - len(text.lstrip())
                offsets = np.append(starts - starts[0] + indent, len(text))
                text = remove_spans(
                    text, [(offsets[start], offsets[end]) for start, end in removed]
                )
            yield doc_id, text, len(starts), removed
