"""Detect exact and edited copies of benchmark items in training documents.

Matching ignores case and punctuation, and treats each character as a word in scripts without
spaces. Rare n-grams from the items, including gapped n-grams, serve as seeds. Each training passage
containing a seed is joined to the items with that seed, and each pair is scored by Smith-Waterman
alignment, which allows word substitutions, insertions and deletions.

An n-gram is rare if it occurs in few items and its words are rare in the corpus, making a chance
match unlikely. The corpus frequency of the n-gram itself is ignored, since otherwise a widely
leaked item would lose its seeds. Boilerplate shared by many items, such as an instruction, does not
identify any one item, so it is excluded from seeding and scoring.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    exists,
    explode,
    expr,
    greatest,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from gradeflow.llm.corpus import (
    KEY,
    KEY_SCHEMA,
    keyed_rows,
    keyed_texts,
    map_to_rows,
    sanitized_text,
)
from gradeflow.llm.kernels.alignment import MATCH, best_alignments
from gradeflow.llm.kernels.arrays import (
    iter_rows,
    run_starts,
    to_matrix,
    window_start_mask,
)
from gradeflow.llm.kernels.seeds import (
    SEED_WORDS,
    SHAPES,
    UNSPACED_SCRIPT_PATTERN,
    tokenize_for_matching,
    select_rare_seeds,
    seed_hashes,
    to_full_text_seeds,
)
from gradeflow.llm.kernels.text import Words, iter_blocks, ngram_hashes
from gradeflow.operators.joins import lookup, anti_join
from gradeflow.sources.workspace import materialize

# Items are aligned in chunks of this many words, with 50% overlap. A passage is a span of the
# same length plus a margin on each side, which bounds the size of every alignment.
_CHUNK_WORDS = 64
_MARGIN_WORDS = 96
_CHUNK_SCHEMA = "item_id long, item binary, is_unspaced boolean, item_words array<long>, runs array<long>"
_PASSAGE_KEY = [*KEY, "stretch"]
_PAIR_BATCH_SIZE = 256
# Even in a small corpus, a very short item is rare if at most this many chance matches are expected.
_CHANCE_MATCHES = 16
_MAX_BLOOM_CELLS = 1 << 22
# Offsets of the 6-bit hash fields that select which bits to set in a Bloom filter cell.
_BLOOM_SHIFTS = (34, 40, 46, 52, 58)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for detecting a leaked item. Scores are in words: an exact 10-word match scores 10.

    Attributes:
        seed_bits: an n-gram is a seed if the probability of its words co-occurring by chance is
            below ``2 ** -seed_bits``. The rarer half of an item's n-grams are always seeds. A one-
            or two-word item is its own seed; unless it is rare, it must match the entire text.
        min_share: required alignment score, as a fraction of the item's non-boilerplate words.
        min_words: lower bound on that score. Items with fewer such words must match exactly.
        enough_words: score that is always sufficient, except in scripts without spaces.
        shared_words: length of the n-grams used to detect boilerplate.
        max_items: an n-gram is boilerplate if it occurs in more than this many distinct items.
    """

    seed_bits: float = 24.0
    min_share: float = 0.5
    min_words: int = 7
    enough_words: int = 13
    shared_words: int = 5
    max_items: int = 3


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return each ``doc_id`` with its ``leaks``, sorted by descending similarity, then item id.

    ``benchmark`` has ``item_id`` and ``text``; it may be empty or contain nulls and duplicates.
    Each leak has the ``item_id``, the ``similarity`` of the best alignment (1 for an exact copy of
    the item's non-boilerplate words, or of 64 of them), and ``end_word``, the document's word count
    up to the end of that alignment. Null and empty texts have no leaks, and long texts are searched
    in full. Null ids are preserved, duplicate rows each produce an output row, extra columns are
    ignored, and empty input produces an empty result.
    """
    texts = keyed_texts(docs)
    leak = struct(
        (-col("similarity")).alias("order"), "item_id", "similarity", "end_word"
    )
    alignments = _find_leak_alignments(texts, benchmark, rule)
    per_item = alignments.groupBy(*KEY, "item_id").agg(F.min(leak).alias("best"))
    leaks = transform(
        sort_array(collect_list("best")), lambda best: best.dropFields("order")
    )
    per_document = per_item.groupBy(*KEY).agg(leaks.alias("leaks"))
    joined = lookup(texts.drop("text"), per_document, KEY, "left")
    return joined.select("doc_id", coalesce("leaks", array()).alias("leaks"))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop documents in which `find_leaks` detects a leak."""
    contaminated = materialize(
        _find_leak_alignments(keyed_texts(docs), benchmark, rule)
        .select(*KEY)
        .distinct()
    )
    return anti_join(keyed_rows(docs), contaminated, KEY).select("row.*")


def _find_leak_alignments(
    texts: DataFrame, benchmark: DataFrame, rule: LeakRule
) -> DataFrame:
    """Return alignments between passages and item chunks that meet the score threshold."""
    items = benchmark.select(col("item_id").cast("long"), sanitized_text()).distinct()
    item_chunks = map_to_rows(
        items, partial(_chunk_items, run_words=rule.shared_words), _CHUNK_SCHEMA
    )
    item_chunks = materialize(
        item_chunks.withColumn("chunk", xxhash64("item", "item_words"))
    )
    chunks = materialize(
        _with_thresholds(item_chunks.drop("item_id").dropDuplicates(["chunk"]), rule)
    )
    seeds = materialize(_build_seeds(chunks, texts, rule))

    lengths = (
        chunks.filter(col("length") < SEED_WORDS).agg(collect_set("length")).first()[0]
    )
    extract = partial(
        _extract_passages,
        short_lengths=lengths,
        seeds=_build_bloom_filter(seeds.select("seed")),
    )
    schema = (
        f"{KEY_SCHEMA}, stretch int, start int, words array<long>, seeds array<long>"
    )
    passages = materialize(
        map_to_rows(texts, extract, schema).dropDuplicates(_PASSAGE_KEY)
    )
    hits = passages.select(*_PASSAGE_KEY, explode("seeds").alias("seed"))
    pairs = lookup(hits, seeds, ["seed"]).select(*_PASSAGE_KEY, "chunk").distinct()
    pairs = lookup(pairs, passages.drop("seeds"), _PASSAGE_KEY)
    pairs = lookup(pairs, chunks.drop("item"), ["chunk"])

    schema = f"{KEY_SCHEMA}, chunk long, similarity double, end_word long"
    leaks = lookup(
        pairs.mapInArrow(_align, schema),
        item_chunks.select("chunk", "item_id"),
        ["chunk"],
    )
    return leaks.select(*KEY, "item_id", "similarity", "end_word")


def _with_thresholds(chunks: DataFrame, rule: LeakRule) -> DataFrame:
    """Add the scoring mask (``earning``), scored word count (``length``) and threshold (``needed``).

    A chunk with too few non-boilerplate words is dropped, unless no chunk of its item has more.
    """
    ngrams = chunks.select("item", "chunk", posexplode("runs").alias("place", "run"))
    boilerplate = _with_item_frequency(ngrams, "run").filter(
        col("holders") > rule.max_items
    )
    boilerplate = boilerplate.groupBy("chunk").agg(collect_set("place").alias("common"))

    def is_item_specific(_: Column, position: Column) -> Column:
        is_boilerplate = exists(
            "common",
            lambda start: position.between(start, start + rule.shared_words - 1),
        )
        return ~is_boilerplate.eqNullSafe(True)

    annotated = chunks.join(boilerplate, "chunk", "left")
    annotated = annotated.withColumn("own", transform("item_words", is_item_specific))
    annotated = annotated.withColumn("owned", size(array_remove("own", False)))
    annotated = annotated.withColumn(
        "most", F.max("owned").over(Window.partitionBy("item"))
    )
    num_specific = col("owned")
    num_words = size("item_words")
    requires_exact_match = num_specific < rule.min_words
    threshold_cap = when(~col("is_unspaced"), rule.enough_words)
    threshold = least(
        greatest(num_specific * rule.min_share, lit(rule.min_words)), threshold_cap
    )
    return annotated.filter(
        ~requires_exact_match | (num_specific == col("most"))
    ).select(
        "item",
        "chunk",
        "item_words",
        transform("own", lambda is_specific: is_specific | requires_exact_match).alias(
            "earning"
        ),
        when(requires_exact_match, num_words).otherwise(num_specific).alias("length"),
        when(requires_exact_match, num_words).otherwise(threshold).alias("needed"),
    )


def _build_seeds(chunks: DataFrame, texts: DataFrame, rule: LeakRule) -> DataFrame:
    """Return (``seed``, ``chunk``) pairs, selecting seeds by corpus word frequency.

    A seed shared by many items is kept only for chunks that have no rarer seed.
    """
    chunk_words = chunks.select(
        "chunk", posexplode("item_words").alias("place", "word")
    )
    count_words = partial(
        _count_words, wanted=_build_bloom_filter(chunk_words.select("word"))
    )
    counts = texts.select("text").mapInArrow(count_words, "word long, count long")
    counts = materialize(counts.groupBy("word").agg(F.sum("count").alias("count")))
    total_words = counts.agg(F.sum("count")).first()[0] or 0

    word_bits = log2((total_words + 1) / (coalesce("count", lit(0)) + 1)).alias("bits")
    ordered_bits = sort_array(collect_list(struct("place", word_bits)))["bits"].alias(
        "bits"
    )
    chunk_bits = (
        lookup(chunk_words, counts, ["word"], "left").groupBy("chunk").agg(ordered_bits)
    )
    scored = chunks.join(chunk_bits, "chunk").select(
        "item", "chunk", "item_words", "bits", "earning"
    )
    short_item_threshold = min(
        rule.seed_bits, math.log2((total_words + 1) / _CHANCE_MATCHES)
    )
    choose_seeds = partial(
        _choose_seeds, bar=rule.seed_bits, short_bar=short_item_threshold
    )
    seeds = materialize(
        map_to_rows(scored, choose_seeds, "item binary, chunk long, seed long")
    )
    limit = greatest(
        F.min("holders").over(Window.partitionBy("chunk")), lit(rule.max_items)
    )
    seeds = _with_item_frequency(seeds, "seed").withColumn("limit", limit)
    return seeds.filter(col("holders") <= col("limit")).select("seed", "chunk")


def _with_item_frequency(df: DataFrame, column: str) -> DataFrame:
    """Add ``holders``, the number of distinct items with the same value in ``column``."""
    return lookup(
        df, df.groupBy(column).agg(count_distinct("item").alias("holders")), [column]
    )


def _build_bloom_filter(hashes: DataFrame) -> Broadcast:
    """Build and broadcast a Bloom filter of at most 32 MiB over the given hashes.

    It only prefilters the input to downstream joins, which remove its few false positives.
    """
    num_cells = min(4 << hashes.count().bit_length(), _MAX_BLOOM_CELLS)
    (column,) = hashes.columns
    bits = (
        expr(f"shiftleft(1L, int(({column} >> {shift}) & 63))")
        for shift in _BLOOM_SHIFTS
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    cell_masks = (
        hashes.groupBy(pmod(column, lit(num_cells))).agg(bit_or(mask)).toArrow()
    )
    cells = np.zeros(num_cells, np.int64)
    cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
    return hashes.sparkSession.sparkContext.broadcast(cells)


def _probe_bloom_filter(cells: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of hashes that pass the filter. The first bit check rejects most."""
    first_shift, *other_shifts = _BLOOM_SHIFTS
    hash_cells = cells[hashes & (len(cells) - 1)]
    indices = np.flatnonzero(
        (hash_cells >> (hashes >> first_shift & 63) & 1).astype(bool)
    )
    for shift in other_shifts:
        indices = indices[
            hash_cells[indices] >> (hashes[indices] >> shift & 63) & 1 == 1
        ]
    return indices


def _chunk_items(batches: Iterator[pa.RecordBatch], run_words: int) -> Iterator[tuple]:
    for block in iter_blocks(batches):
        words = tokenize_for_matching(block["text"])
        hashes = words.hashes.view(np.int64)
        ngrams = ngram_hashes(words.hashes, run_words).view(np.int64)
        unspaced_counts = pc.count_substring_regex(
            block["text"], UNSPACED_SCRIPT_PATTERN
        ).to_pylist()
        for row, item_id in enumerate(block["item_id"].to_pylist()):
            first, end = words.bounds[row : row + 2].tolist()
            item_fields = (
                xxhash.xxh3_128_digest(hashes[first:end]),
                2 * unspaced_counts[row] > end - first,
            )
            last = max(end - _CHUNK_WORDS, first)
            for start in (
                [*range(first, last, _CHUNK_WORDS // 2), last] if first < end else []
            ):
                stop = min(start + _CHUNK_WORDS, end)
                chunk_ngrams = ngrams[start : max(stop - run_words + 1, start)]
                yield item_id, *item_fields, hashes[
                    start:stop
                ].copy(), chunk_ngrams.copy()


def _count_words(
    batches: Iterator[pa.RecordBatch], wanted: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Count words that pass the ``wanted`` Bloom filter per block. All others count as word 0."""
    for block in iter_blocks(batches):
        words = tokenize_for_matching(block["text"]).hashes.view(np.int64)
        matched, counts = np.unique(
            words[_probe_bloom_filter(wanted.value, words)], return_counts=True
        )
        other_count = len(words) - counts.sum()
        yield pa.record_batch(
            {"word": np.append(matched, 0), "count": np.append(counts, other_count)}
        )


def _choose_seeds(
    batches: Iterator[pa.RecordBatch], bar: float, short_bar: float
) -> Iterator[tuple]:
    for item, chunk, *columns in iter_rows(batches):
        words, bits, scoring_mask = map(np.array, columns)
        if len(words) < SEED_WORDS:
            seeds = seed_hashes(words, SHAPES[0][: len(words)])[:1]
            seeds = seeds if bits.sum() >= short_bar else to_full_text_seeds(seeds)
        elif not len(seeds := select_rare_seeds(words, bits, scoring_mask, bar)):
            seeds = select_rare_seeds(words, bits, np.ones_like(scoring_mask), bar)
        yield from ((item, chunk, seed) for seed in set(seeds.tolist()))


def _extract_passages(
    batches: Iterator[pa.RecordBatch], short_lengths: Sequence[int], seeds: Broadcast
) -> Iterator[tuple]:
    """Yield the spans in which a candidate seed starts, including their margins."""
    for block in iter_blocks(batches):
        words = tokenize_for_matching(block["text"])
        positions, hit_hashes = np.hstack(
            list(_iter_candidate_seeds(words, short_lengths, seeds.value))
        )
        positions, hit_hashes = np.sort(positions), hit_hashes[np.argsort(positions)]
        row_indices = np.searchsorted(words.bounds, positions, "right") - 1
        span_indices = (positions - words.bounds[row_indices]) // _CHUNK_WORDS
        group_starts = run_starts(row_indices, span_indices)
        doc_ids, versions = (block[name].to_numpy() for name in KEY)
        for first, passage_seeds in zip(
            group_starts, np.split(hit_hashes, group_starts)[1:], strict=True
        ):
            row = row_indices[first]
            span_index = span_indices[first]
            doc_words = words.hashes[words.bounds[row] : words.bounds[row + 1]].view(
                np.int64
            )
            start = max(span_index * _CHUNK_WORDS - _MARGIN_WORDS, 0)
            passage = doc_words[start : (span_index + 1) * _CHUNK_WORDS + _MARGIN_WORDS]
            yield doc_ids[row], versions[
                row
            ], span_index, start, passage.copy(), passage_seeds


def _iter_candidate_seeds(
    words: Words, short_lengths: Sequence[int], cells: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the positions and hashes of n-grams that pass the Bloom filter, per seed shape."""
    for shape in (*SHAPES, *(SHAPES[0][:length] for length in short_lengths)):
        ngrams = seed_hashes(words.hashes, shape)
        positions = _probe_bloom_filter(cells, ngrams)
        positions = positions[window_start_mask(words.bounds, shape[-1] + 1)[positions]]
        yield positions, ngrams[positions]
        if len(shape) < SEED_WORDS:
            positions = words.bounds[:-1][np.diff(words.bounds) == len(shape)]
            positions = positions[
                _probe_bloom_filter(cells, to_full_text_seeds(ngrams[positions]))
            ]
            yield positions, to_full_text_seeds(ngrams[positions])


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, len(batch), _PAIR_BATCH_SIZE):
            pairs = batch.slice(offset, _PAIR_BATCH_SIZE)
            items = to_matrix(pairs["item_words"], -1)
            passages = to_matrix(pairs["words"], -2)
            scores, ends = best_alignments(
                items, passages, to_matrix(pairs["earning"], False)
            )
            aligned = {name: pairs[name] for name in [*KEY, "chunk"]} | {
                "similarity": scores / MATCH / pairs["length"].to_numpy(),
                "end_word": pairs["start"].to_numpy() + ends,
            }
            yield pa.record_batch(aligned).filter(
                scores / MATCH >= pairs["needed"].to_numpy()
            )
