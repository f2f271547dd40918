"""Generate candidates for duplicate window detection by grouping segments on minimizer anchors.

All-pairs comparison and shuffling every window are both too expensive. Instead, consecutive windows
with the same minimizer anchor form a segment, and only segments with a repeated anchor are kept.
This only determines where text is compared: it never decides equality and has no false negatives.

Two kinds of anchor skew are handled. An anchor with very many copies is salted into slices. An
anchor with very many distinct segments, as at the edge of a boilerplate passage, is abandoned. Its
segments are then grouped by their full content, with the first of each group as its representative.
Only the representative's windows are re-anchored, using longer n-grams. In the final round each
window is its own anchor, so no anchor can have too many distinct segments.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    struct,
    when,
    xxhash64,
)

from gradeflow.llm.corpus import KEY, KEY_SCHEMA, get_shuffle_partitions
from gradeflow.llm.kernels.arrays import iter_tuple_lists, window_start_mask
from gradeflow.llm.kernels.minimizers import MAX_WINDOW, Segmenter
from gradeflow.llm.kernels.text import iter_blocks
from gradeflow.operators.joins import lookup
from gradeflow.sources.workspace import materialize, materialize_with_cleanup

# Maps texts to a well-mixed hash per token and the boundary offsets of each text.
Tokenizer = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

SPAN_SCHEMA = f"{KEY_SCHEMA}, start int, end int"
SPANS_TYPE = "array<struct<start: int, end: int>>"

_POSITION_COLUMNS = ["first", "count", "offset", "repeats"]
_SEGMENT_SCHEMA = (
    f"{KEY_SCHEMA}, anchor long, content long, {' int, '.join(_POSITION_COLUMNS)} int"
)
_WINDOWS_PER_GROUP = 8
_REFINEMENT_FACTOR = 16


class Segment(NamedTuple):
    """A run of consecutive windows in a text that shares its anchor with other segments.

    Attributes:
        first, count, offset, repeats: the segment's position; see `Segmenter.segments`.
        home: grouping key, equal for all segments that share a window. It identifies a short span
            of the first document with the anchor, which co-locates a copied passage's segments.
        slices: number of tasks across which the group's non-original segments are distributed.
        original: whether this is the first occurrence of its content. Each anchor has few of these.
        has_earlier, has_later: whether a document with a lower or higher id has the anchor.
        crowded: whether the segment still needs re-anchoring; always false in the final output.
    """

    first: int
    count: int
    offset: int
    repeats: int
    home: int
    slices: int
    original: bool
    has_earlier: bool
    has_later: bool
    crowded: bool


def with_shared_segments(
    texts: DataFrame,
    units: Tokenizer,
    window: int,
    max_group: int,
    *,
    within_documents: bool,
) -> DataFrame:
    """Return the `keyed_texts` rows that may have a duplicate window, with `Segment` ``parts``.

    Each window is ``window`` tokens long, and no anchor has more than ``max_group`` originals.
    ``within_documents`` controls whether duplicates under the same id count. If true, each duplicate
    window is grouped with one of its copies; otherwise with a copy under a lower id, if any exists.
    """
    if not 2 <= window <= MAX_WINDOW or max_group < 1:
        raise ValueError(
            f"the length must be from 2 to {MAX_WINDOW}, and max_group positive"
        )
    spark = texts.sparkSession

    def assign_anchors(df: DataFrame, slack: int) -> DataFrame:
        extract = partial(
            _extract_segments, units=units, window=window, gram=window - slack
        )
        segments = df.mapInArrow(extract, _SEGMENT_SCHEMA)
        route = partial(_route_segments, segments, window, max_group, within_documents)
        return materialize_with_cleanup(spark, route)

    def refine_anchors(df: DataFrame, slack: int) -> DataFrame:
        refined = assign_anchors(df, slack).withColumnRenamed("parts", "finer")
        resolved_parts = F.filter("parts", lambda part: ~part["crowded"])
        parts = concat(resolved_parts, coalesce("finer", array()))
        return (
            join_document_parts(df, refined, "left")
            .withColumn("parts", parts)
            .drop("finer")
        )

    slack, results = window // 2, []
    candidates = materialize_with_cleanup(
        spark, lambda: join_document_parts(texts, assign_anchors(texts, slack))
    )
    needs_refinement = array_contains("parts.crowded", True)
    while True:
        results.append(candidates.filter(~needs_refinement))
        if candidates.filter(needs_refinement).isEmpty():
            return reduce(DataFrame.unionByName, results)
        slack = slack // _REFINEMENT_FACTOR if slack >= 2 * _REFINEMENT_FACTOR else 0
        candidates = materialize_with_cleanup(
            spark, partial(refine_anchors, candidates.filter(needs_refinement), slack)
        )


def collect_parts_by_document(df: DataFrame, *fields: str) -> DataFrame:
    """Collect each document's distinct ``parts``. Document length bounds the array size."""
    return df.groupBy(*KEY).agg(collect_set(struct(*fields)).alias("parts"))


def join_document_parts(
    texts: DataFrame, parts: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join texts to `collect_parts_by_document` output, using the same plan at any scale.

    The parts table grows with the corpus, so it is never broadcast. A shuffle hash join
    avoids sorting the texts.
    """
    return texts.join(parts.hint("shuffle_hash"), KEY, how)


def iter_segmented_texts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], bytes, Iterator[Segment], bool]]:
    """Yield each row's key, text and segments, and whether it duplicates the previous row's key."""
    previous_key = None
    for block in iter_blocks(batches):
        keys = zip(*(block[name].to_pylist() for name in KEY), strict=True)
        texts = block["text"].cast(pa.large_binary()).to_pylist()
        for key, text, parts in zip(
            keys, texts, iter_tuple_lists(block["parts"]), strict=True
        ):
            yield key, text, map(Segment._make, parts), key == previous_key
            previous_key = key


def _extract_segments(
    batches: Iterator[pa.RecordBatch], units: Tokenizer, window: int, gram: int
) -> Iterator[pa.RecordBatch]:
    """Segment all windows, or only those flagged ``crowded`` if the input has ``parts``."""
    segmenter = Segmenter(window, gram)
    for block in iter_blocks(batches):
        hashes, bounds = units(block["text"])
        mask = window_start_mask(bounds, window)
        if "parts" in block.schema.names:
            mask[:] = False
            for start, parts in zip(
                bounds[:-1], iter_tuple_lists(block["parts"]), strict=True
            ):
                for segment in map(Segment._make, parts):
                    first = start + segment.first
                    mask[
                        first : first + segment.count * segment.repeats
                    ] |= segment.crowded
        for segments in segmenter.segments(hashes, mask):
            row_indices = np.searchsorted(bounds, segments["first"], "right") - 1
            segments["first"] -= bounds[row_indices]
            keys = {name: block[name].take(row_indices) for name in KEY}
            positions = {
                name: segments[name].astype(np.int32) for name in _POSITION_COLUMNS
            }
            yield pa.record_batch(keys | segments | positions)


def _route_segments(
    segments: DataFrame, window: int, max_group: int, within_documents: bool
) -> DataFrame:
    """Collect each document's segments that have candidate matches or need re-anchoring.

    A segment that meets both conditions appears twice.
    """
    segments = materialize(segments)
    repeated = (
        segments.groupBy("anchor")
        .agg(_count_segments())
        .filter("copies > 1")
        .select("anchor")
    )
    segments = materialize(lookup(segments, materialize(repeated), ["anchor"]))
    grouped = lookup(
        segments, _assign_segment_groups(segments, max_group), ["anchor", "content"]
    )

    is_original = _segment_position() == col("original")
    is_representative = (
        is_original if within_documents else col("doc") == col("original.doc")
    )
    refine_flags = array(
        when(col("copies") > 1, False), when(col("given_up") & is_representative, True)
    )
    exploded = grouped.withColumn("crowded", explode(refine_flags)).filter(
        "crowded IS NOT NULL"
    )
    use_single_period = col("crowded") & lit(within_documents)

    # Use powers of two so adjacent anchors of a heavily duplicated passage tend to share a slice count.
    exponent = greatest(ceil(log2(col("copies") / max_group)), lit(0))
    num_slices = least(F.pow(2, exponent), lit(get_shuffle_partitions(segments))).cast(
        "int"
    )
    position_bucket = floor(col("owner.first") / (window * _WINDOWS_PER_GROUP))
    routed = exploded.select(
        *KEY,
        "first",
        "count",
        when(col("given_up"), 0).otherwise(col("offset")).alias("offset"),
        when(use_single_period, 1).otherwise(col("repeats")).alias("repeats"),
        xxhash64("owner.doc", "owner.version", position_bucket, num_slices).alias(
            "home"
        ),
        is_original.alias("original"),
        num_slices.alias("slices"),
        (col("doc") > col("owner.doc")).alias("has_earlier"),
        (col("doc") < col("last_doc")).alias("has_later"),
        "crowded",
    )
    return collect_parts_by_document(routed, *Segment._fields)


def _assign_segment_groups(segments: DataFrame, max_group: int) -> DataFrame:
    """Return the first occurrence (``original``) and comparison group per anchor and content.

    Segments are grouped by anchor, and also by content if the anchor is abandoned (``given_up``).
    Each group has an ``owner`` (its first segment), a ``last_doc`` and a count of ``copies``.
    """
    last_doc = F.max("last_doc").alias("last_doc")
    variants = segments.groupBy("anchor", "content").agg(
        F.min(_segment_position()).alias("owner"),
        F.max("doc").alias("last_doc"),
        _count_segments(),
    )
    variants = materialize(variants)
    anchor_group = struct(
        F.min("owner").alias("owner"), last_doc, F.sum("copies").alias("copies")
    )
    anchors = variants.groupBy("anchor").agg(
        anchor_group.alias("of_anchor"), (F.count("*") > max_group).alias("given_up")
    )
    content_group = struct("owner", "last_doc", "copies")
    group = when(col("given_up"), content_group).otherwise(col("of_anchor"))
    return (
        lookup(variants, anchors, ["anchor"])
        .withColumn("group", group)
        .select(
            "anchor", "content", col("owner").alias("original"), "given_up", "group.*"
        )
    )


def _segment_position() -> Column:
    return struct(*KEY, "first")


def _count_segments() -> Column:
    """Count segments, counting each periodic segment as two."""
    return F.sum(least("repeats", lit(2))).alias("copies")
