"""A persistent lexical index with incremental batch updates and bucket-pruned reads.

Postings store raw term frequencies, and corpus statistics are computed at query time. A new batch
therefore only appends segments, and scores match those of a full rebuild. Posting lists are
bucketed by term, so a small query set reads only a few buckets, regardless of corpus size.
Documents are deleted by pruning their segments' posting lists, which does not require their text.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from gradeflow.llm.corpus import sanitized_text
from gradeflow.llm.kernels.postings import filter_postings
from gradeflow.llm.lexical_search import (
    Bm25,
    LexicalIndex,
    build_lexical_index,
    explode_terms,
    rank_documents,
)
from gradeflow.operators.joins import lookup, semi_join
from gradeflow.sources.buckets import KeySelection
from gradeflow.sources.store import Snapshot, Store
from gradeflow.sources.workspace import ObservedMetrics, materialize, short_lived_steps

SEGMENTS = "index_segments"
POSTING_LISTS = "posting_lists"

_NEXT_SEGMENT = "next_segment"


@short_lived_steps()
def index_batch(store: Store, docs: DataFrame, name: str) -> Snapshot:
    """Atomically add a batch of documents to the store's index.

    A batch whose ``name`` is already indexed is skipped, so an interrupted job is safe to retry.
    Malformed rows are handled as in `build_lexical_index`, and ids are not deduplicated across
    batches. An empty batch does not affect search results.
    """
    draft = store.draft()
    batch_marker = f"indexed:{name}"
    if batch_marker in draft.marks:
        return draft.publish()
    index = build_lexical_index(docs)
    segment_offset = draft.marks.get(_NEXT_SEGMENT, 0)
    index = LexicalIndex(
        index.rows.withColumn("segment", col("segment") + segment_offset)
    )
    metrics = ObservedMetrics(last=F.max("segment"))
    draft.append(SEGMENTS, metrics.on(index.segments))
    write = draft.append if POSTING_LISTS in draft else draft.replace
    write(POSTING_LISTS, index.lists, bucket_by="term")
    draft.marks.update(
        {batch_marker: True, _NEXT_SEGMENT: (metrics["last"] or segment_offset) + 1}
    )
    return draft.publish()


@short_lived_steps()
def remove_documents(store: Store, removed: DataFrame) -> Snapshot:
    """Atomically delete all indexed documents whose ``doc_id`` appears in ``removed``.

    Later searches score as if those documents had never been indexed. Unknown, duplicate and null
    ids are ignored, so the call is idempotent. Each document is tombstoned in its segment, so only
    the posting lists that contained it change, and only their buckets are rewritten. Each group
    processed holds one segment.
    """
    draft = store.draft()
    deleted_ids = removed.select(col("doc_id").cast("long"), lit(True).alias("is_gone"))
    deleted_ids = materialize(deleted_ids.distinct())
    segments = draft.read(SEGMENTS)
    affected = (
        semi_join(_explode_segment_docs(segments), deleted_ids, ["doc_id"])
        .select("segment")
        .distinct()
    )
    if (affected := materialize(affected)).isEmpty():
        return draft.publish()
    tombstoned = _tombstone_documents(
        semi_join(segments, affected, ["segment"]), deleted_ids
    )
    tombstoned = draft.merge(SEGMENTS, tombstoned, ["segment"])
    lists = semi_join(draft.read(POSTING_LISTS), affected, ["segment"])
    cogrouped = tombstoned.groupBy("segment").cogroup(lists.groupBy("segment"))
    pruned = materialize(cogrouped.applyInArrow(_prune_posting_lists, lists.schema))
    non_empty_lists = pruned.filter(col("holders") > 0)
    terms = KeySelection(pruned, "term")
    draft.merge(
        POSTING_LISTS,
        non_empty_lists,
        ["term", "segment"],
        replacing=pruned,
        within=terms,
    )
    return draft.publish()


def load_index_for_items(snapshot: Snapshot, items: DataFrame) -> LexicalIndex:
    """Load the subset of the stored index needed to run the queries in ``items``."""
    terms = KeySelection(items.select(sanitized_text()).select(explode_terms()), "term")
    lists = snapshot.read_around(POSTING_LISTS, terms)
    return LexicalIndex(
        snapshot.read(SEGMENTS).unionByName(lists, allowMissingColumns=True)
    )


def search_index(
    store: Store, items: DataFrame, k: int = 10, scoring: Bm25 = Bm25()
) -> DataFrame:
    """Run `rank_documents` over all batches published so far."""
    return rank_documents(
        load_index_for_items(store.snapshot(), items), items, k, scoring
    )


def _explode_segment_docs(segments: DataFrame) -> DataFrame:
    exploded = posexplode(arrays_zip("doc_ids", "lengths"))
    segment_docs = segments.select("segment", exploded).select(
        "segment", "pos", "col.*"
    )
    return segment_docs.toDF("segment", "place", "doc_id", "length")


def _tombstone_documents(segments: DataFrame, deleted_ids: DataFrame) -> DataFrame:
    """Return the segments with a null id and zero length at each deleted document's position."""
    is_live = isnull("is_gone")
    entry = struct(
        "place",
        when(is_live, col("doc_id")).alias("doc_ids"),
        when(is_live, col("length")).otherwise(0).alias("lengths"),
    )
    grouped = lookup(
        _explode_segment_docs(segments), deleted_ids, ["doc_id"], "left"
    ).groupBy("segment")
    entries = grouped.agg(sort_array(collect_list(entry)).alias("entries"))
    return entries.select("segment", "entries.doc_ids", "entries.lengths")


def _prune_posting_lists(segment: pa.Table, lists: pa.Table) -> pa.Table:
    """Drop postings for a segment's tombstoned documents and return only the changed lists."""
    if not len(lists):
        return lists
    is_live = np.array(segment["lengths"][0].as_py()) > 0
    doc_freqs, postings = filter_postings(lists["postings"].combine_chunks(), is_live)
    pruned = lists.drop_columns(["holders", "postings"])
    pruned = pruned.append_column("holders", [doc_freqs]).append_column(
        "postings", postings
    )
    return pruned.filter(doc_freqs < lists["holders"].to_numpy())
