"""Exact BM25 ranking of documents for text queries, using integer scores.

The index is partitioned by document into segments of bounded size. Each is built in the task that
reads its texts, so no text is shuffled and posting lists stay short even for common terms. A search
fetches only the posting lists of the query terms. In each segment it builds range-maximum tables
and searches document intervals best first; see `gradeflow.llm.kernels.interval_search`. A small
sample of the segments is searched first to set score thresholds for pruning the rest.

A term is a run of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    ln,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    row_number,
    translate,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from gradeflow.llm.corpus import get_shuffle_partitions, sanitized_text
from gradeflow.llm.kernels.arrays import lengths_to_offsets, run_starts
from gradeflow.llm.kernels.interval_search import ImpactLists, find_top_k_documents
from gradeflow.llm.kernels.postings import (
    MAX_DOCUMENTS,
    POSTING_DTYPE,
    build_inverted_index,
)
from gradeflow.llm.kernels.text import iter_blocks, utf8_bytes
from gradeflow.operators.joins import lookup
from gradeflow.sources.workspace import materialize, materialize_hash_partitions

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Each segment has one document metadata row, with a null term, and one row per posting list.
_INDEX_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "term": pa.string(),
        "holders": pa.int64(),
        "postings": pa.binary(),
    }
)
_HIT_SCHEMA = pa.schema(
    {"query": pa.int64(), "doc_id": pa.int64(), "score": pa.int64()}
)
_ROWS_PER_BATCH = 10_000
# About one in this many segments is sampled and searched first.
_SAMPLE_STRIDE = 8


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters as integers: ``k1_tenths`` is k1 * 10 and ``b_percent`` is b * 100."""

    k1_tenths: int = 8
    b_percent: int = 75

    def impacts(
        self,
        term_freqs: np.ndarray,
        doc_indices: np.ndarray,
        doc_lengths: list[int],
        corpus: tuple[int, int],
    ) -> np.ndarray:
        """Return the saturated term frequency of each posting, in millionths.

        ``corpus`` holds the document count and the total term count.
        """
        (num_docs, total_terms), b = corpus, self.b_percent
        norms = np.array(
            [100 - b + b * length * num_docs // total_terms for length in doc_lengths]
        )
        term_freqs = term_freqs.astype(np.int64)
        return (
            1_000_000_000
            * term_freqs
            // (1000 * term_freqs + self.k1_tenths * norms[doc_indices])
        )


@dataclass(frozen=True)
class LexicalIndex:
    """An inverted index of all terms. Its ``rows`` can be saved as Parquet and reloaded later."""

    rows: DataFrame

    @property
    def segments(self) -> DataFrame:
        """One row per segment, with ascending ``doc_ids`` and document ``lengths`` in terms."""
        return self.rows.where(isnull("term")).select("segment", "doc_ids", "lengths")

    @property
    def lists(self) -> DataFrame:
        """The document frequency (``holders``) and ``postings`` per segment and ``term``."""
        return self.rows.where(isnotnull("term")).drop("doc_ids", "lengths")


def build_lexical_index(docs: DataFrame, segment_bytes: int = 16 << 20) -> LexicalIndex:
    """Build a full-text index in segments of about ``segment_bytes``, or one oversized text.

    Null and empty texts have no terms and are excluded from corpus statistics. Duplicate rows are
    indexed separately, null ids are kept, other columns are ignored, and empty input produces an
    empty index.
    """
    texts = docs.select(col("doc_id").cast("long"), sanitized_text())
    index_partition = partial(_index_segments, segment_bytes=segment_bytes)
    return LexicalIndex(
        materialize(texts.mapInArrow(index_partition, from_arrow_schema(_INDEX_SCHEMA)))
    )


def explode_terms() -> Column:
    """Tokenize the ``text`` column and explode it into one row per ``term`` occurrence."""
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return explode(regexp_extract_all(lowercased, lit(TERM_PATTERN), 0)).alias("term")


def rank_documents(
    index: LexicalIndex,
    items: DataFrame,
    k: int = 10,
    scoring: Bm25 = Bm25(),
    terms_at_once: int = 1 << 19,
) -> DataFrame:
    """Return the top ``k`` documents per item as ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Each distinct (``item_id``, ``text``) pair in ``items`` is a query, even if the id is null.
    Terms are weighted by their frequency in the query. Only positive scores are returned, so an
    item with no indexed terms produces no rows. Ties are broken by ascending ``doc_id``, nulls last.

    Queries are broadcast in batches of about ``terms_at_once`` terms (32 bytes each), so the
    number of queries is not limited by broadcast size.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = items.select("item_id", sanitized_text()).distinct()
    queries = materialize(queries.withColumn("query", monotonically_increasing_id()))
    query_terms = materialize(
        queries.select("query", explode_terms()).groupBy("query", "term").count()
    )

    segments = materialize(index.segments)
    doc_lengths = segments.select(explode("lengths").alias("length")).where(
        col("length") > 0
    )
    corpus_stats = tuple(doc_lengths.agg(count("*"), F.sum("length")).first())
    search = _Search(segments, index.lists, corpus_stats, scoring, k)
    batches = materialize_hash_partitions(
        query_terms, ["query"], math.ceil(query_terms.count() / terms_at_once) or 1
    )
    hits = reduce(DataFrame.union, map(search.answer, batches))
    return hits.join(queries.drop("text"), "query").select(
        "item_id", "rank", "doc_id", "score"
    )


@dataclass(frozen=True)
class _Search:
    segments: DataFrame
    lists: DataFrame
    corpus: tuple[int, int]
    scoring: Bm25
    k: int

    def answer(self, query_terms: DataFrame) -> DataFrame:
        """Return ranked hits for one batch of (``query``, ``term``, ``count``) rows."""
        terms = query_terms.select("term").distinct()
        terms = materialize(terms.withColumn("term_no", monotonically_increasing_id()))
        lists = materialize(lookup(self.lists, terms, ["term"]).drop("term"))
        idf = floor(1000 * ln((2 * self.corpus[0] + 2) / (2 * F.sum("holders") + 1)))
        term_idfs = (
            lists.groupBy("term_no").agg(idf.alias("rarity")).join(terms, "term_no")
        )
        weight = (col("count") * col("rarity")).alias("weight")
        weighted_terms = lookup(query_terms, term_idfs, ["term"]).select(
            "query", "term_no", weight
        )
        weighted_terms = materialize(weighted_terms.where(col("weight") > 0))

        is_sampled = pmod(xxhash64("segment"), lit(_SAMPLE_STRIDE)) == 0
        sample_hits = self._hits(
            is_sampled, lists, weighted_terms.withColumn("floor", lit(1))
        )
        sample_hits = materialize(self._ranked(sample_hits))
        thresholds = sample_hits.where(col("rank") == self.k).select(
            "query", col("score").alias("floor")
        )
        terms_with_thresholds = weighted_terms.join(thresholds, "query", "left").fillna(
            {"floor": 1}
        )
        remaining_hits = self._hits(~is_sampled, lists, terms_with_thresholds)
        return self._ranked(remaining_hits.union(sample_hits.drop("rank")))

    def _hits(
        self, segment_filter: Column, lists: DataFrame, weighted_terms: DataFrame
    ) -> DataFrame:
        """Return the top documents scoring at least ``floor``, per query and selected segment."""
        query_batch = weighted_terms.toArrow().sort_by(
            [("query", "ascending"), ("term_no", "ascending")]
        )
        queries_bc = lists.sparkSession.sparkContext.broadcast(query_batch)
        search = partial(
            _search_segment, corpus=self.corpus, scoring=self.scoring, k=self.k
        )
        # Search is expensive for its input size, so fix the partition count to prevent coalescing.
        grouped_segments, grouped_lists = (
            df.repartition(get_shuffle_partitions(df), "segment").groupBy("segment")
            for df in (
                self.segments.where(segment_filter),
                lists.where(segment_filter).drop("holders"),
            )
        )
        return grouped_segments.cogroup(grouped_lists).applyInArrow(
            lambda segment, postings: search(segment, postings, queries_bc.value),
            from_arrow_schema(_HIT_SCHEMA),
        )

    def _ranked(self, hits: DataFrame) -> DataFrame:
        window = Window.partitionBy("query").orderBy(
            desc("score"), asc_nulls_last("doc_id")
        )
        return hits.withColumn("rank", row_number().over(window)).where(
            col("rank") <= self.k
        )


def _index_segments(
    batches: Iterator[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    first_segment_id = TaskContext.get().partitionId() << 32
    for segment_id, docs in enumerate(
        _batch_into_segments(batches, segment_bytes), start=first_segment_id
    ):
        docs = docs.sort_by("doc_id")
        doc_lengths, terms, doc_freqs, postings = build_inverted_index(
            docs["text"].combine_chunks()
        )
        yield from _build_index_batches(
            segment_id, doc_ids=[docs["doc_id"].to_pylist()], lengths=[doc_lengths]
        )
        yield from _build_index_batches(
            segment_id, term=terms, holders=doc_freqs, postings=postings
        )


def _batch_into_segments(
    batches: Iterator[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.Table]:
    """Group consecutive rows into segment-sized tables."""
    buffer, num_rows, num_bytes = [], 0, 0
    for block in iter_blocks(batches):
        for batch in pa.table(block).to_batches(_ROWS_PER_BATCH):
            if buffer and (
                num_rows + len(batch) > MAX_DOCUMENTS
                or num_bytes + batch.nbytes > segment_bytes
            ):
                yield pa.Table.from_batches(buffer)
                buffer, num_rows, num_bytes = [], 0, 0
            buffer = [*buffer, batch]
            num_rows = num_rows + len(batch)
            num_bytes = num_bytes + batch.nbytes
    if buffer:
        yield pa.Table.from_batches(buffer)


def _build_index_batches(
    segment: int, **columns: pa.Array | np.ndarray | list
) -> list[pa.RecordBatch]:
    num_rows = max(map(len, columns.values()))
    null_columns = {
        field.name: pa.nulls(num_rows, field.type) for field in _INDEX_SCHEMA
    }
    table = pa.table(
        null_columns | columns | {"segment": np.full(num_rows, segment)}, _INDEX_SCHEMA
    )
    return table.to_batches(_ROWS_PER_BATCH)


def _search_segment(
    segment: pa.Table,
    lists: pa.Table,
    queries: pa.Table,
    corpus: tuple[int, int],
    scoring: Bm25,
    k: int,
) -> pa.Table:
    if not len(lists):
        return _HIT_SCHEMA.empty_table()
    lists, (doc_metadata,) = lists.sort_by("term_no"), segment.to_pylist()
    data, offsets = utf8_bytes(lists["postings"].combine_chunks())
    postings = data.view(POSTING_DTYPE)
    impacts = scoring.impacts(
        postings["count"], postings["place"], doc_metadata["lengths"], corpus
    )
    has_impact = impacts > 0
    offsets = lengths_to_offsets(has_impact)[offsets // POSTING_DTYPE.itemsize]
    if not offsets[-1]:
        return _HIT_SCHEMA.empty_table()
    index = ImpactLists(postings["place"][has_impact], impacts[has_impact], offsets)

    segment_term_ids = lists["term_no"].to_numpy()
    queries = queries.filter(np.isin(queries["term_no"].to_numpy(), segment_term_ids))
    query_ids, weights, thresholds = (
        queries[name].to_numpy() for name in ("query", "weight", "floor")
    )
    list_indices = np.searchsorted(segment_term_ids, queries["term_no"].to_numpy())
    hits = {name: [] for name in _HIT_SCHEMA.names}
    for start, end in pairwise([*run_starts(query_ids), len(query_ids)]):
        terms = slice(start, end)
        doc_indices, scores = find_top_k_documents(
            index, list_indices[terms], weights[terms], k, thresholds[start]
        )
        hits["query"] += [query_ids[start]] * len(doc_indices)
        hits["doc_id"] += [
            doc_metadata["doc_ids"][doc_index] for doc_index in doc_indices
        ]
        hits["score"] += scores.tolist()
    return pa.table(hits, _HIT_SCHEMA)
