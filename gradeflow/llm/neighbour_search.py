"""Batched greedy beam search over a nearest-neighbour graph.

Each query keeps a beam of the highest-scoring nodes seen so far. Each step expands the best
unexpanded nodes, scores their neighbours in the blocks that store them, and adds those that
outscore the beam's worst entry. Neither the graph nor the queries are broadcast or collected,
no step shuffles the graph, and queries with identical vectors share one search.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    arrow_udf,
    coalesce,
    col,
    concat,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    size,
    sort_array,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import BinaryType

from gradeflow.llm.kernels.arrays import (
    lengths_to_offsets,
    from_lists,
    parent_indices,
    local_indices,
    to_lists,
    to_matrix,
)
from gradeflow.llm.kernels.gaps import delta_encode, delta_decode
from gradeflow.llm.kernels.ranking import top_k_per_group, distinct_pairs
from gradeflow.llm.neighbour_blocks import build_block_requests
from gradeflow.llm.neighbour_graph import (
    NeighbourIndex,
    sample_nodes,
    select_valid_vectors,
)
from gradeflow.operators.joins import lookup
from gradeflow.sources.workspace import materialize, materialize_with_cleanup

_FRONTIER_SCHEMA = "block long, group long, query long, nodes binary"
_REACHED_SCHEMA = "group long, query long, links binary"
_REQUEST_SCHEMA = "block long, group long, query long, vector array<double>, to_beat double, nodes binary"
_REPLY_SCHEMA = "group long, query long, nodes binary, scores array<double>"
_BEAM_SCHEMA = (
    "group long, query long, vector array<double>, to_beat double, nodes array<long>, "
    "scores array<double>, followed array<boolean>, frontier array<long>"
)
_QUERIES_PER_GROUP = 64
_ENTRY_POINTS = 256
_FIRST_BREADTH, _WIDENING = 16, 4


def search(
    index: NeighbourIndex, queries: DataFrame, k: int, beam: int = 256
) -> DataFrame:
    """Return the approximate top ``k`` indexed rows by inner product for each query.

    Args:
        index: the graph to search.
        queries: ``vec_id`` and ``embedding``, filtered by `select_valid_vectors`. Rows with a
            query's own id are excluded from its results. If an id has several vectors, each is
            a separate query and a separate candidate.
        k: the number of rows to return per query; all candidates, if there are fewer.
        beam: the beam width in nodes per query. Larger values are slower but improve recall.

    Returns:
        ``query_id``, 1-based ``rank``, ``vec_id`` and the exact ``score``; ties go to the lower id.
    """
    spark = queries.sparkSession
    beam = max(beam, 2 * (k + 1))
    queries = select_valid_vectors(queries)
    unique_queries = _with_matching_node(index, queries.select("vector").distinct())
    unique_queries = materialize(
        unique_queries.withColumn("query", monotonically_increasing_id())
    )
    num_groups = math.ceil(unique_queries.count() / _QUERIES_PER_GROUP) or 1
    beams = unique_queries.select(
        pmod(xxhash64("query"), lit(num_groups)).alias("group"),
        "query",
        "vector",
        lit(-math.inf).alias("to_beat"),
        array().cast("array<long>").alias("nodes"),
        array().cast("array<double>").alias("scores"),
        array().cast("array<boolean>").alias("followed"),
        _entry_points(index, max(_ENTRY_POINTS, k + 1)).alias("links"),
    )
    reached = beams.select("group", "query", "links")
    breadth = _FIRST_BREADTH
    finished = []
    while True:
        breadth = min(breadth, beam)
        update = partial(_update_beams, beam=beam, breadth=breadth, watched=2 * k)
        beams = materialize_with_cleanup(
            spark, partial(_run_search_step, index, beams, reached, update)
        )
        finished.append(beams.filter(size("frontier") == 0))
        beams = beams.filter(size("frontier") > 0)
        breadth = breadth * _WIDENING
        if beams.isEmpty():
            query_rows = lookup(
                queries, unique_queries.select("vector", "query"), ["vector"]
            )
            return _rerank_top_k(
                index, query_rows, reduce(DataFrame.union, finished), k
            )
        reached = _expand_frontier(index, beams)


def inner_product(left: str, right: str) -> Column:
    """Compute the inner product of two vectors of doubles, zero-padding the shorter one."""
    products = zip_with(left, right, lambda x, y: coalesce(x * y, lit(0.0)))
    return aggregate(products, lit(0.0), lambda total, product: total + product)


def _with_matching_node(index: NeighbourIndex, vectors: DataFrame) -> DataFrame:
    """Add the ``node`` that matches each vector, if any.

    A hash is a safe join key here because the node is only used as an entry point.
    """
    digest = xxhash64("vector").alias("digest")
    nodes = index.nodes.groupBy(digest).agg(F.min("node").alias("node"))
    return lookup(vectors.select("vector", digest), nodes, ["digest"], "left").drop(
        "digest"
    )


def _entry_points(index: NeighbourIndex, count: int) -> Column:
    """Return delta-encoded entry points: random nodes plus the query's matching node, if any."""

    @arrow_udf(BinaryType())
    def encode_nodes(nodes: pa.Array) -> pa.Array:
        return delta_encode(*from_lists(nodes))

    matching_node = array_compact(array("node"))
    return encode_nodes(
        sort_array(concat(matching_node, sample_nodes("vector", count, index.size)))
    )


def _expand_frontier(index: NeighbourIndex, beams: DataFrame) -> DataFrame:
    """Return the outgoing ``links`` of each beam's frontier, one row per query and source block."""
    block_size = index.block_size

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, offsets = from_lists(batch["frontier"])
            query_keys = pa.table(batch.select(["group", "query"]))
            yield from build_block_requests(
                query_keys, parent_indices(offsets), nodes, block_size
            ).to_batches()

    requests = beams.select("group", "query", "frontier").mapInArrow(
        build_requests, _FRONTIER_SCHEMA
    )
    handler = partial(_lookup_neighbours, block_size=block_size)
    return index.link_blocks.serve(requests, handler, _REACHED_SCHEMA)


def _lookup_neighbours(
    links: np.ndarray, requests: pa.RecordBatch, block_size: int
) -> pa.RecordBatch:
    nodes, offsets = delta_decode(requests["nodes"])
    neighbours = links[nodes % block_size]
    is_link = neighbours >= 0
    rows, neighbours = distinct_pairs(
        parent_indices(offsets).repeat(is_link.sum(axis=1)), neighbours[is_link]
    )
    offsets = lengths_to_offsets(np.bincount(rows, minlength=len(requests)))
    return requests.select(["group", "query"]).append_column(
        "links", delta_encode(neighbours, offsets)
    )


def _run_search_step(
    index: NeighbourIndex,
    beams: DataFrame,
    reached: DataFrame,
    update: Callable[..., pa.Table],
) -> DataFrame:
    """Score the candidate ``links`` in ``reached`` and return the updated beams."""
    build_requests = partial(_build_score_requests, block_size=index.block_size)
    grouped_queries = beams.select("group", "query", "vector", "to_beat").groupBy(
        "group"
    )
    reached = reached.toDF("its_group", "its_query", "links").groupBy("its_group")
    requests = grouped_queries.cogroup(reached).applyInArrow(
        build_requests, _REQUEST_SCHEMA
    )
    handler = partial(_score_candidates, block_size=index.block_size)
    replies = index.vector_blocks.serve(requests, handler, _REPLY_SCHEMA).groupBy(
        "group"
    )
    return beams.groupBy("group").cogroup(replies).applyInArrow(update, _BEAM_SCHEMA)


def _build_score_requests(
    askers: pa.Table, reached: pa.Table, *, block_size: int
) -> pa.Table:
    """Build one scoring request for each query and each block that contains its candidates."""
    askers = askers.sort_by("query")
    links, offsets = delta_decode(reached["links"])
    rows = np.searchsorted(askers["query"].to_numpy(), reached["its_query"].to_numpy())
    return build_block_requests(
        askers, np.repeat(rows, np.diff(offsets)), links, block_size
    )


def _score_candidates(
    vectors: np.ndarray, requests: pa.RecordBatch, block_size: int
) -> pa.RecordBatch:
    """Return the nodes and scores that meet each request's threshold, dropping empty replies."""
    nodes, offsets = delta_decode(requests["nodes"])
    width = vectors.shape[1]
    scores = np.empty(len(nodes))
    query_vectors = to_matrix(requests["vector"], 0, width)[:, :width]
    for vector, (start, end) in zip(query_vectors, pairwise(offsets), strict=True):
        scores[start:end] = vectors.take(nodes[start:end] % block_size, axis=0) @ vector
    accepted_indices = np.flatnonzero(
        scores >= np.repeat(requests["to_beat"].to_numpy(), np.diff(offsets))
    )
    offsets = np.searchsorted(accepted_indices, offsets)
    replies = requests.select(["group", "query"]).append_column(
        "nodes", delta_encode(nodes[accepted_indices], offsets)
    )
    replies = replies.append_column(
        "scores", to_lists(scores[accepted_indices], offsets)
    )
    return replies.filter(np.diff(offsets) > 0)


def _update_beams(
    beams: pa.Table, replies: pa.Table, *, beam: int, breadth: int, watched: int
) -> pa.Table:
    """Merge replies into the beams and put up to ``breadth`` unexpanded nodes on each ``frontier``.

    A search terminates once its top ``watched`` nodes and at least half of its beam have been
    expanded.
    """
    beams = beams.sort_by("query")
    decoded_nodes = to_lists(*delta_decode(replies["nodes"]))
    replies = replies.drop_columns("nodes").append_column("nodes", decoded_nodes)
    existing = beams.select(replies.column_names)
    merged = pa.concat_tables([existing, replies], promote_options="permissive")
    (nodes, offsets), (scores, _) = from_lists(merged["nodes"]), from_lists(
        merged["scores"]
    )
    rows = np.searchsorted(beams["query"].to_numpy(), merged["query"].to_numpy())[
        parent_indices(offsets)
    ]
    is_expanded = from_lists(beams["followed"])[0]
    top_indices = top_k_per_group(rows, nodes, scores, beam)
    is_open = ~np.pad(is_expanded, (0, len(nodes) - len(is_expanded)))[top_indices]
    rows, nodes, scores = rows[top_indices], nodes[top_indices], scores[top_indices]

    def count_per_beam(selector: np.ndarray | slice) -> np.ndarray:
        return np.bincount(rows[selector], minlength=len(beams))

    offsets = lengths_to_offsets(sizes := count_per_beam(slice(None)))
    is_active = (count_per_beam(is_open & (local_indices(offsets) < watched)) > 0) | (
        2 * count_per_beam(is_open) > sizes
    )
    in_frontier = is_open & is_active[rows]
    in_frontier[in_frontier] = (
        local_indices(lengths_to_offsets(count_per_beam(in_frontier))) < breadth
    )
    thresholds = np.full(len(beams), -np.inf)
    thresholds[sizes == beam] = scores[offsets[1:][sizes == beam] - 1]
    return pa.table(
        {name: beams[name] for name in ("group", "query", "vector")}
        | {
            "to_beat": thresholds,
            "nodes": to_lists(nodes, offsets),
            "scores": to_lists(scores, offsets),
            "followed": to_lists(~is_open | in_frontier, offsets),
            "frontier": to_lists(
                nodes[in_frontier], lengths_to_offsets(count_per_beam(in_frontier))
            ),
        }
    )


def _rerank_top_k(
    index: NeighbourIndex, askers: DataFrame, beams: DataFrame, k: int
) -> DataFrame:
    """Rerank the rows of each beam's best nodes by exact score and keep the top ``k``.

    Among duplicate vectors, only the ``k + 1`` lowest ids can appear in any result.
    """
    shared_nodes = materialize(
        index.nodes.filter("copies > 1").select("node", "vector")
    )
    duplicate_rank = row_number().over(Window.partitionBy("node").orderBy("vec_id"))
    duplicates = lookup(index.rows, shared_nodes, ["vector"]).withColumn(
        "copy", duplicate_rank
    )
    lowest_id_rows = duplicates.filter(col("copy") <= k + 1).drop("copy")
    rows = index.nodes.filter("copies = 1").drop("copies").unionByName(lowest_id_rows)
    askers = askers.withColumnsRenamed({"vec_id": "query_id", "vector": "wanted"})
    top_nodes = beams.select("query", explode(F.slice("nodes", 1, 2 * k)).alias("node"))
    candidates = lookup(lookup(askers, top_nodes, ["query"]), rows, ["node"]).filter(
        "vec_id <> query_id"
    )
    scored = candidates.withColumn("score", inner_product("wanted", "vector"))
    rank_window = Window.partitionBy("query", "query_id").orderBy(
        desc("score"), "vec_id"
    )
    ranked = scored.withColumn("rank", row_number().over(rank_window))
    return ranked.filter(col("rank") <= k).select("query_id", "rank", "vec_id", "score")
