"""Approximate nearest-neighbour graph construction with NN-descent (Dong, Charikar and Li, 2011).

NN-descent assumes that a neighbour of a neighbour is likely to be a neighbour. Starting from a
random graph, each pass joins every node's neighbourhood with its members' vectors, scores the
members pairwise, and keeps the top candidates for each node. Nodes are processed in blocks of
bounded size, and a vector is shuffled to a block only once, however many of the block's
neighbourhoods contain it. Shuffled vectors are quantized to one byte per component, which is
precise enough to select links; searches score the full-precision vectors.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    exists,
    explode,
    expr,
    forall,
    get,
    greatest,
    inline,
    lit,
    pmod,
    rint,
    row_number,
    sequence,
    struct,
    transform,
    xxhash64,
)

from gradeflow.llm.corpus import with_row_index
from gradeflow.llm.kernels.arrays import (
    from_lists,
    parent_indices,
    run_starts,
    to_lists,
    to_matrix,
)
from gradeflow.llm.kernels.gaps import delta_encode, delta_decode
from gradeflow.llm.kernels.ranking import top_k_per_group
from gradeflow.llm.neighbour_blocks import ResidentBlocks
from gradeflow.operators.joins import lookup
from gradeflow.sources.workspace import materialize, materialize_with_cleanup

_GRAPH_SCHEMA = "node long, neighbours array<long>, scores array<float>, replaced long"
_CANDIDATES_SCHEMA = "block long, pairs binary, scores array<float>"
_BLOCK_BYTES = 64 << 20
_NEIGHBOURHOOD_BATCH_SIZE = 128
_CANDIDATES_PER_MEMBER = 4
_CANDIDATE_BYTES = 20
_MAX_QUANTIZED_VALUE = 127


@dataclass(frozen=True)
class NeighbourIndex:
    """A graph index for vector search. Identical vectors share a node.

    Attributes:
        rows: ``vec_id`` and ``vector`` of every valid row.
        nodes: ``node``, its ``vector``, the number of rows with that vector (``copies``) and their
            minimum ``vec_id``. Nodes are numbered from 0 in ``vec_id`` order.
        links: ``node`` and its adjacency list, ``links``.
        size: the number of nodes.
        dimensions: the length of the longest vector.
        block_size: the number of consecutive nodes a task processes at once.
    """

    rows: DataFrame
    nodes: DataFrame
    links: DataFrame
    size: int
    dimensions: int
    block_size: int

    def with_block(self, df: DataFrame) -> DataFrame:
        """Add a ``block`` column derived from ``node``."""
        return df.withColumn("block", expr(f"node div {self.block_size}"))

    @cached_property
    def vector_blocks(self) -> ResidentBlocks:
        """Zero-padded vector blocks, built once and reused by all searches of this index."""
        return ResidentBlocks(
            self.with_block(self.nodes), "vector", 0, self.size, self.block_size
        )

    @cached_property
    def link_blocks(self) -> ResidentBlocks:
        """Adjacency list blocks padded with -1, built once and reused by all searches."""
        return ResidentBlocks(
            self.with_block(self.links), "links", -1, self.size, self.block_size
        )


def select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return the distinct ``vec_id`` and ``vector`` pairs of valid rows, with vectors as doubles.

    A row is dropped if its id or its ``embedding`` is null, or if the embedding is empty, all
    zeros, or contains a null, NaN or infinity.
    """
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    columns = col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")
    return embeddings.filter(is_valid).select(*columns).distinct()


def build_index(
    embeddings: DataFrame, degree: int = 32, settled: float = 0.3
) -> NeighbourIndex:
    """Build an inner-product index over the rows returned by `select_valid_vectors`.

    Shorter vectors are treated as zero-padded.

    Args:
        embeddings: ``vec_id`` and ``embedding``. Other columns are ignored; it may be empty.
        degree: the number of neighbours to keep per node.
        settled: the convergence threshold. Iteration stops after the first pass that replaces
            less than this fraction of the neighbours.
    """
    if degree < _CANDIDATES_PER_MEMBER or settled <= 0:
        raise ValueError(
            f"degree must be at least {_CANDIDATES_PER_MEMBER}, and settled positive"
        )
    spark = embeddings.sparkSession
    rows = materialize(select_valid_vectors(embeddings))
    nodes = rows.groupBy("vector").agg(F.min("vec_id"), F.count("*"))
    nodes = nodes.toDF("vector", "vec_id", "copies")
    nodes = nodes.withColumn("order", struct("vec_id", xxhash64("vector")))
    nodes = materialize(with_row_index(nodes, col("order"), "node").drop("order"))
    max_abs = greatest(array_max("vector"), -array_min("vector"))
    stats = nodes.agg(F.count("*"), F.max(F.size("vector")), F.max(max_abs))
    size, dimensions, scale = stats.first()
    block_size = min(
        _BLOCK_BYTES
        // (
            2 * degree * max(dimensions or 0, _CANDIDATES_PER_MEMBER * _CANDIDATE_BYTES)
        ),
        math.ceil(size / spark.sparkContext.defaultParallelism),
    )
    links = nodes.select(
        "node", _with_self_link(sample_nodes("node", 2 * degree, size))
    )
    index = NeighbourIndex(
        rows, nodes, links, size, dimensions or 1, max(block_size, 1)
    )
    if size <= 2 * degree:
        return index

    points = materialize(_quantize_vectors(nodes.withColumn("largest", max_abs), scale))
    update_rate = 1.0
    graph = nodes.select(
        "node",
        array().cast("array<long>").alias("neighbours"),
        array().cast("array<float>").alias("scores"),
    )
    while update_rate >= settled:
        graph = materialize_with_cleanup(
            spark, partial(_run_nn_descent_pass, index, points, graph, degree)
        )
        index = replace(
            index, links=materialize(_build_neighbourhoods(graph, degree, size))
        )
        update_rate = graph.agg(F.sum("replaced")).first()[0] / (size * degree)
    return index


def sample_nodes(seed_col: str, count: int, size: int) -> Column:
    """Sample one node from each of ``count`` disjoint ranges, or all nodes if there are fewer."""
    if size <= count:
        return lit(list(range(size))).cast("array<long>")
    width = size // count
    starts = sequence(lit(0).cast("long"), lit((count - 1) * width), lit(width))
    return transform(
        starts, lambda start: start + pmod(xxhash64(seed_col, start), lit(width))
    )


def best_neighbours(
    portions: Iterable[pa.RecordBatch], degree: int, block_size: int
) -> pa.RecordBatch:
    """Return the top ``neighbours`` of each node in one block, and how many of them are new.

    A hub node receives candidates from every block of the graph. Batches are merged incrementally,
    in any order, so only one batch and the running top-k are held in memory.
    """
    top_k: list[list[np.ndarray]] = []
    for batch in portions:
        nodes, offsets = from_lists(batch["nodes"])
        is_new = batch["is_new"].to_numpy(zero_copy_only=False)[parent_indices(offsets)]
        candidates = [
            nodes,
            *(from_lists(batch[name])[0] for name in ("neighbours", "scores")),
            is_new,
        ]
        nodes, neighbours, scores, is_new = map(
            np.concatenate, zip(*top_k, candidates, strict=True)
        )
        existing_first = np.argsort(is_new, kind="stable")
        sorted_columns = (
            values[existing_first]
            for values in (nodes % block_size, neighbours, scores)
        )
        top_indices = existing_first[top_k_per_group(*sorted_columns, degree)]
        top_k = [
            [values[top_indices] for values in (nodes, neighbours, scores, is_new)]
        ]
    ((nodes, neighbours, scores, is_new),) = top_k
    starts = run_starts(nodes)
    lists = [
        to_lists(values, np.append(starts, len(nodes)))
        for values in (neighbours, scores)
    ]
    replaced_counts = np.add.reduceat(is_new.astype(np.int64), starts)
    names = ["node", "neighbours", "scores", "replaced"]
    return pa.record_batch([nodes[starts], *lists, replaced_counts], names)


def _quantize_vectors(nodes: DataFrame, scale: float) -> DataFrame:
    """Quantize each vector to byte ``codes`` times a ``step``, scaled to keep products in range."""

    def quantize(value: Column) -> Column:
        return rint(value / col("largest") * _MAX_QUANTIZED_VALUE).cast("byte")

    step = (col("largest") / scale / _MAX_QUANTIZED_VALUE).cast("float")
    return nodes.select(
        "node", transform("vector", quantize).alias("codes"), step.alias("step")
    )


def _with_self_link(*links: Column | str) -> Column:
    return array_distinct(concat(array("node"), *links)).alias("links")


def _build_neighbourhoods(graph: DataFrame, degree: int, size: int) -> DataFrame:
    """Link each node to itself, its neighbours, its top reverse neighbours and two random nodes."""
    edges = graph.select("node", inline(arrays_zip("neighbours", "scores")))
    edges = edges.toDF("admirer", "node", "score")
    rank = row_number().over(
        Window.partitionBy("node").orderBy(desc("score"), "admirer")
    )
    reverse_links = edges.withColumn("rank", rank).filter(col("rank") <= degree)
    reverse_links = reverse_links.groupBy("node").agg(
        collect_list("admirer").alias("admirers")
    )
    random_links = sample_nodes("node", 2, size)
    links = _with_self_link("neighbours", coalesce("admirers", array()), random_links)
    return graph.join(reverse_links, "node", "left").select("node", links)


def _run_nn_descent_pass(
    index: NeighbourIndex, points: DataFrame, graph: DataFrame, degree: int
) -> DataFrame:
    """Run one pass and return each node's top ``neighbours`` so far and its ``replaced`` count."""
    threshold = coalesce(get("scores", degree - 1), lit(-math.inf)).alias("to_beat")
    node_data = points.join(graph.select("node", threshold), "node")
    members = index.with_block(index.links).select(
        "block", explode("links").alias("node")
    )
    vectors = lookup(members.distinct(), node_data, ["node"]).groupBy("block")

    layout = {"size": index.size, "block_size": index.block_size}
    pack = partial(_pack_candidates, **layout)
    unpack = partial(_unpack_candidates, **layout)
    select_top_k = partial(best_neighbours, degree=degree, block_size=index.block_size)

    def generate_block_candidates(
        neighbourhoods: pa.Table, members: pa.Table
    ) -> pa.Table:
        return pa.table(pack(*_generate_candidates(neighbourhoods, members, degree)))

    def pack_existing_neighbours(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            neighbours, offsets = from_lists(batch["neighbours"])
            source_nodes = batch["node"].to_numpy()[parent_indices(offsets)]
            yield pack(source_nodes, neighbours, from_lists(batch["scores"])[0])

    def merge_candidates(
        portions: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield select_top_k(map(unpack, portions))

    cogrouped = index.with_block(index.links).groupBy("block").cogroup(vectors)
    candidates = cogrouped.applyInArrow(
        generate_block_candidates, _CANDIDATES_SCHEMA
    ).withColumn("is_new", lit(True))
    existing = graph.mapInArrow(
        pack_existing_neighbours, _CANDIDATES_SCHEMA
    ).withColumn("is_new", lit(False))
    return (
        existing.union(candidates)
        .groupBy("block")
        .applyInArrow(merge_candidates, _GRAPH_SCHEMA)
    )


def _pack_candidates(
    nodes: np.ndarray,
    neighbours: np.ndarray,
    scores: np.ndarray,
    size: int,
    block_size: int,
) -> pa.RecordBatch:
    """Pack candidates into one row per block for the shuffle, encoding each pair as one integer."""
    order = np.lexsort((neighbours, nodes))
    blocks, local_ids = np.divmod(nodes[order], block_size)
    offsets = np.append(run_starts(blocks), len(blocks))
    pairs = delta_encode(local_ids * size + neighbours[order], offsets)
    scores = to_lists(scores[order], offsets)
    return pa.record_batch(
        {"block": blocks[offsets[:-1]], "pairs": pairs, "scores": scores}
    )


def _unpack_candidates(
    portion: pa.RecordBatch, size: int, block_size: int
) -> pa.RecordBatch:
    pairs, offsets = delta_decode(portion["pairs"])
    local_ids, neighbours = np.divmod(pairs, size)
    nodes = portion["block"][0].as_py() * block_size + local_ids
    portion = portion.append_column("nodes", to_lists(nodes, offsets))
    return portion.append_column("neighbours", to_lists(neighbours, offsets))


def _generate_candidates(
    neighbourhoods: pa.Table, members: pa.Table, degree: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Generate candidate neighbours by scoring the members of each neighbourhood pairwise.

    Each member gets the top few other members that outscore its current worst neighbour.
    Returns the nodes, their candidate neighbours, and the scores.
    """
    members = members.sort_by("node")
    nodes = members["node"].to_numpy()
    thresholds = members["to_beat"].to_numpy().astype(np.float32)
    codes = to_matrix(members["codes"], 0)
    links = to_matrix(neighbourhoods["links"], -1, 2)
    steps = members["step"].to_numpy()
    member_indices = np.searchsorted(nodes, links)
    diagonal = np.arange(links.shape[1])
    candidates = []
    for start in range(0, len(links), _NEIGHBOURHOOD_BATCH_SIZE):
        batch_slice = slice(start, start + _NEIGHBOURHOOD_BATCH_SIZE)
        batch_indices = member_indices[batch_slice]
        is_padding = links[batch_slice] < 0
        vectors = codes[batch_indices] * steps[batch_indices][:, :, None]
        scores = vectors @ vectors.transpose(0, 2, 1).copy()
        scores += np.where(is_padding, np.float32(-np.inf), np.float32(0))[:, None, :]
        scores[:, diagonal, diagonal] = -np.inf
        threshold = np.where(is_padding, np.inf, thresholds[batch_indices])
        for _ in range(_CANDIDATES_PER_MEMBER):
            best = scores.argmax(axis=2)[:, :, None]
            score = np.take_along_axis(scores, best, 2)[:, :, 0]
            np.put_along_axis(scores, best, -np.inf, 2)
            candidate_indices = np.take_along_axis(batch_indices, best[:, :, 0], 1)
            is_better = score > threshold
            candidates.append(
                (
                    batch_indices[is_better],
                    candidate_indices[is_better],
                    score[is_better],
                )
            )
    src, dst, scores = map(np.concatenate, zip(*candidates, strict=True))
    top_indices = top_k_per_group(src, nodes[dst], scores, degree)
    return nodes[src[top_indices]], nodes[dst[top_indices]], scores[top_indices]
