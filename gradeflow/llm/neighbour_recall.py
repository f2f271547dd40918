"""Recall measurement and minimum-recall enforcement for nearest-neighbour graph search.

With a fixed beam width, recall drops as the table grows, so a bounded sample of probe queries is
also searched exactly as ground truth. If recall is too low, the beam width is tuned on the probes
alone. If no width is sufficient, all queries fall back to exact search.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    monotonically_increasing_id,
    row_number,
    xxhash64,
)

from gradeflow.llm.kernels.arrays import to_matrix
from gradeflow.llm.neighbour_graph import NeighbourIndex, select_valid_vectors
from gradeflow.llm.neighbour_search import search
from gradeflow.operators.joins import semi_join
from gradeflow.sources.workspace import (
    materialize,
    materialize_with_cleanup,
    materialize_hash_partitions,
)

_QUERY_BATCH_SIZE = 256


class MeasuredSearch(NamedTuple):
    """Search results (``found``), measured ``recall``, and ``beam`` width (``None`` if exact)."""

    found: DataFrame
    recall: float
    beam: int | None


def search_with_recall(
    index: NeighbourIndex,
    queries: DataFrame,
    k: int,
    min_recall: float = 0.92,
    beam: int = 256,
    max_beam: int = 4096,
    max_probes: int = 256,
) -> MeasuredSearch:
    """Run `search` on all queries, widening the beam until `measure_recall` reaches ``min_recall``.

    The default targets a true recall of 0.9, with a margin for the probes' sampling error. Start
    later searches of the same index from the returned beam width. ``max_beam`` bounds task memory;
    if recall is still too low at that width, this falls back to `exact_search`, so the measured
    recall always meets the target. Invalid rows, duplicates and empty tables are handled as in
    `search`.
    """
    if not 0 <= min_recall <= 1 or min(k, beam, max_probes) < 1:
        raise ValueError(
            "min_recall must be a share, and k, beam and max_probes positive"
        )
    probes = _sample_probe_queries(queries, max_probes)
    beam_limit = min(max_beam, index.size)
    ground_truth = exact_search(index, probes, k)

    def search_and_measure(query_df: DataFrame, width: int) -> MeasuredSearch:
        results = materialize_with_cleanup(
            query_df.sparkSession, partial(search, index, query_df, k, width)
        )
        return MeasuredSearch(results, _compute_recall(results, ground_truth), width)

    result = search_and_measure(queries, beam)
    while result.recall < min_recall and beam < beam_limit:
        beam = min(2 * beam, beam_limit)
        if search_and_measure(probes, beam).recall >= min_recall:
            result = search_and_measure(queries, beam)
    if result.recall < min_recall:
        return MeasuredSearch(exact_search(index, queries, k), 1.0, None)
    return result


def exact_search(
    index: NeighbourIndex, queries: DataFrame, k: int, block_bytes: int = 16 << 20
) -> DataFrame:
    """Return the exact top ``k`` rows per query by brute force, in the same format as `search`.

    Queries are broadcast in blocks of about ``block_bytes``; each block scans all indexed rows.
    """
    valid_queries = select_valid_vectors(queries)
    valid_queries = materialize(
        valid_queries.withColumn("query", monotonically_increasing_id())
    )
    num_blocks = (
        math.ceil(valid_queries.count() * 8 * (index.dimensions + 2) / block_bytes) or 1
    )
    blocks = materialize_hash_partitions(valid_queries, ["query"], num_blocks)
    return reduce(
        DataFrame.union, (_exact_search_block(index, block, k) for block in blocks)
    )


def measure_recall(
    index: NeighbourIndex,
    queries: DataFrame,
    results: DataFrame,
    k: int,
    max_probes: int = 256,
) -> float:
    """Estimate recall@k for the ``results`` returned by `search`.

    A deterministic sample of at most ``max_probes`` queries is broadcast and scored against every
    indexed row. If the ground truth is empty, the recall is 1.
    """
    return _compute_recall(
        results, exact_search(index, _sample_probe_queries(queries, max_probes), k)
    )


def _compute_recall(results: DataFrame, ground_truth: DataFrame) -> float:
    total = ground_truth.count()
    return (
        semi_join(results, ground_truth, ["query_id", "vec_id"]).count() / total
        if total
        else 1.0
    )


def _sample_probe_queries(queries: DataFrame, count: int) -> DataFrame:
    sample = select_valid_vectors(queries).orderBy(xxhash64("vec_id")).limit(count)
    return materialize(sample.withColumnRenamed("vector", "embedding"))


def _exact_search_block(index: NeighbourIndex, block: DataFrame, k: int) -> DataFrame:
    width = index.dimensions
    query_table = block.withColumn("vector", F.slice("vector", 1, width)).toArrow()
    broadcast_queries = block.sparkSession.sparkContext.broadcast(
        query_table.combine_chunks()
    )

    def select_top_k_per_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in (batch.sort_by("vec_id") for batch in batches):
            ids = batch["vec_id"].to_numpy()
            vectors = to_matrix(batch["vector"], 0, width)
            for query_batch in broadcast_queries.value.to_batches(_QUERY_BATCH_SIZE):
                scores = np.einsum(
                    "qd,rd->qr", to_matrix(query_batch["vector"], 0, width), vectors
                )
                scores[query_batch["vec_id"].to_numpy()[:, None] == ids] = -np.inf
                top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                yield pa.record_batch(
                    {
                        "query": query_batch["query"]
                        .to_numpy()
                        .repeat(top_indices.shape[1]),
                        "query_id": query_batch["vec_id"]
                        .to_numpy()
                        .repeat(top_indices.shape[1]),
                        "vec_id": ids[top_indices.ravel()],
                        "score": np.take_along_axis(scores, top_indices, 1).ravel(),
                    }
                )

    # Each batch emits its top k for every query, so coalesce small files into fewer partitions.
    rows = index.rows.coalesce(math.ceil(index.size / index.block_size) or 1)
    schema = "query long, query_id long, vec_id long, score double"
    scored = rows.mapInArrow(select_top_k_per_batch, schema).filter(
        "vec_id <> query_id"
    )
    rank = row_number().over(
        Window.partitionBy("query").orderBy(desc("score"), "vec_id")
    )
    ranked = scored.withColumn("rank", rank).filter(col("rank") <= k)
    return materialize(ranked.select("query_id", "rank", "vec_id", "score"))
