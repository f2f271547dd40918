"""Per-node lists for a graph, partitioned by block and queried without reshuffling them.

A search runs for many iterations, each needing only a subset of the nodes. The nodes are therefore
partitioned by block once and checkpointed. After that, only requests and responses are shuffled.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from gradeflow.llm.corpus import get_shuffle_partitions
from gradeflow.llm.kernels.arrays import run_starts, to_matrix
from gradeflow.llm.kernels.gaps import delta_encode
from gradeflow.llm.kernels.ranking import distinct_pairs
from gradeflow.session import settings
from gradeflow.sources.workspace import create_scratch_dir

# Maps a block's lists (one matrix row per node) and a batch of requests to a batch of responses.
RequestHandler = Callable[[np.ndarray, pa.RecordBatch], pa.RecordBatch]

_REQUEST_BATCH_SIZE = 128
# Checkpointing an adaptive (AQE) plan loses its output partitioning.
_DISABLE_AQE_CONF = {"spark.sql.adaptive.enabled": "false"}


class ResidentBlocks:
    """Per-node lists from one ``column`` of ``rows``, partitioned by block and checkpointed.

    ``rows`` must have ``node`` and ``block`` columns, with each node from 0 to ``size`` - 1
    appearing exactly once. Short lists are padded with ``filler``.
    """

    def __init__(
        self, rows: DataFrame, column: str, filler: int, size: int, block_size: int
    ) -> None:
        spark = rows.sparkSession
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(
                create_scratch_dir(spark, "checkpoints")
            )
        self._partitions = get_shuffle_partitions(rows)
        self._serve = partial(
            serve_block, filler=filler, size=size, block_size=block_size
        )
        node_lists = rows.select("block", "node", col(column).alias("entries"))
        with settings(spark, _DISABLE_AQE_CONF):
            self._lists = node_lists.repartition(self._partitions, "block").checkpoint()

    def serve(
        self, requests: DataFrame, answer: RequestHandler, schema: str
    ) -> DataFrame:
        """Route each request to its ``block`` and return the responses produced by ``answer``."""
        serve = partial(self._serve, answer=answer)

        def process_block(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from serve(batches)

        partitioned_requests = requests.repartition(self._partitions, "block")
        rows = self._lists.unionByName(partitioned_requests, allowMissingColumns=True)
        sorted_rows = rows.sortWithinPartitions("block", isnull("node"))
        return sorted_rows.groupBy("block").applyInArrow(process_block, schema)


def build_block_requests(
    requesters: pa.Table, rows: np.ndarray, nodes: np.ndarray, block_size: int
) -> pa.Table:
    """Build one request per requester and ``block``, with the requested ``nodes`` delta-encoded.

    Row ``rows[i]`` of ``requesters`` requests ``nodes[i]``. Its columns are copied to each request.
    """
    rows, nodes = distinct_pairs(rows, nodes)
    starts = run_starts(rows, nodes // block_size)
    requests = requesters.take(rows[starts]).add_column(
        0, "block", [nodes[starts] // block_size]
    )
    return requests.append_column(
        "nodes", delta_encode(nodes, np.append(starts, len(nodes)))
    )


def serve_block(
    batches: Iterable[pa.RecordBatch],
    answer: RequestHandler,
    filler: int,
    size: int,
    block_size: int,
) -> Iterator[pa.RecordBatch]:
    """Load one block's lists into memory and serve a stream of requests (rows with null ``node``).

    Spark does not guarantee order within a group, so requests are buffered until the block is
    fully loaded.
    """
    node_batches, pending, matrix = [], [], None
    for batch in batches:
        pending.append(batch.filter(batch["node"].is_null()))
        if matrix is None:
            node_batches.append(batch.select(["node", "entries"]).drop_null())
            if sum(map(len, node_batches)) < min(
                block_size, size - batch["block"][0].as_py() * block_size
            ):
                continue
            matrix = to_matrix(
                pa.Table.from_batches(node_batches).sort_by("node")["entries"], filler
            )
        for requests in filter(
            len, pa.Table.from_batches(pending).to_batches(_REQUEST_BATCH_SIZE)
        ):
            yield answer(matrix, requests)
        pending.clear()
    if pending:
        raise LookupError("a block lacks some of its nodes")
