"""Connected components for graphs in which most components are small."""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from gradeflow.llm.corpus import map_to_rows
from gradeflow.llm.kernels.arrays import iter_rows
from gradeflow.operators.components import connected_components
from gradeflow.sources.workspace import materialize


def find_linked_components(
    edges: DataFrame, links_per_task: int = 250_000
) -> DataFrame:
    """Label each ``node`` in the edges ``(a, b)`` with its ``component``, ignoring self-loops.

    Each task first reduces a bounded partition of the edges to star graphs using union-find. If
    there are multiple partitions, `connected_components` then merges their stars.
    """
    edges = materialize(edges.select("a", "b").filter("a <> b"))
    num_partitions = max(math.ceil(edges.count() / links_per_task), 1)
    stars = map_to_rows(
        edges.repartition(num_partitions), _reduce_to_stars, "node long, component long"
    )
    return materialize(
        connected_components(stars.toDF("a", "b")) if num_partitions > 1 else stars
    )


def _reduce_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int]]:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[parent]
        return node

    for a, b in iter_rows(batches):
        parents[find_root(a)] = find_root(b)
    return ((node, find_root(node)) for node in parents)
