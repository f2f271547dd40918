"""Connected components by randomised contraction.

Each iteration labels every node with the lowest-hash node among itself and its neighbours, then
merges nodes with the same label. The graph shrinks by a constant fraction each time, so even a long
chain needs only a logarithmic number of increasingly cheap iterations (Bögeholz, Brand and
Todor, "In-database connected component analysis", ICDE 2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from gradeflow.operators.joins import lookup
from gradeflow.sources.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges ``(a, b)`` with its ``component``, ignoring self-loops.

    The label is one of the component's nodes.
    """
    a, b = col("a"), col("b")
    edges = materialize(edges.filter(a != b).select("a", "b"))
    label_maps = []
    while not edges.isEmpty():
        label_map = materialize(_label_by_min_neighbour(edges, seed=len(label_maps)))
        label_maps.append(label_map)
        for endpoint in ("a", "b"):
            relabelled = lookup(
                edges, label_map.withColumnRenamed("node", endpoint), [endpoint]
            )
            edges = relabelled.drop(endpoint).withColumnRenamed("component", endpoint)
        remaining = (
            edges.filter(a != b).select(least(a, b), greatest(a, b)).toDF("a", "b")
        )
        edges = materialize(remaining.distinct())

    labels = label_maps.pop() if label_maps else edges.toDF("node", "component")
    for label_map in reversed(label_maps):
        joined = lookup(
            label_map, labels.toDF("component", "final"), ["component"], "left"
        )
        labels = joined.select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def _label_by_min_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        struct(xxhash64(lit(seed), endpoint).alias("hash"), col(endpoint).alias("name"))
        for endpoint in ("a", "b")
    ]
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*endpoints).alias("end")
    )
    return candidates.groupBy("node").agg(F.min("end")["name"].alias("component"))
