"""Cluster near-duplicate documents by the weighted Jaccard similarity of their shingles.

Documents with identical shingle bags collapse into one node. Nodes that share an LSH band of their
BagMinHash signatures form a candidate pool keyed by the band's leader. Exact bag overlap determines
the edges within each pool, and the connected components are the clusters (the ``class`` column).

Candidate pairs are never materialized as rows: each task compares one bounded tile of a pool and
emits a spanning forest. Oversized pools are split into multiple tiles. Cross-tile comparisons are
limited to nodes in different clusters that share enough shingles with other clusters to match.
These are regrouped by prefix filtering: two similar bags always share one of their rarest shingles.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from gradeflow.llm.corpus import KEY, KEY_SCHEMA, keyed_rows, keyed_texts, map_to_rows
from gradeflow.llm.kernels.arrays import (
    lengths_to_offsets,
    parent_indices,
    iter_rows,
    to_lists,
)
from gradeflow.llm.kernels.bags import (
    bag_min_hash,
    build_shingle_bags,
    cluster_similar_bags,
)
from gradeflow.llm.kernels.text import iter_blocks, ngram_hashes
from gradeflow.llm.linking import find_linked_components
from gradeflow.operators.joins import lookup, semi_join
from gradeflow.sources.workspace import materialize, materialize_with_cleanup

_SHINGLES_PER_NODE = 1000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search settings for near-duplicate detection.

    Attributes:
        threshold: the minimum weighted Jaccard similarity, using shingle counts as weights.
        shingle_words: the number of words per shingle. Splits on whitespace and ignores case.
        bands: the number of LSH bands per signature.
        rows: the number of hash values per band. The defaults miss one pair in 20,000 at
            similarity 0.8, and one in five billion at 0.9.
        tile_nodes: the approximate number of texts of up to 1,000 words a task compares at once.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    rows: int = 5
    tile_nodes: int = 512

    def __post_init__(self) -> None:
        counts = (self.shingle_words, self.bands, self.rows, self.tile_nodes)
        if not 0 < self.threshold <= 1 or min(counts) < 1:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and counts positive"
            )


def find_duplicate_clusters(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each ``doc_id`` with its ``class_id``, the lowest id in its near-duplicate cluster.

    Clustering is transitive. A text shorter than one shingle matches only texts with the same
    words, and null and blank texts form one cluster. A cluster with only null ids has a null id.
    Texts are never truncated, duplicate rows each get an output row, other columns are ignored,
    and empty input produces an empty result.
    """
    return _assign_clusters(docs, likeness).select(
        "doc_id", col("kept.doc_id").alias("class_id")
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row, with the lowest id, per cluster from `find_duplicate_clusters`."""

    def find_duplicate_keys() -> DataFrame:
        is_canonical = struct(*KEY) == struct(*(f"kept.{name}" for name in KEY))
        counts = (
            _assign_clusters(docs, likeness)
            .groupBy(*KEY, is_canonical.alias("is_kept"))
            .count()
        )
        return counts.filter("NOT is_kept OR count > 1").drop("count")

    duplicate_keys = materialize_with_cleanup(docs.sparkSession, find_duplicate_keys)
    deduped = lookup(keyed_rows(docs), duplicate_keys, KEY, "anti")
    repeated_canonical_keys = duplicate_keys.filter("is_kept")
    if not repeated_canonical_keys.isEmpty():
        deduped = deduped.union(
            semi_join(keyed_rows(docs), repeated_canonical_keys, KEY).dropDuplicates(
                KEY
            )
        )
    return deduped.select("row.*")


def _assign_clusters(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return each key and ``doc_id``, plus those of its cluster's first document as ``kept``."""
    texts = keyed_texts(docs)
    schema = f"{KEY_SCHEMA}, doc_id long, digest binary, size long, bands array<long>"
    signatures = materialize(
        texts.mapInArrow(partial(_compute_signatures, likeness=likeness), schema)
    )
    first_doc = F.min(struct(*KEY, "doc_id", "size", "bands")).alias("first")
    nodes = signatures.groupBy("digest").agg(first_doc, F.count("*").alias("copies"))
    node_id = monotonically_increasing_id().alias("node")
    nodes = materialize(nodes.select(node_id, "digest", "copies", "first.*"))

    components = materialize_with_cleanup(
        docs.sparkSession, lambda: _link_nodes(nodes, texts, likeness)
    )
    nodes = _with_class(nodes, components)
    canonical_docs = nodes.groupBy("class").agg(
        F.min(struct(*KEY, "doc_id")).alias("kept")
    )
    canonical_by_digest = lookup(
        nodes.select("digest", "class"), canonical_docs, ["class"]
    )
    return lookup(
        signatures.select(*KEY, "doc_id", "digest"), canonical_by_digest, ["digest"]
    )


def _link_nodes(
    nodes: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the connected ``component`` of every ``node`` that has a near duplicate."""
    pools = materialize(_build_candidate_groups(nodes))
    candidates = semi_join(nodes.select("node", *KEY), pools, ["node"])
    texts = lookup(texts, materialize(candidates), KEY).select("node", "text")
    texts = materialize(texts.dropDuplicates(["node"]))

    tile_counts = pools.groupBy("leader").agg(
        _tile_count(lit(True), likeness).alias("tiles")
    )
    pools = materialize(lookup(pools, tile_counts, ["leader"]))
    tile_ids = when(col("node") == col("leader"), _all_tile_ids("tiles")).otherwise(
        _assigned_tile_ids("tiles")
    )
    tiled = pools.select(
        "node", xxhash64("leader").alias("pool"), explode(tile_ids).alias("tile")
    )
    components = find_linked_components(_verify(tiled, texts, likeness))

    split_pools = pools.filter((col("tiles") > 1) & (col("node") != col("leader")))
    if split_pools.isEmpty():
        return components
    edges = _find_edges_across_tiles(
        _with_class(split_pools, components), texts, likeness
    )
    return find_linked_components(components.toDF("a", "b").unionByName(edges))


def _build_candidate_groups(nodes: DataFrame) -> DataFrame:
    """Assign each ``node`` to the ``leader`` of every band it shares with other nodes.

    All bands rank leaders the same way, so a group's many bands collapse into a few pools.
    """
    members = nodes.select("node", "size", "copies", explode("bands").alias("band"))
    shared_bands = materialize(
        members.groupBy("band").count().filter("count > 1").select("band")
    )
    members = materialize(lookup(members, shared_bands, ["band"], "semi"))
    leader = F.max(struct("copies", "node"))["node"].alias("leader")
    with_leaders = lookup(members, members.groupBy("band").agg(leader), ["band"])
    return with_leaders.select("leader", "node", "size").distinct()


def _find_edges_across_tiles(
    members: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Compare the nodes outside each split pool's largest cluster with every node in that pool."""
    members = materialize(_filter_multi_class_pools(members))
    if members.isEmpty():
        return members.select("node", "class").toDF("a", "b")
    candidates = _filter_cross_class_candidates(members, texts, likeness)
    members = materialize(
        _filter_multi_class_pools(materialize(semi_join(members, candidates, ["node"])))
    )
    if members.isEmpty():
        return members.select("node", "class").toDF("a", "b")
    # Both groupings cover every pair that could still match, so use the one with fewer pairs.
    members = min(
        materialize(_build_prefix_pools(members, texts, likeness)),
        members,
        key=_count_candidate_pairs,
    )

    largest = F.max(struct("count", "class"))["class"].alias("largest")
    largest_clusters = (
        members.groupBy("leader", "class").count().groupBy("leader").agg(largest)
    )
    members = materialize(lookup(members, largest_clusters, ["leader"]))
    is_outside_largest = col("class") != col("largest")
    grid_sizes = members.groupBy("leader").agg(
        _tile_count(is_outside_largest, likeness).alias("rows"),
        _tile_count(lit(True), likeness).alias("columns"),
    )
    members = lookup(members, grid_sizes, ["leader"])

    def assign_tiles(nodes: DataFrame, rows: Column, columns: Column) -> DataFrame:
        nodes = nodes.withColumn("row", explode(rows)).withColumn(
            "tile", explode(columns)
        )
        return nodes.select("node", xxhash64("leader", "row").alias("pool"), "tile")

    row_tiles = assign_tiles(
        members.filter(is_outside_largest),
        _assigned_tile_ids("rows"),
        _all_tile_ids("columns"),
    )
    column_tiles = assign_tiles(
        members, _all_tile_ids("rows"), _assigned_tile_ids("columns")
    )
    return _verify(row_tiles.unionByName(column_tiles).distinct(), texts, likeness)


def _filter_multi_class_pools(members: DataFrame) -> DataFrame:
    return lookup(members, _get_multi_class_keys(members, "leader"), ["leader"], "semi")


def _get_multi_class_keys(rows: DataFrame, key: str) -> DataFrame:
    spans_clusters = (F.min("class") != F.max("class")).alias("mixed")
    return rows.groupBy(key).agg(spans_clusters).filter("mixed").select(key)


def _filter_cross_class_candidates(
    members: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Keep nodes whose fraction of shingles shared with other clusters meets the threshold.

    No other node can match another cluster. This prunes pools formed only by shared boilerplate.
    """
    nodes = materialize(members.select("node", "class", "size").distinct())
    shingles = _explode_shingles(nodes, texts, likeness)
    shared_shingles = materialize(_get_multi_class_keys(shingles, "shingle"))
    counts = (
        lookup(shingles, shared_shingles, ["shingle"], "semi").groupBy("node").count()
    )
    min_overlap = floor(col("size") * likeness.threshold)
    return lookup(counts, nodes, ["node"]).filter(col("count") >= min_overlap)


def _build_prefix_pools(
    members: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Regroup members by the prefix shingles they share with other clusters (prefix filtering).

    With shingles sorted rarest first, the overlap of two bags is bounded by either one's suffix
    from their first common shingle. A bag's prefix consists of the shingles whose suffix is long
    enough to match the smallest bag that also qualifies for that shingle. Two similar bags
    therefore always share a prefix shingle.
    """
    nodes = materialize(members.select("node", "class", "size").distinct())
    shingles = _explode_shingles(nodes, texts, likeness)
    with_counts = lookup(shingles, shingles.groupBy("shingle").count(), ["shingle"])
    node_window = Window.partitionBy("node")
    suffix_length = col("left")
    size = col("size")
    reverse_rank = row_number().over(
        node_window.orderBy(desc("count"), desc("shingle"))
    )
    ranked = with_counts.withColumns(
        {"left": reverse_rank, "size": F.count("*").over(node_window)}
    )
    in_prefix = (col("count") > 1) & (suffix_length >= floor(size * likeness.threshold))
    prefixes = materialize(ranked.filter(in_prefix))
    min_sizes = prefixes.groupBy("shingle").agg(F.min("size").alias("smallest"))
    min_overlap = floor(
        (size + col("smallest")) * likeness.threshold / (1 + likeness.threshold)
    )
    prefixes = materialize(
        lookup(prefixes, min_sizes, ["shingle"]).filter(suffix_length >= min_overlap)
    )
    shared = lookup(
        prefixes, _get_multi_class_keys(prefixes, "shingle"), ["shingle"], "semi"
    )
    bands = shared.groupBy("node").agg(collect_list("shingle").alias("bands"))
    pools = _build_candidate_groups(
        nodes.join(bands, "node").withColumn("copies", lit(1))
    )
    return lookup(pools, nodes.select("node", "class"), ["node"])


def _count_candidate_pairs(members: DataFrame) -> float:
    """Count the candidate pairs that have a node outside its pool's largest cluster."""
    cluster_sizes = members.groupBy("leader", "class").agg(
        F.count("*").cast("double").alias("nodes")
    )
    num_pairs = (F.sum("nodes") - F.max("nodes")) * F.sum("nodes")
    return (
        cluster_sizes.groupBy("leader")
        .agg(num_pairs.alias("pairs"))
        .agg(F.sum("pairs"))
        .first()[0]
        or 0
    )


def _explode_shingles(
    nodes: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return one row per ``shingle`` occurrence, with its ``node`` and ``class``."""

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            shingles, offsets = build_shingle_bags(
                block["text"], likeness.shingle_words
            ).occurrences()
            parent_rows = block.select(["node", "class"]).take(parent_indices(offsets))
            yield parent_rows.append_column(
                "shingle", pa.array(shingles.view(np.int64))
            )

    schema = "node long, class long, shingle long"
    return lookup(texts, nodes, ["node"]).mapInArrow(extract_shingles, schema)


def _with_class(nodes: DataFrame, components: DataFrame) -> DataFrame:
    labelled = lookup(nodes, components, ["node"], "left")
    return labelled.withColumn("class", coalesce("component", "node")).drop("component")


def _tile_count(condition: Column, likeness: SimilarityConfig) -> Column:
    load = greatest(col("size") / _SHINGLES_PER_NODE, lit(1.0))
    return ceil(F.sum(when(condition, load)) / likeness.tile_nodes)


def _assigned_tile_ids(count: str) -> Column:
    return array(pmod(xxhash64("node"), col(count)))


def _all_tile_ids(count: str) -> Column:
    return sequence(lit(0), col(count) - 1)


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], likeness: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        bags = build_shingle_bags(block["text"], likeness.shingle_words)
        signatures = bag_min_hash(bags, likeness.bands * likeness.rows)
        bands = ngram_hashes(signatures.ravel(), likeness.rows).view(np.int64)[
            :: likeness.rows
        ]
        shingles, offsets = bags.occurrences()
        yield pa.record_batch(
            {name: block[name] for name in [*KEY, "doc_id"]}
            | {
                "digest": [
                    xxhash.xxh3_128_digest(shingles[a:b]) for a, b in pairwise(offsets)
                ],
                "size": np.diff(offsets),
                "bands": to_lists(
                    bands, lengths_to_offsets(np.full(len(block), likeness.bands))
                ),
            }
        )


def _verify(
    tiled: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Check exact similarity per ``pool`` and ``tile``; return spanning forest edges ``(a, b)``."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int]]:
        for _, tile in groupby(iter_rows(iter_blocks(batches)), itemgetter(0, 1)):
            _, _, nodes, tile_texts = zip(*tile, strict=True)
            bags = build_shingle_bags(
                pa.array(tile_texts, pa.large_string()), likeness.shingle_words
            )
            labels = cluster_similar_bags(bags, likeness.threshold).tolist()
            yield from ((nodes[a], nodes[b]) for a, b in enumerate(labels) if a != b)

    rows = lookup(tiled, texts, ["node"]).select("pool", "tile", "node", "text")
    ordered = rows.repartition("pool", "tile").sortWithinPartitions("pool", "tile")
    return map_to_rows(ordered, find_edges, "a long, b long")
