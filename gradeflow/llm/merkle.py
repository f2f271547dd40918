"""Merkle manifests for datasets, with per-document inclusion proofs.

Each language has a binary hash tree over its documents in id order, and a top-level tree combines
their subroots into the root. Only every ``stride``-th level is stored, one row per aligned subtree.
To build proofs, a task recomputes a subtree's internal nodes from its stored nodes, emits the
siblings and discards the rest. This limits each group to ``2 ** stride`` nodes regardless of
language size, and shuffles the upper part of a proof once per subtree instead of once per document.

Digests are lowercase hexadecimal SHA-256. A parent is the hash of its children's concatenated hex
digests. The last node of an odd-width level is hashed alone, and a single-node level is the root.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    get,
    greatest,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from gradeflow.operators.joins import lookup, semi_join, anti_join
from gradeflow.operators.sequences import SlicedGroups, number_rows
from gradeflow.sources.files import StoragePath, literal_path
from gradeflow.sources.workspace import materialize, create_scratch_dir

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_SUBTREE_KEY = ["tree", "subtree"]
_LEAF_ORDER = ["digest", "tree", "place"]
_SUMMARY_FILE = "manifest.json"
_PROOF_TYPE = "array<struct<left: string, right: string>>"


@dataclass(frozen=True)
class Manifest:
    """A persisted Merkle manifest.

    Attributes:
        root: the root digest of the dataset, or ``None`` if the dataset is empty.
        fields: the columns hashed into each leaf.
        stride: the interval between stored levels.
        language_levels: the stored levels of the per-language trees, from the leaves upwards.
        top_levels: the stored levels of the top-level tree over the language subroots.
    """

    root: str | None
    fields: Sequence[str]
    stride: int
    language_levels: Sequence[DataFrame]
    top_levels: Sequence[DataFrame]

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Manifest:
        """Load a manifest written to ``path`` by `build_manifest`."""
        summary = json.loads((StoragePath(spark, path) / _SUMMARY_FILE).first_line())

        def read_levels(part: str) -> list[DataFrame]:
            return [
                spark.read.parquet(literal_path(f"{path}/{name}"))
                for name in summary[part]
            ]

        metadata = (summary[name] for name in ("root", "fields", "stride"))
        return cls(*metadata, read_levels("languages"), read_levels("top"))


def leaf_digest(fields: Sequence[str] = LEAF_FIELDS) -> Column:
    """Hash a row, encoding each field as ``<UTF-8 byte length>:<value>``, or ``-`` if null."""
    values = (col(name).cast("string") for name in fields)
    encoded = (
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    )
    return sha2(concat(*(coalesce(value, lit("-")) for value in encoded)), 256)


def build_manifest(
    docs: DataFrame,
    path: str | None = None,
    fields: Sequence[str] = LEAF_FIELDS,
    stride: int = 8,
) -> Manifest:
    """Write the manifest of ``docs`` to a new directory ``path`` (default: a scratch directory).

    Each leaf is the `leaf_digest` of ``fields``, so null and empty strings hash differently and
    text is never truncated. Other columns are ignored. Null languages sort first and null ids last.
    Every row becomes a leaf, including duplicates, and rows with the same id are ordered by leaf
    digest. An empty table has no root.
    """
    if stride < 1:
        raise ValueError("the stride must be at least 1")
    return _write_manifest(_build_leaves(docs, fields), path, fields, stride)


def revise_manifest(
    manifest: Manifest,
    docs: DataFrame,
    removed: DataFrame | None = None,
    path: str | None = None,
) -> Manifest:
    """Write a new manifest by applying upserts and deletes, without reading unchanged documents.

    Rows in ``docs`` replace all rows with the same id in any language, and rows whose ``doc_id``
    is in ``removed`` are deleted. Null is treated as one id; unknown or duplicate ids are allowed.
    The remaining leaves are copied from ``manifest`` without verification, so run
    `find_broken_links` first if in doubt. The result equals `build_manifest` on the full release.
    """
    new_leaves = materialize(_build_leaves(docs, manifest.fields))
    stale_keys = new_leaves.select("order")
    if removed is not None:
        stale_keys = stale_keys.union(removed.select(_id_sort_key()))
    existing_leaves = (
        manifest.language_levels[0].select("tree", inline("nodes")).drop("position")
    )
    leaves = anti_join(existing_leaves, stale_keys, ["order"]).unionByName(new_leaves)
    return _write_manifest(leaves, path, manifest.fields, manifest.stride)


def diff_manifests(old: Manifest, new: Manifest) -> DataFrame:
    """Compare two releases using only their manifests.

    Returns ``rows_removed``, ``rows_added`` and ``change`` for each ``doc_id`` that differs.
    ``change`` is ``removed``, ``added``, or ``changed`` if both apply. Duplicate rows are counted
    individually. Identical leaf-level subtrees are pruned by comparing one digest each, so only
    the leaves of changed subtrees are shuffled.
    """
    if list(old.fields) != list(new.fields):
        raise ValueError("the manifests vouch for different fields")
    sides = ((old, -1), (new, 1))
    signed = (
        side.language_levels[0].withColumn("sign", lit(sign)) for side, sign in sides
    )
    subtrees = reduce(DataFrame.unionByName, signed)
    net_count = F.sum("sign").alias("balance")
    subtree_deltas = subtrees.groupBy(*_SUBTREE_KEY, sha2(to_json("nodes"), 256)).agg(
        net_count
    )
    changed_keys = materialize(
        subtree_deltas.filter("balance != 0").select(*_SUBTREE_KEY)
    )
    leaves = semi_join(subtrees, changed_keys, _SUBTREE_KEY).select(
        "sign", inline("nodes")
    )
    leaf_deltas = (
        leaves.groupBy("order", "digest").agg(net_count).filter("balance != 0")
    )

    removed, added = (
        F.sum(greatest(col("balance") * sign, lit(0))) for _, sign in sides
    )
    change = (
        when(added == 0, "removed").when(removed == 0, "added").otherwise("changed")
    )
    return leaf_deltas.groupBy("order.doc_id").agg(
        removed.alias("rows_removed"), added.alias("rows_added"), change.alias("change")
    )


def build_inclusion_proofs(
    manifest: Manifest, wanted: DataFrame | None = None
) -> DataFrame:
    """Return ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof`` for each leaf.

    A proof has one step per level, from the leaf upwards. Each step holds the ``left`` and
    ``right`` sibling digests, with an empty string where there is no sibling. If ``wanted`` is
    given, proofs are limited to its ``doc_id`` values and other leaf-level subtrees are skipped.
    """
    leaf_level = manifest.language_levels[0]
    if wanted is None:
        return _build_proofs(manifest, leaf_level)
    members = leaf_level.select(
        *_SUBTREE_KEY, explode("nodes.order.doc_id").alias("doc_id")
    )
    leaf_level = semi_join(
        leaf_level, semi_join(members, wanted, ["doc_id"]), _SUBTREE_KEY
    )
    return semi_join(_build_proofs(manifest, leaf_level), wanted, ["doc_id"])


def audit(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Verify a copy of a dataset against its manifest.

    Returns the output of `build_inclusion_proofs` plus ``folded_root``, the root recomputed from
    the matching row of ``docs``, and a ``verified`` flag. Rows missing from ``docs`` have a null
    ``folded_root``, and rows missing from the manifest have an id but no digests or proof. Rows
    sharing an id are paired in digest order, so one changed row may cause the others to fail too.
    """

    def number_rows_per_id(df: DataFrame, order_by: list[str]) -> DataFrame:
        return number_rows(df, ["order"], order_by).withColumnRenamed(
            "position", "turn"
        )

    actual = docs.select(_id_sort_key(), leaf_digest(manifest.fields).alias("shown"))
    actual = materialize(actual.withColumn("row", monotonically_increasing_id()))
    leaves = manifest.language_levels[0].select("tree", "width", inline("nodes"))
    leaves = number_rows_per_id(
        leaves.withColumnRenamed("position", "place"), _LEAF_ORDER
    )
    joined = leaves.join(
        number_rows_per_id(actual, ["shown", "row"]), ["order", "turn"], "full"
    )
    joined = materialize(
        joined.withColumnRenamed("place", "position").drop("turn", "row")
    )

    proofs = _build_proofs(
        manifest,
        _group_into_subtrees(joined.dropna(subset="digest"), manifest.stride),
        "shown",
    )
    folded = proofs.withColumn("folded_root", fold_proof(col("shown"), col("proof")))
    unmatched_ids = joined.filter(isnull("digest")).select("order.doc_id")
    result = folded.drop("shown").unionByName(unmatched_ids, allowMissingColumns=True)
    return result.withColumn(
        "verified", (col("folded_root") == col("root")).eqNullSafe(True)
    )


def find_broken_links(manifest: Manifest) -> DataFrame:
    """Check a manifest's internal consistency, to distinguish manifest from dataset corruption.

    Returns ``part``, ``level``, ``tree`` and ``subtree`` wherever a stored subtree does not hash
    to the node stored above it, or either one is missing. An empty result means all stored digests
    are consistent with the root. Reads no documents and shuffles one digest per subtree.
    """
    stride = manifest.stride
    languages = manifest.language_levels
    top = manifest.top_levels

    def explode_nodes(level: DataFrame) -> DataFrame:
        return level.select("tree", inline("nodes")).select(
            "tree", "position", "digest"
        )

    def find_mismatches(level: DataFrame, parents: DataFrame) -> DataFrame:
        recomputed = col(f"height_{stride}")[0].alias("regrown")
        subtree_roots = _with_internal_digests(level, stride).select(
            *_SUBTREE_KEY, recomputed
        )
        joined = subtree_roots.join(
            parents.toDF(*_SUBTREE_KEY, "stored"), _SUBTREE_KEY, "full"
        )
        return joined.filter(~col("regrown").eqNullSafe(col("stored"))).select(
            *_SUBTREE_KEY
        )

    subroots = top[0].select(inline("nodes")).select("order", lit(0), "digest")
    root = subroots.sparkSession.range(1).select(lit(""), "id", lit(manifest.root))
    broken_links = []
    for part, levels, roots in (("languages", languages, subroots), ("top", top, root)):
        for i, mismatches in enumerate(
            map(find_mismatches, levels, [*map(explode_nodes, levels[1:]), roots])
        ):
            broken_links.append(
                mismatches.select(lit(part), lit(i * stride), *_SUBTREE_KEY)
            )
    return reduce(DataFrame.union, broken_links).toDF("part", "level", *_SUBTREE_KEY)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root from ``leaf`` and its proof. Only a valid leaf gives the manifest's root."""
    return aggregate(
        proof,
        leaf,
        lambda acc, step: sha2(concat(step["left"], acc, step["right"]), 256),
    )


def _id_sort_key() -> Column:
    doc_id = col("doc_id").cast("long")
    return struct(doc_id.isNull().alias("is_null"), doc_id.alias("doc_id")).alias(
        "order"
    )


def _build_leaves(docs: DataFrame, fields: Sequence[str]) -> DataFrame:
    tree = coalesce(concat(lit(":"), col("lang")), lit("")).alias("tree")
    return docs.select(tree, _id_sort_key(), leaf_digest(fields).alias("digest"))


def _write_manifest(
    leaves: DataFrame, path: str | None, fields: Sequence[str], stride: int
) -> Manifest:
    spark = leaves.sparkSession
    path = path or create_scratch_dir(spark, "manifest")
    summary = {"fields": list(fields), "stride": stride, "languages": [], "top": []}

    def make_level_writer(part: str) -> Callable[[DataFrame], DataFrame]:
        def write_level(level: DataFrame) -> DataFrame:
            name = f"{part}/level-{len(summary[part]) * stride}"
            summary[part].append(name)
            level.write.parquet(f"{path}/{name}")
            return spark.read.schema(level.schema).parquet(
                literal_path(f"{path}/{name}")
            )

        return write_level

    subroots = _build_tree_levels(leaves, stride, make_level_writer("languages"))
    top_leaves = subroots.select(
        lit("").alias("tree"), col("tree").alias("order"), "digest"
    )
    root_row = _build_tree_levels(top_leaves, stride, make_level_writer("top")).first()
    summary["root"] = root_row and root_row.digest
    (StoragePath(spark, path) / _SUMMARY_FILE).create(json.dumps(summary))
    return Manifest.read(spark, path)


def _build_tree_levels(
    nodes: DataFrame, stride: int, write: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Write every ``stride``-th level of each ``tree``, and return the ``digest`` of its root."""
    # A unique tiebreaker in the sort key lets any number of identical rows spread across slices.
    nodes = materialize(nodes.withColumn("copy", monotonically_increasing_id()))
    max_width = nodes.groupBy("tree").count().agg(F.max("count")).first()[0] or 1
    height = (max_width - 1).bit_length()
    numbered = (
        SlicedGroups(["tree"]).walk(nodes, ["order", "digest", "copy"]).drop("copy")
    )
    nodes = numbered.withColumn("position", col("position") - 1)
    nodes = nodes.withColumnRenamed("group_size", "width")
    for _ in range(0, max(height, 1), stride):
        nodes = _with_internal_digests(
            write(_group_into_subtrees(nodes, stride)), stride
        ).select(
            "tree",
            col("subtree").alias("position"),
            (shiftright(col("width") - 1, stride) + 1).alias("width"),
            col(f"height_{stride}")[0].alias("digest"),
        )
    return nodes


def _group_into_subtrees(nodes: DataFrame, stride: int) -> DataFrame:
    """Group a level's nodes by their ancestor ``stride`` levels up, sorted by position."""
    payload_cols = nodes.drop("tree", "width", "position").columns
    sorted_nodes = sort_array(collect_list(struct("position", *payload_cols)))
    subtree = shiftright("position", stride).alias("subtree")
    return nodes.groupBy("tree", subtree, "width").agg(sorted_nodes.alias("nodes"))


def _with_internal_digests(subtrees: DataFrame, stride: int) -> DataFrame:
    """Add ``height_<n>`` columns with the digests ``n`` levels above a subtree's stored nodes."""

    def compute_parent_digests(height: int) -> Column:
        children = col(f"height_{height}")
        pair_starts = sequence(lit(1), size(children), lit(2))
        parents = transform(
            pair_starts, lambda i: sha2(array_join(F.slice(children, i, 2), ""), 256)
        )
        return when(col("width") > 1 << height, parents).otherwise(children)

    subtrees = subtrees.withColumn("height_0", col("nodes.digest"))
    for height in range(stride):
        subtrees = subtrees.withColumn(
            f"height_{height + 1}", compute_parent_digests(height)
        )
    return subtrees


def _build_proofs(
    manifest: Manifest, leaf_level: DataFrame, *extra_cols: str
) -> DataFrame:
    """Build proofs top-down, from the root through the stored levels to ``leaf_level``."""
    stride = manifest.stride
    empty_proof = array().cast(_PROOF_TYPE).alias("proof")
    paths = manifest.top_levels[-1].select(
        "tree", col("subtree").alias("position"), empty_proof
    )
    for level in reversed(manifest.top_levels):
        paths = _extend_proofs(level, paths, stride)
    paths = paths.select(
        col("order").alias("tree"),
        lit(0).cast("long").alias("position"),
        col("digest").alias("subroot"),
        "proof",
    )
    for level in reversed(manifest.language_levels[1:]):
        paths = _extend_proofs(level, paths, stride, "subroot")
    return _extend_proofs(leaf_level, materialize(paths), stride, "subroot").select(
        "order.doc_id",
        col("digest").alias("leaf"),
        "subroot",
        lit(manifest.root).cast("string").alias("root"),
        "proof",
        *extra_cols,
    )


def _extend_proofs(
    level: DataFrame, parents: DataFrame, stride: int, *inherited_cols: str
) -> DataFrame:
    """Return a stored level's nodes with their proofs, extended from the stored level above."""

    def build_step(index: Column, height: int) -> Column:
        ancestor_index = shiftright(index, height)
        sibling = coalesce(
            get(f"height_{height}", ancestor_index.bitwiseXOR(1)), lit("")
        )
        return struct(
            when(ancestor_index % 2 == 1, sibling).otherwise("").alias("left"),
            when(ancestor_index % 2 == 0, sibling).otherwise("").alias("right"),
        )

    def with_steps(node: Column, index: Column) -> Column:
        num_steps = sum(
            (col("width") > 1 << height).cast("int") for height in range(stride)
        )
        steps = array(*(build_step(index, height) for height in range(stride)))
        return node.withField("steps", F.slice(steps, 1, num_steps))

    parent_proofs = parents.select(
        "tree", col("position").alias("subtree"), "proof", *inherited_cols
    )
    subtrees = _with_internal_digests(
        lookup(level, parent_proofs, _SUBTREE_KEY), stride
    )
    nodes = inline(transform("nodes", with_steps))
    node_proofs = subtrees.select("tree", "proof", *inherited_cols, nodes)
    return node_proofs.withColumn("proof", concat("steps", "proof")).drop("steps")
