"""Tests for Merkle manifests and inclusion proofs, compared with pure-Python reference trees."""

import hashlib
from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    reverse,
    size,
    when,
)

from gradeflow.llm.merkle import (
    Manifest,
    audit,
    find_broken_links,
    build_manifest,
    diff_manifests,
    fold_proof,
    build_inclusion_proofs,
    revise_manifest,
)
from tests.llm.support import COLLIDING_COLUMNS, generate_text
from tests.support import values

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
EDGE_CASE_ROWS = [
    (None, None, None, None, None),
    (1, "", None, 0, ""),
    (2, "-", "", -1, "-"),
    (3, "web", "\N{GRINNING FACE}", 1, "é"),
    (4, "web", "\N{FULLWIDTH TILDE}", 1, generate_text(4, 50_000)),
    *[(5, "web", "en", 4, "copy")] * 3,
    (5, "web", "en", 5, "other"),
    *(
        (doc_id, "web", "en", doc_id, generate_text(doc_id, 3))
        for doc_id in range(43, 10, -1)
    ),
    *((doc_id, "books", "de", doc_id, None) for doc_id in range(50, 66)),
]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_reference_tree(leaves):
    """Return the Merkle root and the sibling hashes on each leaf's path to the root."""
    level, height, siblings = leaves, 0, [[] for _ in leaves]
    while len(level) > 1:
        for leaf_index, proof in enumerate(siblings):
            sibling_index = leaf_index >> height ^ 1
            proof += level[sibling_index : sibling_index + 1]
        level, height = [
            digest(*level[i : i + 2]) for i in range(0, len(level), 2)
        ], height + 1
    return level[0], siblings


def brute_force_proofs(rows):
    by_language = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[0] is None, row[0], leaf_of(row))):
        by_language[row[2] is not None, (row[2] or "").encode()].append(row)
    groups = [by_language[language] for language in sorted(by_language)]
    trees = [build_reference_tree(list(map(leaf_of, group))) for group in groups]
    root, subroot_proofs = build_reference_tree([subroot for subroot, _ in trees])
    return [
        (row[0], leaf_of(row), subroot, root, "".join(leaf_proof + subroot_proof))
        for group, (subroot, leaf_proofs), subroot_proof in zip(
            groups, trees, subroot_proofs, strict=True
        )
        for row, leaf_proof in zip(group, leaf_proofs, strict=True)
    ]


def make_dataset(spark, rows):
    extra_columns = dict.fromkeys(
        [*COLLIDING_COLUMNS, "tree", "order", "digest", "note"], lit("extra")
    )
    return spark.createDataFrame(rows, SCHEMA).coalesce(3).withColumns(extra_columns)


@pytest.mark.parametrize(
    ("rows", "stride"),
    [(EDGE_CASE_ROWS, 2), (EDGE_CASE_ROWS, 8), (EDGE_CASE_ROWS[:1], 3)],
    ids=["2", "8", "lone"],
)
def test_proofs_match_reference_trees_and_verify_against_root(spark, rows, stride):
    proofs_df = build_inclusion_proofs(
        build_manifest(make_dataset(spark, rows), stride=stride)
    )
    proof_rows = proofs_df.withColumn(
        "folded", fold_proof(col("leaf"), col("proof"))
    ).collect()
    actual = [
        (r.doc_id, r.leaf, r.subroot, r.root, "".join(map("".join, r.proof)))
        for r in proof_rows
    ]
    assert sorted(actual, key=str) == sorted(brute_force_proofs(rows), key=str)
    assert all(row.folded == row.root for row in proof_rows)


def test_persisted_manifest_stores_only_strided_levels_and_proves_selected_documents(
    spark, tmp_path
):
    build_manifest(
        make_dataset(spark, EDGE_CASE_ROWS), str(tmp_path / "manifest [1]"), stride=3
    )
    stored_levels = sorted(level.name for level in tmp_path.glob("*/languages/*"))
    assert stored_levels == ["level-0", "level-3"]
    manifest = Manifest.read(spark, str(tmp_path / "manifest [1]"))
    assert manifest.language_levels[0].agg(F.max(size("nodes"))).first()[0] == 8
    proofs_df = build_inclusion_proofs(
        manifest, spark.sql("SELECT explode(array(20L, 20L, 999L)) doc_id")
    )
    valid_root, forged_root = (
        fold_proof(leaf, col("proof")) for leaf in (col("leaf"), lit("0"))
    )
    result_df = proofs_df.select(
        "doc_id", valid_root == manifest.root, forged_root == manifest.root
    )
    assert values(result_df) == [(20, True, False)]


def test_audit_flags_only_changed_missing_and_added_rows(spark):
    manifest = build_manifest(make_dataset(spark, EDGE_CASE_ROWS))
    changed_row = (1, "", None, 0, None)
    added_rows = [(99, None, None, None, None), EDGE_CASE_ROWS[0]]
    audit_df = audit(
        manifest,
        make_dataset(
            spark, [EDGE_CASE_ROWS[0], changed_row, *EDGE_CASE_ROWS[3:], *added_rows]
        ),
    )
    in_manifest = isnotnull("leaf")
    has_folded_root = isnotnull("folded_root")
    results = values(
        audit_df.select("doc_id", in_manifest, has_folded_root, "verified")
    )
    assert len(results) == len(EDGE_CASE_ROWS) + len(added_rows)
    assert [result[:3] for result in results if not result[3]] == [
        (1, True, True),
        (2, True, False),
        (99, False, False),
        (None, False, False),
    ]


def test_manifest_corruption_is_traced_to_affected_subtrees(spark):
    manifest = build_manifest(make_dataset(spark, EDGE_CASE_ROWS), stride=3)
    assert values(find_broken_links(manifest)) == []
    leaf_level_df, upper_level_df = manifest.language_levels
    reversed_nodes = when(expr("tree = ':en' AND subtree = 2"), reverse("nodes"))
    leaf_level_df = leaf_level_df.withColumn("nodes", coalesce(reversed_nodes, "nodes"))
    leaf_level_df = leaf_level_df.filter("tree != ':de' OR subtree != 1")
    assert values(
        find_broken_links(
            replace(manifest, root="0", language_levels=[leaf_level_df, upper_level_df])
        )
    ) == [
        ("languages", 0, ":de", 1),
        ("languages", 0, ":en", 2),
        ("top", 0, "", 0),
    ]


def test_revised_manifest_matches_full_rebuild_and_diff_reports_changes(spark):
    old_manifest = build_manifest(make_dataset(spark, EDGE_CASE_ROWS), stride=3)
    updated_row = (20, "web", "pt", 1, None)
    unchanged_row = EDGE_CASE_ROWS[3]
    deduplicated_row = EDGE_CASE_ROWS[5]
    upserts = [
        updated_row,
        unchanged_row,
        deduplicated_row,
        *[(99, None, "de", 0, "")] * 2,
    ]
    deletes_df = spark.sql("SELECT explode(array(2, 2, 777, NULL)) doc_id")
    new_manifest = revise_manifest(
        old_manifest, make_dataset(spark, upserts), deletes_df
    )
    expected_rows = [
        row for row in EDGE_CASE_ROWS if row[0] not in (2, 3, 5, 20, None)
    ] + upserts
    assert new_manifest.root == brute_force_proofs(expected_rows)[0][3]
    assert values(
        audit(new_manifest, make_dataset(spark, expected_rows)), "verified"
    ) == [(True,)] * len(expected_rows)
    assert values(diff_manifests(old_manifest, new_manifest)) == [
        (2, 1, 0, "removed"),
        (5, 3, 0, "removed"),
        (20, 1, 1, "changed"),
        (99, 0, 2, "added"),
        (None, 1, 0, "removed"),
    ]
    assert diff_manifests(new_manifest, new_manifest).isEmpty()
    with pytest.raises(ValueError, match="different fields"):
        diff_manifests(old_manifest, replace(new_manifest, fields=["text"]))


def test_empty_input_has_no_root_or_proofs(spark):
    empty_df = make_dataset(spark, [])
    manifest = build_manifest(empty_df)
    assert manifest.root is None
    assert (
        build_inclusion_proofs(manifest).count()
        == audit(manifest, empty_df).count()
        == 0
    )
    assert values(find_broken_links(manifest)) == []
    revised_manifest = revise_manifest(
        manifest, make_dataset(spark, EDGE_CASE_ROWS[1:2])
    )
    assert revised_manifest.root == leaf_of(EDGE_CASE_ROWS[1])
    assert values(diff_manifests(manifest, revised_manifest)) == [(1, 0, 1, "added")]
