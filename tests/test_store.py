"""Tests for store versioning, atomic publishing and incremental writes."""

import random
import shutil
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from gradeflow.plans.setup import compact_store, create_tables
from gradeflow.schemas import ID, SECTIONS, STORED_TABLES, TEXT, build_schema
from gradeflow.session import run_concurrently, settings
from gradeflow.sources.buckets import BUCKET_BYTES_CONF, KeySelection
from gradeflow.sources.files import StoragePath
from gradeflow.sources.store import Store
from gradeflow.sources.workspace import (
    ObservedMetrics,
    materialize,
    short_lived_steps,
    create_scratch_dir,
)
from tests.support import make_df, values

KEY_VALUE_SCHEMA = build_schema(key=ID, value=TEXT)


def make_key_value_df(spark, *rows):
    return make_df(
        spark, KEY_VALUE_SCHEMA, [{"key": key, "value": value} for key, value in rows]
    ).coalesce(1)


def seed_store(store, df):
    draft = store.draft()
    draft.replace("t", df)
    return draft.publish()


def test_create_tables_creates_only_missing_tables(spark, store):
    draft = store.draft()
    draft.replace("materias", make_df(spark, SECTIONS, [{"id_aluno": 1}]))
    draft.publish()
    snapshot = create_tables(store)
    assert {
        name: snapshot.read(name).schema for name in snapshot.table_names
    } == STORED_TABLES
    assert [snapshot.read(name).count() for name in STORED_TABLES] == [1, 0, 0, 0]
    assert create_tables(store).version == snapshot.version


def test_registers_existing_files_only_when_schema_matches(spark, store, awkward_dir):
    with pytest.raises(ValueError, match="cod_turma"):
        create_tables(store, {"materias": f"{awkward_dir}/avaliacoes.parquet"})
    path = f"{awkward_dir}/materias.parquet"
    registered_df = create_tables(store, {"materias": path}).read("materias")
    assert registered_df.inputFiles() == spark.read.parquet(path).inputFiles()


def test_registered_partitioned_table_supports_append_and_merge(spark, store, tmp_path):
    existing_df = make_key_value_df(spark, (1, "old"), (2, "kept")).selectExpr(
        "*", "2024 AS year"
    )
    existing_df.write.partitionBy("year", "value").parquet(str(tmp_path / "old"))
    draft = store.draft()
    draft.adopt("t", str(tmp_path / "old"), KEY_VALUE_SCHEMA)
    draft.append("t", make_key_value_df(spark, (3, "added")))
    assert draft.read("t").count() == 3
    draft.merge("t", make_key_value_df(spark, (1, "new")), ["key"])
    assert values(draft.read("t")) == [(1, "new"), (2, "kept"), (3, "added")]


def test_readers_get_snapshot_isolation(spark, store):
    initial_snapshot = seed_store(store, make_key_value_df(spark, (1, "old")))
    draft = store.draft()
    draft.merge("t", make_key_value_df(spark, (1, "new")), ["key"])
    draft.append("u", make_key_value_df(spark, (2, "added")))
    assert values(store.read("t")) == [(1, "old")]
    assert "u" not in store.snapshot()
    draft.publish()
    assert values(store.read("t")) + values(store.read("u")) == [
        (1, "new"),
        (2, "added"),
    ]
    assert values(initial_snapshot.read("t")) == [(1, "old")]


def test_concurrent_writes_to_different_tables_do_not_conflict(spark, store):
    drafts = {name: store.draft() for name in "abcdef"}
    for name, draft in drafts.items():
        draft.replace(name, make_key_value_df(spark, (1, name)))
        draft.marks[name] = 1
    snapshots = run_concurrently(spark, *(draft.publish for draft in drafts.values()))
    assert sorted(snapshot.version for snapshot in snapshots) == [1, 2, 3, 4, 5, 6]
    assert (
        store.snapshot().table_names == sorted(store.snapshot().marks) == list(drafts)
    )


def test_rejects_schema_mismatch_and_unknown_table(spark, store):
    seed_store(store, make_key_value_df(spark))
    with pytest.raises(ValueError):
        store.draft().append("t", spark.sql("SELECT 1L AS key, 2 AS value"))
    with pytest.raises(LookupError):
        store.read("absent")


def make_filler_df(spark, num_rows):
    return spark.range(100, 100 + num_rows, 1, 1).selectExpr(
        "id AS key", "'ballast' AS value"
    )


@pytest.fixture
def small_buckets(spark):
    with settings(spark, {BUCKET_BYTES_CONF: 20_000}):
        yield


@pytest.mark.parametrize("untouched_rows", [0, 50_000])
def test_random_writes_match_list_model_and_rewrite_only_affected_buckets(
    spark, store, small_buckets, untouched_rows
):
    rng, draft = random.Random(3), store.draft()
    expected = [(1, "first"), (1, "first"), (2, "first"), (5, "first"), (None, "first")]
    draft.replace(
        "t",
        make_key_value_df(spark, *expected).union(
            make_filler_df(spark, untouched_rows)
        ),
        "key",
    )
    initial_snapshot = draft.publish()
    for step, operation in enumerate(["merge", "append", "delete"] * 3):
        rows = [(rng.choice([1, 2, 3, 4, None]), f"step {step}") for _ in range(2)]
        draft, removed_keys = store.draft(), set()
        if operation == "append":
            draft.append("t", make_key_value_df(spark, *rows))
        elif operation == "merge":
            removed_keys = {key for key, _ in rows} - {None}
            draft.merge("t", make_key_value_df(spark, *rows), ["key"])
        else:
            removed_keys = {rng.choice([1, 2, 3, 4])}
            draft.merge(
                "t",
                make_key_value_df(spark, *rows),
                ["key"],
                make_key_value_df(spark, (*removed_keys, None)),
            )
        expected = [row for row in expected if row[0] not in removed_keys] + rows
        stored_df = draft.publish().read("t")
        assert values(stored_df.filter("value <> 'ballast'")) == values(
            make_key_value_df(spark, *expected)
        )
        assert len(store.snapshot().folders) <= len(initial_snapshot.folders) + 3
    assert stored_df.count() == len(expected) + untouched_rows
    assert len(initial_snapshot.folders) == (16 if untouched_rows else 1)
    assert len(initial_snapshot.folders - store.snapshot().folders) <= len(
        [1, 2, 3, 4, None]
    )


def test_growing_table_is_rebucketed_without_data_loss(spark, store, small_buckets):
    draft, folder_counts = store.draft(), []
    for num_rows in (10, 10_000, 10, 60_000, 10):
        draft.merge("t", make_filler_df(spark, num_rows), ["key"])
        folder_counts.append(len(draft.folders))
    assert folder_counts[1] == 1 < folder_counts[3] < folder_counts[4]
    assert draft.read("t").agg(count("*"), count_distinct("key")).first() == (
        60_000,
        60_000,
    )
    assert values(draft.read("t", KeySelection(make_filler_df(spark, 1), "key"))) == [
        (100, "ballast")
    ]


def test_observed_metrics_are_collected_on_nonempty_and_empty_writes(
    spark, store, small_buckets
):
    draft = store.draft()
    draft.replace("t", make_filler_df(spark, 10_000), "key")
    for upper_bound, expected_max in ((105, 104), (0, None)):
        metrics = ObservedMetrics(highest=F.max("key"))
        draft.append(
            "t", metrics.on(draft.read("t").filter(col("key") < upper_bound).distinct())
        )
        assert metrics["highest"] == expected_max


def test_compaction_preserves_rows_and_leaves_old_folders_unreferenced(spark, store):
    seed_store(store, make_key_value_df(spark, (1, "old"), (2, "kept")))
    draft = store.draft()
    draft.append("t", make_key_value_df(spark, (1, "new")))
    draft.publish()
    assert store.unused_folders() == []
    compacted = compact_store(store)
    assert values(compacted.read("t")) == [(1, "new"), (1, "old"), (2, "kept")]
    assert (len(compacted.folders), len(store.unused_folders())) == (1, 2)


def test_copied_store_is_self_contained(spark, tmp_path):
    seed_store(Store(spark, str(tmp_path / "here")), make_key_value_df(spark, (1, "a")))
    shutil.copytree(tmp_path / "here", tmp_path / "there")
    copied_df = Store(spark, str(tmp_path / "there")).read("t")
    assert values(copied_df) == [(1, "a")]
    assert all("/there/" in file for file in copied_df.inputFiles())


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files
    assert all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_short_lived_steps_cleans_up_only_results_materialized_in_scope(spark):
    def exists(df):
        return StoragePath(spark, df.inputFiles()[0]).exists()

    before_df = materialize(spark.range(3))
    with short_lived_steps():
        scoped_df = materialize(before_df)
        assert exists(scoped_df)
    after_df = materialize(before_df)
    assert [exists(df) for df in (before_df, scoped_df, after_df)] == [
        True,
        False,
        True,
    ]


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(session, "step")
