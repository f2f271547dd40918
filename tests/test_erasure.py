"""Tests for permanent erasure of student data."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gradeflow.plans.erasure import erase_students
from gradeflow.plans.reporting import store_report
from gradeflow.plans.setup import create_tables
from gradeflow.schemas import ID, build_schema
from gradeflow.session import settings
from gradeflow.sources.buckets import BUCKET_BYTES_CONF
from tests.support import populate_store, make_df, gradebook, values


def students(spark, *ids):
    return make_df(spark, build_schema(id_aluno=ID), [{"id_aluno": id} for id in ids])


def read_student_ids(directory: Path) -> set[int]:
    tables = map(pq.read_table, directory.rglob("*.parquet"))
    return {
        row["id_aluno"]
        for table in tables
        for row in table.to_pylist()
        if "id_aluno" in row
    }


def test_interrupted_erasure_resumes_and_purges_rows_from_all_files(
    spark, store, tmp_path, monkeypatch
):
    def simulate_crash(_):
        raise InterruptedError

    populate_store(
        store,
        gradebook(spark, [{"id_aluno": id, "grades": {"P1": 7}} for id in (1, 2)]),
    )
    store_report(store)
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(store.manifests, "remove_own", simulate_crash)
        erase_students(store, students(spark, 1, 1, 99))
    assert read_student_ids(tmp_path) == {1, 2}

    version = store.snapshot().version
    receipt_df, to_delete = erase_students(store, students(spark, 1, 1, 99))
    assert (read_student_ids(tmp_path), to_delete, store.snapshot().version) == (
        {2},
        [],
        version,
    )
    assert values(receipt_df) == [
        (name, 2, False, 1, 1)
        for name in ("avaliacoes", "materias", "performance_report")
    ]


def test_external_files_are_reported_but_not_deleted(spark, store, awkward_dir, caplog):
    external_path = f"{awkward_dir}/materias.parquet"
    create_tables(store, {"materias": external_path})
    receipt_df, to_delete = erase_students(store, students(spark, 1))
    assert values(receipt_df.filter("erased"), "id_aluno", "rows_after") == [(1, 0)]
    assert to_delete == [f"file:{external_path}"]
    assert Path(external_path).exists()
    assert "Erased rows may remain" in caplog.text


def test_erasure_purges_buckets_superseded_by_merge(spark, store, tmp_path):
    draft = store.draft()
    all_students_df = spark.range(3000, numPartitions=1).toDF("id_aluno")
    with settings(spark, {BUCKET_BYTES_CONF: 5000}):
        draft.replace("members", all_students_df, "id_aluno")
        draft.merge(
            "members", students(spark), ["id_aluno"], replacing=students(spark, 1)
        )
    assert len(draft.publish().folders) > 1
    assert erase_students(store, students(spark, 1)).to_delete == []
    assert read_student_ids(tmp_path) == set(range(3000)) - {1}
