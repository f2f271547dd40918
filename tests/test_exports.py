"""Tests that exports round-trip and fully replace the previous version."""

import shutil
from pathlib import Path

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from gradeflow.plans.reporting import export_sheet
from gradeflow.schemas import ID, TEXT, build_schema
from gradeflow.sources import exports
from gradeflow.sources.exports import FORMATS, CorruptExportError, Export
from gradeflow.sources.files import StoragePath
from tests.awkward import CODES, NAMES
from tests.support import make_df, gradebook, values

CELLS = st.none() | st.text('a ",\\\n\r\t#\x00\x85é', max_size=5)


def make_report_df(spark, codes, names=("name",)):
    rows = [{"id": 1, "code": code, "name": name} for code in codes for name in names]
    return make_df(spark, build_schema(id=ID, code=TEXT, name=TEXT), rows)


def folder(export, file_format="csv"):
    return Path(export.folders()[file_format].removeprefix("file:"))


def test_edge_case_codes_and_names_round_trip_in_all_formats(spark, tmp_path):
    codes = {*CODES, "x" * 500}
    report_df = make_report_df(spark, codes, NAMES)
    export = Export(spark, str(tmp_path))
    export.publish(report_df, FORMATS, split_by="code")
    for file_format in FORMATS:
        assert values(export.read(file_format)) == values(report_df)
        partition_dirs = {
            path.name.lower() for path in folder(export, file_format).glob("folder=*")
        }
        assert len(partition_dirs) == len(codes)


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(CELLS, min_size=40, max_size=40))
def test_arbitrary_text_round_trips_through_csv(spark, tmp_path_factory, texts):
    report_df = make_report_df(spark, texts[:3], texts).coalesce(1)
    export = Export(spark, str(tmp_path_factory.mktemp("export")))
    export.publish(report_df)
    assert values(export.read()) == values(report_df)


def test_publish_removes_stale_partitions(spark, tmp_path):
    export = Export(spark, str(tmp_path))
    export.publish(make_report_df(spark, ["A", "B"]), split_by="code")
    original_path = export.path()
    export.publish(make_report_df(spark, ["B"]), split_by="code")
    assert export.folders() == {"csv": original_path}
    assert [path.name for path in tmp_path.rglob("folder=*")] == ["folder=B"]
    raw_df = spark.read.csv(str(tmp_path), header=True, recursiveFileLookup=True)
    assert values(raw_df, "code") == values(export.read(), "code") == [("B",)]
    assert export.unused_folders() == []


def test_publish_archives_previous_run_and_preserves_unmanaged_files(spark, tmp_path):
    Export(spark, str(tmp_path)).publish(
        make_report_df(spark, ["A", "B"]), ["csv", "json"], "code"
    )
    unmanaged_files = [tmp_path / "notes.txt", tmp_path / "csv/folder=B/_notes.txt"]
    for file in unmanaged_files:
        file.write_text("not the export's")
    export = Export(spark, str(tmp_path))
    export.publish(make_report_df(spark, ["B", "C"], ["new"]), split_by="code")
    assert values(export.read(), "code", "name") == [("B", "new"), ("C", "new")]
    assert sorted(path.name for path in folder(export).iterdir()) == [
        "folder=B",
        "folder=C",
    ]
    assert not (tmp_path / "json").exists()
    assert all(file.exists() for file in unmanaged_files)
    (archived_dir,) = export.unused_folders()
    assert spark.read.json(f"{archived_dir}/json").count() == 2


def test_external_readers_see_only_rows_from_latest_run(spark, tmp_path):
    root = tmp_path / "sheet"
    for codes in (["A", "B", "C"], ["D"]):
        Export(spark, str(root)).publish(
            make_report_df(spark, codes).coalesce(1), FORMATS
        )
    for file_format in FORMATS:
        assert duckdb.sql(
            f"SELECT code FROM '{root}/**/*.{file_format}'"
        ).fetchall() == [("D",)]
    assert sorted(path.name for path in root.iterdir()) == sorted(FORMATS)


def test_staging_dir_must_be_outside_export_root(spark, tmp_path):
    root = str(tmp_path / "sheet")
    staging_dir = str(tmp_path / "sheet.old")
    for _ in range(2):
        Export(spark, root, staging_dir).publish(make_report_df(spark, ["A"]))
    (archived_dir,) = Export(spark, root, staging_dir).unused_folders()
    assert staging_dir in archived_dir
    with pytest.raises(ValueError, match="outside"):
        Export(spark, root, f"{root}/_old")


def test_crash_between_renames_is_recovered_even_if_next_publish_fails(
    spark, tmp_path, monkeypatch
):
    live_dir = tmp_path / "live"
    crash_dir = tmp_path / "as the kill left it"
    original_move = StoragePath.move_to
    Export(spark, f"{live_dir}/sheet").publish(make_report_df(spark, ["A"]))

    def snapshot_before_promotion(source, target):
        if "/next-" in str(source):
            shutil.copytree(live_dir, crash_dir)
        original_move(source, target)

    with monkeypatch.context() as patched:
        patched.setattr(StoragePath, "move_to", snapshot_before_promotion)
        Export(spark, f"{live_dir}/sheet").publish(make_report_df(spark, ["B"]))
    export = Export(spark, f"{crash_dir}/sheet")
    assert not (crash_dir / "sheet/csv").exists()
    assert ["/next-" in path for path in export.unused_folders()] == [False]
    with pytest.raises(PySparkException):
        export.publish(
            make_report_df(spark, ["C"]).withColumn("id", col("code").cast("long"))
        )
    assert values(export.read(), "code") == [("B",)]


def test_partially_failed_version_swap_is_rolled_back(spark, tmp_path, monkeypatch):
    export = Export(spark, str(tmp_path))
    original_move = StoragePath.move_to
    export.publish(make_report_df(spark, ["A"]))

    def fail_on_promotion(source, target):
        if "/next-" in str(source):
            raise InterruptedError
        original_move(source, target)

    monkeypatch.setattr(StoragePath, "move_to", fail_on_promotion)
    with pytest.raises(InterruptedError):
        export.publish(make_report_df(spark, ["B"]))
    assert values(export.read(), "code") == [("A",)]


def test_failed_publish_preserves_previous_version(spark, tmp_path):
    export = Export(spark, str(tmp_path))
    export.publish(make_report_df(spark, ["A"]))
    with pytest.raises(PySparkException):
        export.publish(
            make_report_df(spark, ["B"]).withColumn("id", col("code").cast("long"))
        )
    assert values(export.read(), "code") == [("A",)]
    assert export.unused_folders() == []
    with pytest.raises(FileNotFoundError):
        export.read("json")


def test_verify_reports_formats_modified_after_publish(spark, tmp_path):
    root = tmp_path / "sheet"
    report_df = make_report_df(spark, ["A", "", None], NAMES)
    Export(spark, str(root)).publish(report_df, FORMATS, "code", seal=True)
    Export(spark, str(root)).verify()
    next(root.glob("csv/folder=A/*.csv")).unlink()
    shutil.copy(next(root.glob("json/folder=A/*.json")), root / "json/again.json")
    with pytest.raises(CorruptExportError, match="in: csv, json$"):
        Export(spark, str(root)).verify()
    next(root.glob("parquet/folder=A/*.parquet")).write_text(
        "damage made up for the test"
    )
    with pytest.raises(CorruptExportError, match="in: csv, json, parquet$"):
        Export(spark, str(root)).verify()


def test_version_failing_read_back_verification_is_not_published(
    spark, tmp_path, monkeypatch
):
    export = Export(spark, str(tmp_path / "sheet"))
    original_write = exports._write
    export.publish(make_report_df(spark, ["A"]))
    with pytest.raises(FileNotFoundError, match="no sealed export"):
        export.verify()
    monkeypatch.setattr(
        exports, "_write", lambda df, *args: original_write(df.fillna(""), *args)
    )
    with pytest.raises(CorruptExportError):
        export.publish(make_report_df(spark, ["B", None]), seal=True)
    assert (values(export.read(), "code"), export.unused_folders()) == ([("A",)], [])


def test_rollback_restores_previous_version_once_and_preserves_unmanaged_files(
    spark, tmp_path
):
    root = tmp_path / "sheet"
    Export(spark, str(root)).publish(
        make_report_df(spark, ["A", "B"]), ["csv", "json"], "code", seal=True
    )
    unmanaged_file = root / "csv/folder=B/_notes.txt"
    unmanaged_file.write_text("not the export's")
    Export(spark, str(root)).publish(
        make_report_df(spark, ["B", "C"], ["wrong"]), ["csv", "parquet"]
    )
    Export(spark, str(root)).roll_back()
    with pytest.raises(FileNotFoundError, match="no earlier edition"):
        Export(spark, str(root)).roll_back()
    rows = duckdb.sql(
        f"SELECT code, name FROM '{root}/**/*.csv' ORDER BY code"
    ).fetchall()
    assert rows == [("A", "name"), ("B", "name")]
    assert sorted(path.name for path in root.iterdir()) == ["csv", "json"]
    assert unmanaged_file.exists()
    Export(spark, str(root)).verify()
    Export(spark, str(root)).publish(make_report_df(spark, ["D"]).coalesce(1))
    assert duckdb.sql(f"SELECT code FROM '{root}/**/*.csv'").fetchall() == [("D",)]


@pytest.mark.parametrize("seal", [False, True])
def test_rollback_rejects_corrupt_version(spark, tmp_path, seal):
    root = str(tmp_path / "sheet")
    for code in "AB":
        Export(spark, root).publish(
            make_report_df(spark, [code]).coalesce(1), seal=seal
        )
    (file,) = tmp_path.glob("_sheet-editions/replaced-*/csv/*.csv")
    # Simulate corruption. Changes that preserve the file size are only detected with seal=True.
    file.write_text(file.read_text().replace("A", "X" if seal else ""))
    with pytest.raises(CorruptExportError):
        Export(spark, root).roll_back()
    assert values(Export(spark, root).read(), "code") == [("B",)]


def test_interrupted_rollback_completes_on_retry(spark, tmp_path, monkeypatch):
    live_dir = tmp_path / "live"
    crash_dir = tmp_path / "as the kill left it"
    original_move = StoragePath.move_to
    for code in "AB":
        Export(spark, f"{live_dir}/sheet").publish(make_report_df(spark, [code]))

    def snapshot_before_restore(source, target):
        if "/replaced-" in str(source):
            shutil.copytree(live_dir, crash_dir)
        original_move(source, target)

    with monkeypatch.context() as patched:
        patched.setattr(StoragePath, "move_to", snapshot_before_restore)
        Export(spark, f"{live_dir}/sheet").roll_back()
    assert not (crash_dir / "sheet/csv").exists()
    export = Export(spark, f"{crash_dir}/sheet")
    export.roll_back()
    assert values(export.read(), "code") == [("A",)]


def test_empty_export_passes_verification(spark, tmp_path):
    export = Export(spark, str(tmp_path / "sheet"))
    export.publish(make_report_df(spark, []), FORMATS, "code", seal=True)
    export.verify()


def test_grade_sheet_uses_display_headers(spark, tmp_path):
    export = Export(spark, str(tmp_path))
    export_sheet(gradebook(spark, [{"grades": {"P1": 7}}], [("C", [1])]), export)
    (file,) = folder(export).glob("*.csv")
    assert file.read_text(encoding="utf-8").splitlines() == [
        "id_aluno,Código,Disciplina,P1,P2,P3,P4,T1,T2,T3,T4,Meta,Nota Atual,Status",
        "1,C,,7.0,0.0,0.0,0.0,0.0,0.0,0.0,0.0,6.0,7.0,Aprovado",
    ]
