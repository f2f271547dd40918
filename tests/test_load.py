"""Tests for batch and streaming ingestion. The malformed inputs are synthetic."""

import json
import os
from dataclasses import replace

import pytest

from gradeflow.plans.load import (
    FEED_FILES,
    LAST_FEED_COUNTS,
    QUARANTINED_PAYLOADS,
    REJECTED_CELLS,
    load,
    load_weights,
)
from gradeflow.plans.setup import create_tables
from gradeflow.schemas import STORED_TABLES
from gradeflow.session import settings
from gradeflow.sources import workspace
from gradeflow.sources.buckets import BUCKET_BYTES_CONF
from gradeflow.sources.sheets import UnreadableSheetError
from gradeflow.sources.store import Transaction, Store
from gradeflow.streaming.ingest import DELIVERED_ITEMS, ingest_stream
from tests.inbox import (
    make_delivery,
    make_document,
    make_graded_item,
    stream_deliveries,
)
from tests.support import populate_store, gradebook, values


@pytest.fixture(autouse=True)
def empty_tables(store):
    create_tables(store)


def read_grades(store):
    return values(store.read("avaliacoes"), "prova", "nota_obtida")


def read_alerted_grades(store):
    return [
        grade
        for _, grade in values(
            store.read("historico_alertas"), "id_alerta", "nota_nova"
        )
    ]


def test_load_cleans_up_its_staged_inputs(store, inbox, tmp_path, monkeypatch):
    inbox.deliver(make_graded_item("P1", 9))
    inbox.correct(("T1", 8))
    inbox.weigh("C", 0.5)
    other_job_dir = tmp_path / "shared" / "step-of-another-job"
    other_job_dir.mkdir(parents=True)
    monkeypatch.setattr(
        workspace, "_shared_folder", lambda _: str(other_job_dir.parent)
    )
    snapshot = load(store, inbox.inputs)
    assert list(other_job_dir.parent.iterdir()) == [other_job_dir]
    assert values(snapshot.read("avaliacoes"), "prova", "nota_obtida") == [
        ("P1", 9),
        ("T1", 8),
    ]


def test_latest_item_replaces_entire_row_and_corrections_override_feed(store, inbox):
    inbox.deliver(
        make_graded_item("P1", 9),
        make_graded_item("P2", 9),
        make_graded_item("T1", 9),
        make_graded_item("P1", 4),
    )
    inbox.deliver({"PROVA": "P2", "CODDISC": None, "SITUACAO": "Trancado"})
    inbox.correct(("T1", 8), ("T1", 5), ("T2", 7))
    inbox.weigh("C", 0.5)
    load(store, inbox.inputs)
    assert read_grades(store) == [("P1", 4), ("P2", None), ("T1", 5), ("T2", 7)]
    assert values(store.read("materias")) == [(0, 1, None, None, None, "Trancado")]
    assert values(store.read("pesos"), "cod_disc", "peso_p1", "peso_p2") == [
        ("C", 0.5, None)
    ]
    assert sorted(read_alerted_grades(store)) == [4, 5, 7]


def test_reload_without_sheets_reverts_only_corrections_with_keys_in_feed(
    store, inbox, caplog
):
    inbox.deliver(make_graded_item("T1", 9), make_graded_item(None, 1))
    inbox.correct(("T1", 5), ("T2", 7), ("", 2))
    inbox.weigh("C", 1)
    load(store, inbox.inputs)
    load(
        store, replace(inbox.inputs, weights="/absent/w.csv", overrides="/absent/c.csv")
    )
    assert read_grades(store) == [("T1", 9), ("T2", 7), (None, 1), (None, 1), (None, 2)]
    assert values(store.read("pesos"), "cod_disc") == [("C",)]
    assert read_alerted_grades(store)[2:] == [9]
    assert caplog.messages == [
        "No weights sheet at /absent/w.csv; keeping the stored weights"
    ]


def test_load_quarantines_invalid_input_and_keeps_valid_records(store, inbox, caplog):
    inbox.deliver_text('{"data": [{"PROVA": "cut o')
    inbox.deliver(make_graded_item("P1", "7,5"), make_graded_item("P2", 8))
    inbox.weigh("C", "25%")
    inbox.correct(("P2", 1), ("T1", "7,5"))
    load(store, inbox.inputs)
    assert read_grades(store) == [("P1", None), ("P2", 8)]
    assert values(store.read(QUARANTINED_PAYLOADS), "body") == [
        ('{"data": [{"PROVA": "cut o',)
    ]
    ((payload_id,),) = values(
        store.read(FEED_FILES).filter("file LIKE '%/2.json'"), "payload_id"
    )
    assert values(store.read(REJECTED_CELLS).drop("found_at")) == [
        ("feed_payloads", payload_id, 0, "NOTA", "7,5"),
        ("pesos_csv", 1, 0, "peso_p1", "25%"),
    ]
    assert "Skipping all manual corrections" in caplog.text


def test_load_fails_without_writing_when_feed_or_weight_column_is_missing(store, inbox):
    inbox.weigh("C", 1)
    with pytest.raises(FileNotFoundError):
        load(store, inbox.inputs)
    inbox.deliver(make_graded_item("P1", 7))
    inbox.weights.write_text("cod_disc,peso_p1\nC,1")
    with pytest.raises(UnreadableSheetError):
        load(store, inbox.inputs)
    assert (store.snapshot().version, store.unused_folders()) == (1, [])


def test_load_weights_overwrites_existing_weights(store, inbox):
    for code in ("OLD", "NEW"):
        inbox.weigh(code, 1)
        load_weights(store, str(inbox.weights))
    assert values(load_weights(store, "/absent/w.csv").read("pesos"), "cod_disc") == [
        ("NEW",)
    ]


def test_interrupted_load_is_atomic_and_retry_is_idempotent(store, inbox, monkeypatch):
    inbox.deliver(
        make_graded_item("P1", 7), make_graded_item("P2", 8) | {"IDTURMADISC": None}
    )
    inbox.weigh("C", 1)

    def simulate_crash(*_):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Transaction, "append", simulate_crash)
        load(store, inbox.inputs, name="nightly")
    orphaned_dirs = set(store.unused_folders())
    assert len(orphaned_dirs) == 3
    assert [store.read(table).count() for table in STORED_TABLES] == [0, 0, 0, 0]

    snapshot = load(store, inbox.inputs, name="nightly")
    assert load(store, inbox.inputs, name="nightly").version == snapshot.version
    assert [store.read(table).count() for table in STORED_TABLES] == [2, 2, 1, 1]
    assert orphaned_dirs <= set(store.unused_folders())


def test_stream_matches_batch_load_across_restarts_and_replay(
    spark, store, inbox, tmp_path
):
    checkpoint = tmp_path / "progress"

    def run_stream():
        ingest_stream(store, inbox.inputs, str(checkpoint)).awaitTermination()

    inbox.correct(("T1", 5), ("", 2))
    inbox.weigh("C", 1)
    inbox.deliver(make_graded_item("P1", 4), make_graded_item("T1", 9))
    run_stream()
    assert read_grades(store) == [("P1", 4), ("T1", 5), (None, 2)]

    inbox.deliver_text("<html>")
    inbox.deliver(
        make_graded_item("P1", 6), make_graded_item("T1", 10), make_graded_item(None, 1)
    )
    run_stream()
    version = store.snapshot().version
    for commit_file in checkpoint.glob("commits/*1*"):
        commit_file.unlink()
    run_stream()
    assert store.snapshot().version == version
    assert read_alerted_grades(store) == [5, 4, 6]
    assert values(store.read(QUARANTINED_PAYLOADS), "body") == [("<html>",)]

    batch_store = Store(spark, str(tmp_path / "batch"))
    create_tables(batch_store)
    load(batch_store, inbox.inputs)
    for table in ("materias", "avaliacoes", "pesos"):
        assert values(store.read(table)) == values(batch_store.read(table))


def test_restarted_stream_applies_edited_corrections_sheet(store, inbox, tmp_path):
    for corrections, feed_grade in (([("T1", 5)], 8), ([("T2", 6.5)], 9)):
        inbox.correct(*corrections)
        inbox.deliver(
            make_graded_item("T1", feed_grade), make_graded_item("T2", feed_grade)
        )
        ingest_stream(
            store, inbox.inputs, str(tmp_path / "progress")
        ).awaitTermination()
    assert read_grades(store) == [("T1", 9), ("T2", 6.5)]


def save(path, text, mtime):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)
    os.utime(path, (mtime, mtime))


@pytest.mark.parametrize(
    ("order", "older", "newer", "delay"),
    [
        ("path", "2026-08-03/page1.json", "2026-08-04/page1.json", -1),
        ("modified", "31-08-2026.json", "01-09-2026.json", 1),
    ],
)
def test_feed_order_sets_precedence_without_data_loss(
    store, inbox, order, older, newer, delay
):
    save(
        inbox.feed / older,
        make_document(make_graded_item("P1", 4), make_graded_item(None, 1)),
        1000,
    )
    save(
        inbox.feed / newer,
        make_document(make_graded_item("P1", 9), make_graded_item(None, 2)),
        1000 + delay,
    )
    load(store, replace(inbox.inputs, feed_order=order))
    assert read_grades(store) == [("P1", 9), (None, 1), (None, 2)]


@pytest.mark.parametrize("max_files", [1, 2, None])
def test_max_files_does_not_affect_result_with_reversed_mtimes(
    store, inbox, tmp_path, max_files
):
    for file_no, labels in enumerate(
        [("P1", "P2", None), ("P2", None), ("P1",)], start=1
    ):
        body = make_document(
            *(
                make_graded_item(label, file_no) | {"SITUACAO": file_no}
                for label in labels
            )
        )
        save(inbox.feed / f"{file_no}.json", body, 1000 - file_no)
    ingest_stream(
        store, inbox.inputs, str(tmp_path / "at"), max_files=max_files
    ).awaitTermination()
    assert read_grades(store) == [("P1", 3), ("P2", 2), (None, 1), (None, 2)]
    assert values(store.read("materias"), "situacao") == [("3",)]
    assert sorted(read_alerted_grades(store)) == [2, 3]


def test_stream_deduplicates_documents_keeping_first_valid_delivery(
    store, inbox, tmp_path
):
    def ingest_payloads(first_arrival_no, *payloads):
        lines = [
            json.dumps(
                {
                    "arrival_no": arrival_no,
                    "payload_id": payload_id,
                    "id_aluno": student,
                    "body": body,
                }
            )
            for arrival_no, (payload_id, student, body) in enumerate(
                payloads, start=first_arrival_no
            )
        ]
        inbox.deliver_text("\n".join(reversed(lines)))
        inputs = replace(inbox.inputs, feed_format="deliveries")
        ingest_stream(store, inputs, str(tmp_path / "progress")).awaitTermination()

    first_body = make_document(make_graded_item("P1", 7), make_graded_item(None, 1))
    other_body = make_document(make_graded_item("P1", 0), {}, {})
    ingest_payloads(
        1, (5, 1, '{"data": ['), (5, 1, first_body), (5, 1, other_body), (6, 1, "{}")
    )
    ingest_payloads(
        5,
        (5, 2, other_body),
        (6, 1, make_document(make_graded_item("P2", 8))),
        (4, 1, first_body.replace("7", "3")),
    )
    assert read_grades(store) == [("P1", 7), ("P2", 8), (None, 1), (None, 1)]
    assert read_alerted_grades(store) == [7, 8]
    assert values(store.read(QUARANTINED_PAYLOADS), "payload_id") == [(5,)]


@pytest.mark.parametrize(
    ("max_files", "bucket_bytes"), [(None, 1 << 30), (1, 1 << 30), (1, 6000)]
)
def test_earlier_delivery_read_late_retracts_superseded_delivery(
    spark, store, inbox, tmp_path, max_files, bucket_bytes
):
    book = gradebook(spark, [{"situacao": "stored", "grades": {"T1": 3}}])
    populate_store(
        store, replace(book, assessments=book.assessments.union(book.assessments))
    )
    first = make_delivery(1, 5, make_graded_item("P1", 9), make_graded_item(None, 1))
    second = make_delivery(
        2,
        5,
        *(
            make_graded_item(label, 4)
            for label in ("P1", None, None, "P2", "T1", "T2", "T3")
        ),
        make_graded_item("P3", "x") | {"IDTURMADISC": None},
        {"IDTURMADISC": 2},
    )
    older = make_delivery(3, 4, make_graded_item("P2", 7), make_graded_item(None, 4))
    newer = make_delivery(4, 6, make_graded_item("T3", 8) | {"SITUACAO": "newest"})
    save(inbox.feed / "1.json", first, 2000)
    save(inbox.feed / "2.json", "\n".join([second, older, newer]), 1000)
    with settings(spark, {BUCKET_BYTES_CONF: bucket_bytes}):
        stream_deliveries(store, inbox, tmp_path, max_files)
    keyed_rows = [("P1", 9), ("P2", 7), ("T1", 3), ("T1", 3), ("T3", 8)]
    null_key_rows = [(None, 1), (None, 4)]
    assert read_grades(store) == keyed_rows + null_key_rows
    assert values(store.read("materias"), "id_turma_disc", "situacao") == [
        (1, "newest")
    ]
    assert store.read(REJECTED_CELLS).isEmpty()
    assert sorted(read_alerted_grades(store)[-3:]) == (
        [3, 7, 9] if max_files else [7, 8, 9]
    )


def test_retracting_document_twice_preserves_corrections(store, inbox, tmp_path):
    inbox.correct(("P2", 5))
    for arrival_no, student in ((3, 0), (2, 7), (1, 0)):
        items = make_graded_item("P2", arrival_no), make_graded_item(
            f"T{arrival_no}", arrival_no
        )
        inbox.deliver_text(make_delivery(arrival_no, 5, *items, student=student))
        stream_deliveries(store, inbox, tmp_path)
        delivered = {
            (student, f"T{arrival_no}", arrival_no),
            (student, "P2", arrival_no if student else 5),
        }
        stored = values(store.read("avaliacoes"), "id_aluno", "prova", "nota_obtida")
        assert stored == sorted({(0, "P2", 5), *delivered})
        assert values(store.read("materias"), "id_aluno") == [(student,)]


def test_duplicate_delivery_is_retracted_once(store, inbox, tmp_path):
    older = make_delivery(3, 4, make_graded_item("P1", 7), make_graded_item(None, 4))
    duplicate = make_delivery(
        2, 5, make_graded_item("P1", 4), make_graded_item(None, 4)
    )
    for lines in (
        [older, duplicate, duplicate],
        [make_delivery(1, 5, make_graded_item("P2", 9))],
    ):
        inbox.deliver_text("\n".join(lines))
        stream_deliveries(store, inbox, tmp_path)
    assert read_grades(store) == [("P1", 7), ("P2", 9), (None, 4)]
    assert store.read("materias").count() == 1


def test_retraction_reads_only_bucket_of_affected_student(
    spark, store, inbox, tmp_path, monkeypatch
):
    items = [make_graded_item("P1", 4), make_graded_item(None, 5)]
    original_read_around = Transaction.read_around
    rows_read = []

    def spy_read_around(txn, name, selection):
        df = original_read_around(txn, name, selection)
        if name == DELIVERED_ITEMS:
            rows_read.append(df.count())
        return df

    inbox.deliver_text(
        "\n".join(make_delivery(n, n, *items, student=n) for n in range(1, 201))
    )
    stream_deliveries(store, inbox, tmp_path)
    table_bytes = sum(
        folder.size() for folder in store.snapshot().locations_of(DELIVERED_ITEMS)
    )
    with settings(spark, {BUCKET_BYTES_CONF: table_bytes // 3}):
        inbox.deliver_text(make_delivery(201, -1, make_graded_item("P1", 2), student=7))
        stream_deliveries(store, inbox, tmp_path)
    monkeypatch.setattr(Transaction, "read_around", spy_read_around)
    inbox.deliver_text(make_delivery(0, 7, make_graded_item("P1", 9), student=999))
    stream_deliveries(store, inbox, tmp_path)

    assert 0 < sum(rows_read) < 150
    stored = values(store.read("avaliacoes"), "id_aluno", "prova", "nota_obtida")
    assert [row for row in stored if row[0] in (7, 999)] == [
        (7, "P1", 2),
        (999, "P1", 9),
    ]
    assert len(stored) == 400


def test_single_item_batch_runs_at_most_twenty_jobs(spark, store, inbox, tmp_path):
    inbox.correct(("T1", 5))
    for label in ("P1", "P2"):
        inbox.deliver(make_graded_item(label, 7))
        query = ingest_stream(store, inbox.inputs, str(tmp_path / "at"))
        query.awaitTermination()
    assert read_grades(store) == [("P1", 7), ("P2", 7), ("T1", 5)]
    assert (
        10
        < len(spark.sparkContext.statusTracker().getJobIdsForGroup(query.runId))
        <= 20
    )


def test_load_quarantines_empty_file_and_records_feed_counts(store, inbox):
    inbox.deliver(make_graded_item("P1", 7), make_graded_item("P2", "7,5"))
    save(inbox.feed / "id_aluno=7" / "cut off é%20.json", "", 1000)
    counts = load(store, inbox.inputs).marks[LAST_FEED_COUNTS]
    assert counts == {"documents": 2, "malformed": 1, "items": 2, "rejected": 1}
    assert values(store.read(QUARANTINED_PAYLOADS), "id_aluno", "body") == [(7, "")]
    assert store.read(FEED_FILES).count() == 2


def test_stream_quarantines_each_empty_file_once(store, inbox, tmp_path):
    for file_no, body in enumerate(["", make_document(make_graded_item("P1", 7))]):
        save(inbox.feed / f"page é%20{file_no}.json", body, 1000)
        ingest_stream(store, inbox.inputs, str(tmp_path / "at")).awaitTermination()
        assert values(store.read(QUARANTINED_PAYLOADS), "body") == [("",)]
    assert read_grades(store) == [("P1", 7)]


def test_resaving_or_extending_corrections_creates_no_duplicates(
    store, inbox, tmp_path
):
    inbox.feed.mkdir()
    initial = [("T1", 5), ("", 2), ("", "x")]
    for corrections in (initial, initial, [("", 3), *initial, ("", 2)]):
        inbox.correct(*corrections)
        ingest_stream(
            store, inbox.inputs, str(tmp_path / "progress")
        ).awaitTermination()
    assert read_grades(store) == [
        ("T1", 5),
        (None, 2),
        (None, 2),
        (None, 3),
        (None, None),
    ]
    assert read_alerted_grades(store) == [5]
