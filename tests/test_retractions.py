"""Tests that the alert changelog matches a full recomputation of alerts after each arrival."""

import random

import pytest

from gradeflow.operators.changelog import build_alert_changelog
from gradeflow.operators.sequences import MAX_GROUP_ROWS
from gradeflow.schemas import FEED_ARRIVALS, GRADE, ID, TEXT, build_schema
from gradeflow.session import settings
from gradeflow.streaming.retractions import (
    ALERT_LOG,
    get_active_alerts,
    stream_alert_retractions,
)
from tests.conveyor import MicroBatchRunner
from tests.inbox import make_document, make_graded_item
from tests.support import populate_store, make_df, gradebook, values

READINGS_SCHEMA = build_schema(
    prova=TEXT,
    arrival_no=ID,
    payload_id=ID,
    nota_obtida=GRADE,
    id_aluno=ID,
    id_turma_disc=ID,
)
LOG_ENTRY_COLUMNS = ("arrival_no", "payload_id", "nota_nova", "delta")


def compute_expected_alerts(grades):
    """Return the active alerts for grades keyed by payload ID (``None`` for the stored grade)."""
    payload_ids = sorted(grades.keys() - {None})
    return {
        (payload_id, grades[payload_id])
        for previous_id, payload_id in zip(
            [None, *payload_ids], payload_ids, strict=False
        )
        if grades[payload_id] not in (None, grades.get(previous_id))
    }


def brute_force_changelog(readings):
    grades_by_label, log = {}, []
    for label, arrival_no, payload_id, grade in sorted(
        readings, key=lambda row: row[1] or 0
    ):
        before = compute_expected_alerts(grades_by_label.setdefault(label, {}))
        grades_by_label[label][payload_id] = grade
        after = compute_expected_alerts(grades_by_label[label])
        changes = [(*alert, 1 if alert in after else -1) for alert in before ^ after]
        log += [(label, arrival_no, *change) for change in changes if arrival_no]
    return sorted(log)


@pytest.mark.parametrize("max_group_rows", [1000, 12])
def test_changelog_logs_exactly_the_alerts_changed_by_each_arrival(
    spark, max_group_rows
):
    rng = random.Random(5)
    payload_ids = list(range(-20, 70))
    arrival_orders = {
        "in order": payload_ids,
        "backlog": [*payload_ids[:30], *reversed(payload_ids[30:])],
        "shuffled": rng.sample(payload_ids, len(payload_ids)),
        "few": [3, 1, 2],
    }
    readings = [(label, None, None, 1) for label in ("backlog", "shuffled")]
    for label, order in arrival_orders.items():
        for arrival_no, payload_id in enumerate(order, start=1):
            is_historical = label == "shuffled" and arrival_no < 20
            grade = rng.choice([None, 1, 1, 2])
            readings.append(
                (label, None if is_historical else arrival_no, payload_id, grade)
            )
    records = [
        dict(zip(READINGS_SCHEMA.names, [*row, 1, 1], strict=True)) for row in readings
    ]
    df = make_df(spark, READINGS_SCHEMA, records)
    with settings(spark, {MAX_GROUP_ROWS: max_group_rows}):
        log_df = build_alert_changelog(
            df.filter("arrival_no IS NULL"), df.filter("arrival_no > 0")
        )
        assert values(log_df, "prova", *LOG_ENTRY_COLUMNS) == brute_force_changelog(
            readings
        )


def make_arrival(arrival_no, payload_id, *grades, body=None):
    body = body or make_document(*(make_graded_item("P1", grade) for grade in grades))
    return {
        "arrival_no": arrival_no,
        "payload_id": payload_id,
        "id_aluno": 1,
        "body": body,
    }


@pytest.fixture
def feed(spark, store, tmp_path):
    populate_store(store, gradebook(spark, [{"grades": {"P1": 4}}]))
    return MicroBatchRunner(
        spark,
        tmp_path,
        lambda df, checkpoint: stream_alert_retractions(df, store, checkpoint),
        FEED_ARRIVALS,
    )


def test_late_documents_retract_and_emit_alerts_across_restarts(store, feed):
    feed.send(
        make_arrival(1, 30, body='{"data": ['),
        make_arrival(2, 30, 1, 7),
        make_arrival(3, 5, 4),
    )
    feed.send(make_arrival(4, 10, 7), make_arrival(5, 30, 0), make_arrival(6, 20, None))
    feed.replay_last_batch()
    log_df = store.read(ALERT_LOG)
    assert values(log_df, *LOG_ENTRY_COLUMNS) == [
        (2, 30, 7, 1),
        (4, 10, 7, 1),
        (4, 30, 7, -1),
        (6, 30, 7, 1),
    ]
    assert values(get_active_alerts(log_df), "payload_id") == [(10,), (30,)]


def test_alerts_from_superseded_delivery_are_retracted(store, feed):
    feed.send(make_arrival(2, 10, 7), make_arrival(3, 20, 7), make_arrival(4, 30, 4))
    feed.send(make_arrival(1, 10, 9))
    active_df = get_active_alerts(store.read(ALERT_LOG))
    assert values(active_df, "payload_id", "nota_nova") == [(10, 9), (20, 7), (30, 4)]
