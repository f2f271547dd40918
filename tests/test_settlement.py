"""Compaction shrinks the document stream's state, and later retractions stay correct."""

import pytest

from gradeflow.plans.setup import create_tables
from gradeflow.streaming.deliveries import OVERDUE_DELIVERIES
from gradeflow.streaming.ingest import DELIVERED_ITEMS
from gradeflow.streaming.settlement import compact_deliveries
from tests.inbox import make_delivery, make_graded_item, stream_deliveries
from tests.support import values


@pytest.fixture
def send(store, inbox, tmp_path):
    """Return a function that streams the given lines as one micro-batch."""

    def send_lines(*lines):
        inbox.deliver_text("\n".join(lines))
        stream_deliveries(store, inbox, tmp_path)

    create_tables(store)
    return send_lines


def read_grades(store):
    return values(store.read("avaliacoes"), "prova", "nota_obtida")


def test_compaction_keeps_latest_items_as_fallback_for_retracted_delivery(store, send):
    deliveries = [
        make_delivery(n, n, make_graded_item("P1", n), make_graded_item("P2", n))
        for n in range(1, 9)
    ]
    null_key_items = make_graded_item(None, 1) | {
        "SITUACAO": "settled"
    }, make_graded_item("T1", 2) | {"IDTURMADISC": None}
    uncompacted_delivery = make_delivery(
        30,
        20,
        make_graded_item("P1", 0),
        make_graded_item(None, 1) | {"SITUACAO": "open"},
    )
    ignored_deliveries = [
        make_delivery(10, 8, make_graded_item("P1", 0)),
        make_delivery(11, 12),
    ]
    send(
        *deliveries,
        make_delivery(9, 9, *null_key_items),
        *ignored_deliveries,
        uncompacted_delivery,
        uncompacted_delivery
    )

    assert compact_deliveries(store) == (24, 20)
    assert compact_deliveries(store, before=20) == (20, 5)
    retained_items = values(store.read(DELIVERED_ITEMS), "payload_id", "pos")
    assert retained_items == [(8, 0), (8, 1), (9, 0), (20, 0), (20, 1)]

    send(
        make_delivery(20, 20, make_graded_item("T2", 6) | {"IDTURMADISC": 2}),
        make_delivery(21, 0, make_graded_item("P2", 0)),
    )
    assert read_grades(store) == [("P1", 8), ("P2", 8), ("T1", 2), ("T2", 6), (None, 1)]
    sections = values(store.read("materias"), "id_turma_disc", "situacao")
    assert sections == [(1, "settled"), (2, None), (None, None)]
    assert OVERDUE_DELIVERIES not in store.snapshot()


def test_delivery_that_would_supersede_compacted_one_is_marked_overdue_and_ignored(
    store, send, caplog
):
    send(
        make_delivery(5, 1, make_graded_item("P1", 5)),
        make_delivery(6, 2, make_graded_item("P2", 6)),
    )
    compact_deliveries(store, before=10)
    compact_deliveries(store, before=0)
    late_new_payload = make_delivery(2, 3, make_graded_item("P3", 2))
    send(
        make_delivery(1, 1, make_graded_item("P1", 1)),
        make_delivery(11, 2, make_graded_item("P2", 0)),
        late_new_payload,
    )
    assert read_grades(store) == [("P1", 5), ("P2", 6), ("P3", 2)]
    assert values(store.read(OVERDUE_DELIVERIES)) == [(1, 1, 5)]
    assert "settled" in caplog.text
