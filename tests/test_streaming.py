"""Tests for the monitoring streams, restarting each from its checkpoint after every batch."""

from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from gradeflow.plans.load import load_weights
from gradeflow.plans.reporting import REPORT
from gradeflow.plans.setup import create_tables
from gradeflow.schemas import ALERTS, FEED_ITEMS, OVERRIDE_LINES
from gradeflow.session import settings
from gradeflow.sources.sheets import cast_overrides
from gradeflow.streaming.alerts import (
    ANNOUNCEMENTS,
    get_active_announcements,
    stream_grade_alerts,
)
from gradeflow.streaming.bundles import ALERT_BUNDLES, stream_alert_bundles
from gradeflow.streaming.conflicts import OVERRIDE_VERDICTS, stream_override_conflicts
from gradeflow.streaming.feed_health import FEED_HEALTH, stream_feed_health
from gradeflow.streaming.ingest import ingest_items
from gradeflow.streaming.live_report import LIVE_REPORT, stream_live_report
from gradeflow.streaming.sink import read_parquet_stream, publish_batches
from tests.conveyor import MicroBatchRunner
from tests.support import (
    make_arrow_table,
    populate_store,
    make_df,
    gradebook,
    item,
    values,
)

NOON = datetime(2026, 8, 1, 12, tzinfo=timezone.utc)


def corrections(spark, *grades):
    rows = [
        {
            "line_no": line_no,
            "id_aluno": 1,
            "id_turma_disc": 1,
            "prova": label,
            "nota_obtida": grade,
        }
        for line_no, (label, grade) in enumerate(grades)
    ]
    return cast_overrides(make_df(spark, OVERRIDE_LINES, rows))


def test_partially_failed_batch_is_applied_exactly_once_after_restart(
    spark, store, tmp_path
):
    failures = [OSError("disk full")]

    def process_batch(draft, batch_df):
        draft.append("copy", batch_df)
        if failures:
            raise failures.pop()

    runner = MicroBatchRunner(
        spark,
        tmp_path,
        lambda df, checkpoint: publish_batches(df, store, checkpoint, process_batch),
    )
    with pytest.raises(StreamingQueryException):
        runner.send(item(1))
    assert "copy" not in store.snapshot()
    runner.resume()
    runner.replay_last_batch()
    assert store.read("copy").count() == 1


def test_stream_with_trigger_interval_keeps_running(spark, store, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    stream_df = read_parquet_stream(spark, str(input_dir), FEED_ITEMS, max_files=1)
    query = stream_feed_health(
        stream_df, store, str(tmp_path / "progress"), "100 milliseconds"
    )
    try:
        for load_id in (1, 2):
            pq.write_table(
                make_arrow_table(FEED_ITEMS, [item(load_id)]), tmp_path / "next"
            )
            (tmp_path / "next").rename(input_dir / f"{load_id}.parquet")
            query.processAllAvailable()
            assert values(store.read(FEED_HEALTH), "item_count") == [(load_id,)]
    finally:
        query.stop()


@pytest.mark.parametrize("max_group_rows", [1000, 2])
def test_each_new_or_changed_grade_is_announced_once(
    spark, store, tmp_path, max_group_rows
):
    populate_store(store, gradebook(spark, [{"grades": {"P1": 4}}]))
    runner = MicroBatchRunner(
        spark,
        tmp_path,
        lambda df, checkpoint: stream_grade_alerts(df, store, checkpoint),
    )
    with settings(spark, {"spark.gradeflow.maxGroupRows": max_group_rows}):
        runner.send(
            item(1, "4.0"),
            item(2, "9"),
            item(2, "5", pos=1),
            item(3),
            item(4, prova=None),
        )
        runner.send(
            item(2, "9"), item(2, "5", pos=1), item(5, "5"), item(6, "7", prova="P2")
        )
        runner.replay_last_batch()
    assert values(
        store.read(ANNOUNCEMENTS), "load_id", "prova", "previous_grade", "nota_nova"
    ) == [
        (2, "P1", 4, 5),
        (5, "P1", None, 5),
        (6, "P2", None, 7),
    ]


def test_live_report_uses_latest_items_regardless_of_arrival_order(
    spark, store, tmp_path
):
    sections = [{"grades": {"P1": 2, "P2": 2}}, {"id_aluno": 2}, {"id_aluno": 3}]
    populate_store(store, gradebook(spark, sections, [("C", [0.5, 0.5])]))
    overrides_df = corrections(spark, ("P2", "1"), ("P2", "4"))
    runner = MicroBatchRunner(
        spark,
        tmp_path,
        lambda df, checkpoint: stream_live_report(df, overrides_df, store, checkpoint),
    )

    def read_scores():
        return values(
            store.read(LIVE_REPORT), "id_aluno", "cod_disc", "nota_final_ponderada"
        )

    runner.send(item(9, "10"), item(8, id_aluno=2, idturmadisc=2, coddisc=None))
    assert read_scores() == [(1, "C", 7), (3, "C", 0)]
    runner.send(
        item(1, "0", coddisc="OLD"),
        item(2, id_aluno=2, idturmadisc=2),
        item(10, "10", prova="P2"),
        item(11, "10", idturmadisc=None, coddisc="LOOSE"),
    )
    assert read_scores() == [(1, "C", 7), (1, "LOOSE", 0), (3, "C", 0)]


def test_feed_health_counts_duplicates_once_and_updates_past_hours(
    spark, store, tmp_path
):
    runner = MicroBatchRunner(
        spark,
        tmp_path,
        lambda df, checkpoint: stream_feed_health(df, store, checkpoint),
    )
    runner.send(item(1, "7"), item(1, "7"), item(9, fetched_at=NOON))
    runner.send(
        item(1, "7"), item(1, "x", pos=64, prova=None), item(1, pos=-1, coddisc=None)
    )
    runner.replay_last_batch()
    assert [row[1:] for row in values(store.read(FEED_HEALTH))] == [
        (5, 3, 1, 1, 1, 1),
        (1, 1, 0, 0, 0, 0),
    ]


def test_late_alert_merges_two_bundles(spark, store, tmp_path):
    def alert(section, grade, **after_noon):
        event_time = NOON + timedelta(**after_noon)
        return {
            "id_aluno": 1,
            "id_turma_disc": section,
            "nota_nova": grade,
            "data_alerta": event_time,
        }

    runner = MicroBatchRunner(
        spark,
        tmp_path,
        lambda df, checkpoint: stream_alert_bundles(df, store, checkpoint),
        ALERTS,
    )
    runner.send(
        alert(1, 8, minutes=0),
        alert(2, None, minutes=30),
        alert(1, 7, minutes=60, microseconds=1),
        {"id_aluno": 1, "nota_nova": 0},
    )
    assert [bundle[3:] for bundle in values(store.read(ALERT_BUNDLES))] == [
        (2, 2, 8),
        (1, 1, 7),
    ]
    runner.send(alert(None, 9, minutes=45))
    assert [bundle[3:] for bundle in values(store.read(ALERT_BUNDLES))] == [(4, 2, 7)]


def test_verdicts_use_latest_graded_item(spark, store, tmp_path):
    overrides_df = corrections(
        spark, ("P1", "1"), ("P1", "7"), ("P2", None), ("P3", "5")
    )
    runner = MicroBatchRunner(
        spark,
        tmp_path,
        lambda df, checkpoint: stream_override_conflicts(
            df, overrides_df, store, checkpoint
        ),
    )

    def read_verdicts():
        return values(store.read(OVERRIDE_VERDICTS), "line_no", "load_id", "verdict")

    runner.send(item(5, "6"), item(6, "6", prova="P2"), item(7, prova="P3"))
    assert read_verdicts() == [(1, 5, "contradicted"), (2, 6, "contradicted")]
    runner.replay_last_batch()
    runner.send(item(8, "7.0"), item(9), item(1, "3", prova="P2"))
    assert read_verdicts() == [(1, 8, "confirmed"), (2, 6, "contradicted")]


@pytest.mark.parametrize(
    ("late", "standing"),
    [
        (item(1, "4"), [(1, 3, 4), (2, 4, 9)]),
        (item(2, "4", pos=1), [(2, 3, 4), (3, 4, 9)]),
    ],
    ids=["older", "split"],
)
def test_late_item_retracts_invalidated_announcements(
    spark, store, tmp_path, late, standing
):
    populate_store(store, gradebook(spark, [{"grades": {"P1": 3}}]))
    runner = MicroBatchRunner(
        spark,
        tmp_path,
        lambda df, checkpoint: stream_grade_alerts(df, store, checkpoint),
    )
    runner.send(item(2, "9"))
    initial_entries = values(store.read(ANNOUNCEMENTS))
    runner.send(late, item(3, "9"))
    runner.send(late, item(2, "9"), item(4, "9"))
    changelog_df = store.read(ANNOUNCEMENTS)
    columns = ("load_id", "previous_grade", "nota_nova")
    assert values(get_active_announcements(changelog_df), *columns) == standing
    assert values(changelog_df.filter("delta < 0"), *columns) == [(2, 3, 9)]
    assert set(initial_entries) < set(values(changelog_df))


def test_live_report_reflects_updated_weights_and_overrides(
    spark, store, inbox, tmp_path
):
    sections = [
        {"id_aluno": student_id, "grades": {"P1": 8}} for student_id in range(3)
    ]
    populate_store(store, gradebook(spark, sections, [("C", [0.5])]))
    overrides_path = str(inbox.overrides)
    runner = MicroBatchRunner(
        spark,
        tmp_path,
        lambda df, checkpoint: stream_live_report(
            df, overrides_path, store, checkpoint
        ),
    )

    def read_scores():
        rows = values(store.read(LIVE_REPORT), "id_aluno", "nota_final_ponderada")
        return [score for _, score in rows]

    inbox.correct(("P1", 2))
    runner.resume()
    assert read_scores() == [1, 4, 4]
    inbox.correct()
    inbox.weigh("C", 1)
    load_weights(store, str(inbox.weights))
    runner.resume()
    assert read_scores() == [8, 8, 8]


def test_new_override_is_checked_against_earlier_items(spark, store, inbox, tmp_path):
    overrides_path = str(inbox.overrides)
    runner = MicroBatchRunner(
        spark,
        tmp_path,
        lambda df, checkpoint: stream_override_conflicts(
            df, overrides_path, store, checkpoint
        ),
    )
    inbox.correct(("P1", 1))
    runner.send(item(1, "6", id_aluno=0), item(2, "7", id_aluno=0, prova="P2"))
    inbox.correct(("P3", 1), ("P2", 7))
    runner.resume()
    assert values(store.read(OVERRIDE_VERDICTS), "line_no", "verdict") == [
        (2, "confirmed")
    ]


def test_sheet_updates_during_ingestion_apply_to_all_students(
    spark, store, inbox, tmp_path
):
    populate_store(
        store, gradebook(spark, [{"id_aluno": 5, "grades": {"P1": 8}}], [("C", [0.5])])
    )
    create_tables(store)
    (input_dir := tmp_path / "items").mkdir()
    stream_df = read_parquet_stream(spark, str(input_dir), FEED_ITEMS)
    sheet_paths = (inbox.weights, inbox.overrides)
    query = ingest_items(
        stream_df,
        *map(str, sheet_paths),
        store,
        str(tmp_path / "at"),
        "100 milliseconds",
    )

    def ingest_and_read_scores(filename, *records):
        pq.write_table(make_arrow_table(FEED_ITEMS, records), tmp_path / filename)
        (tmp_path / filename).rename(input_dir / filename)
        query.processAllAvailable()
        return values(store.read(REPORT), "id_aluno", "nota_final_ponderada")

    latest_item = item(9, "4", id_aluno=0)
    null_key_item = item(3, "1", id_aluno=0, prova=None)
    try:
        assert ingest_and_read_scores("first", latest_item, null_key_item) == [
            (0, 2),
            (5, 4),
        ]
        inbox.weigh("C", 1, 1)
        inbox.correct(("P2", 3))
        late_items = [
            item(1, "10", id_aluno=0),
            item(10, "10", id_aluno=0, prova="P2"),
            null_key_item,
        ]
        assert ingest_and_read_scores("second", *late_items) == [(0, 7), (5, 8)]
    finally:
        query.stop()
    assert store.read("avaliacoes").filter("prova IS NULL").count() == 1
