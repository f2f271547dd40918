"""Tests for the shuffle cost of late-arriving loads in the grade alert stream."""

from gradeflow.operators.joins import MAX_BROADCAST_BYTES
from gradeflow.session import settings
from gradeflow.sources.files import TemporaryFolder
from gradeflow.streaming.alerts import (
    ANNOUNCEMENTS,
    get_active_announcements,
    stream_grade_alerts,
)
from tests.conveyor import MicroBatchRunner
from tests.support import populate_store, gradebook, item, count_shuffled_rows, values


def test_only_late_key_history_is_shuffled_and_only_once(
    spark, store, tmp_path, written, monkeypatch
):
    monkeypatch.setattr(TemporaryFolder, "remove", lambda folder: None)
    populate_store(store, gradebook(spark, [{"grades": {"P1": 4}}]))
    feed = MicroBatchRunner(
        spark,
        tmp_path,
        lambda df, checkpoint: stream_grade_alerts(df, store, checkpoint),
    )
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1, MAX_BROADCAST_BYTES: 100}
    ):
        feed.send(
            *(
                item(2 * n, "7", id_aluno=student)
                for n in range(2000)
                for student in (1, 2)
            )
        )
        written.clear()
        feed.send(item(5, "9"), item(5000, "8", id_aluno=2))
        assert 2000 < count_shuffled_rows(written) < 3000
    active_df = get_active_announcements(store.read(ANNOUNCEMENTS))
    assert values(active_df, "id_aluno", "load_id", "previous_grade", "nota_nova") == [
        *((1, 0, 4, 7), (1, 5, 7, 9), (1, 6, 9, 7)),
        *((2, 0, None, 7), (2, 5000, 7, 8)),
    ]
