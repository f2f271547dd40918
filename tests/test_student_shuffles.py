"""Large loads shuffle once, partitioned by student. All documents and grades are synthetic."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit, spark_partition_id

from gradeflow.operators.joins import MAX_BROADCAST_BYTES, run_partitioned_by
from gradeflow.plans import updates
from gradeflow.plans.load import load
from gradeflow.plans.setup import create_tables
from gradeflow.schemas import ASSESSMENT_KEY, FEED_ITEMS
from gradeflow.session import settings
from gradeflow.sources.workspace import TASK_BYTES_CONF
from gradeflow.streaming import alerts
from gradeflow.streaming.ingest import ingest_items
from gradeflow.streaming.settlement import compact_deliveries
from tests.conveyor import MicroBatchRunner
from tests.inbox import make_delivery, make_graded_item, stream_deliveries
from tests.support import populate_store, make_df, gradebook, item, values

NO_BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    MAX_BROADCAST_BYTES: 1,
}


@pytest.fixture
def shuffles(spark, store, monkeypatch):
    """Seed the store with P1=4 and P2=5, then record the shuffle keys in each write's plan."""
    shuffle_keys = []
    original_write = DataFrameWriter.parquet

    def record_shuffle_keys(writer, path):
        plan = writer._df._jdf.queryExecution().executedPlan().toString()
        partitionings = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
        shuffle_keys.extend(
            set(re.findall(r"(\w+)#\d+", columns)) for columns in partitionings
        )
        original_write(writer, path)

    populate_store(
        store, gradebook(spark, [{"grades": {"P1": 4, "P2": 5}}], [("C", [0.5, 0.5])])
    )
    create_tables(store)
    monkeypatch.setattr(DataFrameWriter, "parquet", record_shuffle_keys)
    with settings(spark, NO_BROADCAST_SETTINGS):
        yield shuffle_keys


def assert_no_assessment_or_slot_shuffle(shuffles):
    assert {"id_aluno"} in shuffles
    assert [key for key in shuffles if key & {"prova", "slot"}] == []


def read_grades(store):
    return values(store.read("avaliacoes"), "prova", "nota_obtida")


def send(store, inbox, *lines):
    inbox.deliver_text("\n".join(lines))
    stream_deliveries(store, inbox, inbox.feed.parent)


@pytest.mark.parametrize("large", ["-1", "NULL"])
def test_partition_size_stays_bounded_and_skewed_key_uses_fallback(spark, large):
    def with_partition_id(df):
        return df.withColumn("task", spark_partition_id())

    for num_rows in (9000, 27_000):
        input_df = spark.range(num_rows).selectExpr(
            f"if(id % 3 = 0, {large}, id DIV 6) AS owner", "id"
        )
        with settings(spark, NO_BROADCAST_SETTINGS | {TASK_BYTES_CONF: 16_000}):
            result_df = run_partitioned_by(
                "owner",
                [input_df],
                with_partition_id,
                lambda skewed_df: skewed_df.withColumn("task", lit(-1)),
            )
            partition_sizes = dict(values(result_df.groupBy("task").count()))
        assert sum(partition_sizes.values()) == num_rows
        assert partition_sizes.pop(-1) == num_rows // 3
        assert max(partition_sizes.values()) < 1000


def test_document_stream_partitions_by_student(store, inbox, shuffles):
    first_delivery = make_delivery(
        1, 1, make_graded_item("P1", 6), make_graded_item(None, 2)
    )
    send(
        store,
        inbox,
        first_delivery,
        make_delivery(
            2,
            2,
            make_graded_item("P1", 7),
            make_graded_item("T1", 8) | {"SITUACAO": "x"},
        ),
    )
    assert read_grades(store) == [("P1", 7), ("P2", 5), ("T1", 8), (None, 2)]
    assert values(store.read("materias"), "situacao") == [("x",)]
    assert_no_assessment_or_slot_shuffle(shuffles)


def test_delivery_compaction_partitions_by_student(store, inbox, shuffles):
    send(
        store,
        inbox,
        *(
            make_delivery(n, n, make_graded_item("P1", n), make_graded_item("P2", n))
            for n in range(1, 5)
        ),
    )
    shuffles.clear()
    assert compact_deliveries(store, before=4) == (8, 4)
    assert_no_assessment_or_slot_shuffle(shuffles)


def test_late_and_duplicate_documents_are_resolved_within_student_partitions(
    store, inbox, shuffles
):
    send(store, inbox, make_delivery(1, 9, make_graded_item("P1", 9)))
    late_delivery = make_delivery(
        2, 3, make_graded_item("P1", 3), make_graded_item("T1", 3)
    )
    duplicate_delivery = make_delivery(3, 9, {})
    send(store, inbox, late_delivery, duplicate_delivery)
    assert read_grades(store) == [("P1", 9), ("P2", 5), ("T1", 3)]
    assert values(store.read("historico_alertas"), "nota_nova") == [(3,), (9,)]
    assert_no_assessment_or_slot_shuffle(shuffles)


def test_item_stream_partitions_by_student_and_writes_zstd_files(
    spark, store, tmp_path, shuffles
):
    runner = MicroBatchRunner(
        spark,
        tmp_path,
        lambda df, checkpoint: ingest_items(df, None, None, store, checkpoint),
    )
    runner.send(item(2, "9"), item(1, "3"))
    assert values(store.read("performance_report"), "nota_final_ponderada") == [(7,)]
    assert_no_assessment_or_slot_shuffle(shuffles)
    assert [key for key in shuffles if key > {"id_aluno"}] == []
    assert all(".zstd." in path for path in store.read("avaliacoes").inputFiles())


def test_repeated_load_partitions_by_student(store, inbox, shuffles):
    inbox.deliver(
        make_graded_item("P1", 6), make_graded_item("P1", 7), make_graded_item(None, 1)
    )
    for _ in range(2):
        load(store, replace(inbox.inputs, student=1))
    assert read_grades(store) == [("P1", 7), ("P2", 5), (None, 1), (None, 1)]
    assert_no_assessment_or_slot_shuffle(shuffles)


def test_sections_and_assessments_share_one_feed_scan(spark, store, tmp_path, written):
    items = [item(1, "6", situacao="old"), item(2, "7", prova=None, situacao="new")]
    make_df(spark, FEED_ITEMS, items).write.parquet(str(tmp_path / "items"))
    items_df = spark.read.parquet(str(tmp_path / "items"))
    create_tables(store)
    assert values(updates.merge_items(store, items_df), "situacao") == [("new",)]
    assert read_grades(store) == [("P1", 6), (None, 7)]
    assert sum(items_df.inputFiles()[0] in df.inputFiles() for df in written) == 1


def test_grade_changes_are_detected_within_student_partitions(spark, store, shuffles):
    items = [item(1, "4"), item(2, "6", prova="P2"), item(3, None, prova="P3")]
    alerts_df = updates.merge_grades(store, make_df(spark, FEED_ITEMS, items))
    assert values(alerts_df, "prova", "nota_nova") == [("P2", 6)]
    assert_no_assessment_or_slot_shuffle(shuffles)


def test_alert_stream_partitions_by_student(spark, store, tmp_path, shuffles):
    runner = MicroBatchRunner(
        spark,
        tmp_path,
        lambda df, checkpoint: alerts.stream_grade_alerts(df, store, checkpoint),
    )
    runner.send(item(1, "4"), item(2, "6"))
    shuffles.clear()
    with settings(spark, {"spark.sql.shuffle.partitions": 200}):
        runner.send(item(3, "6"), item(4, "1"), item(4, "7", pos=1))
    changelog_df = store.read(alerts.ANNOUNCEMENTS)
    assert values(changelog_df, "load_id", "previous_grade", "nota_nova") == [
        (2, 4, 6),
        (4, 6, 7),
    ]
    assert_no_assessment_or_slot_shuffle(shuffles)


def test_item_merge_partitions_by_student(spark, store, shuffles):
    items = [item(2, None), item(1, "9"), *[item(3, "1", prova=None)] * 2]
    updates.merge_into(
        store, "avaliacoes", ASSESSMENT_KEY, make_df(spark, FEED_ITEMS, items)
    )
    assert read_grades(store) == [("P1", None), ("P2", 5), (None, 1)]
    assert_no_assessment_or_slot_shuffle(shuffles)
