"""Jobs that buffer whole partitions scale the task count with the input to bound task size."""

import pytest
from pyspark.sql.functions import spark_partition_id

from gradeflow.plans.setup import create_tables
from gradeflow.session import settings
from gradeflow.sources.workspace import TASK_BYTES_CONF
from gradeflow.streaming import ingest, live_report
from tests.conveyor import MicroBatchRunner
from tests.support import item


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with settings(spark, {TASK_BYTES_CONF: 6000}):
        yield


def count_nonempty_tasks(
    spark, work_dir, start_query, monkeypatch, module, merge_func_name
):
    """Count the nonempty partitions a stream passes to its merge function for one input file."""
    partition_ids = set()

    def record_partition_ids(draft, items_df, *args):
        partition_ids.update(items_df.select(spark_partition_id()).collect())

    monkeypatch.setattr(module, merge_func_name, record_partition_ids)
    MicroBatchRunner(spark, work_dir, start_query).send(*map(item, range(5000)))
    return len(partition_ids)


def test_item_ingest_merges_in_small_tasks(spark, store, tmp_path, monkeypatch):
    def start_query(stream_df, checkpoint):
        return ingest.ingest_items(stream_df, None, None, store, checkpoint)

    create_tables(store)
    assert (
        count_nonempty_tasks(
            spark, tmp_path, start_query, monkeypatch, ingest, "merge_newer"
        )
        >= 4
    )


def test_merge_reads_input_in_small_tasks(spark, store, tmp_path):
    input_dir = str(tmp_path / "rows")
    draft = store.draft()
    spark.range(0, 10_000, 1, 10).write.parquet(input_dir)
    input_df = spark.read.parquet(input_dir).withColumn("task", spark_partition_id())
    draft.create("t", input_df.schema)
    with settings(spark, {"spark.sql.files.minPartitionNum": 1}):
        assert (
            draft.merge("t", input_df, ["id"]).select("task").distinct().count() == 10
        )


def test_live_report_merges_in_small_tasks(spark, store, tmp_path, monkeypatch):
    def start_query(stream_df, checkpoint):
        return live_report.stream_live_report(stream_df, None, store, checkpoint)

    create_tables(store)
    assert (
        count_nonempty_tasks(
            spark, tmp_path, start_query, monkeypatch, live_report, "_merge"
        )
        >= 4
    )
