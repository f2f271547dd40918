"""Tests for the physical plan properties that determine whether a job scales."""

import re
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, spark_partition_id

from gradeflow.operators.joins import MAX_BROADCAST_BYTES, lookup, anti_join
from gradeflow.operators.reports import performance_report
from gradeflow.operators.scoring import join_assessments, aggregate_section_grades
from gradeflow.operators.sequences import (
    MAX_GROUP_ROWS,
    Groups,
    SlicedGroups,
    number_rows,
)
from gradeflow.operators.upsert import latest, upsert
from gradeflow.plans.clustering import cluster_gradebook, get_scoring_gradebook
from gradeflow.plans.reporting import store_report
from gradeflow.plans.setup import create_tables
from gradeflow.queries.catalog import QUERIES
from gradeflow.schemas import STORED_TABLES
from gradeflow.session import settings
from gradeflow.sources.buckets import BUCKET_BYTES_CONF, KeySelection
from gradeflow.sources.sheets import read_sheet
from gradeflow.sources.store import Store
from tests.support import populate_store, final_plan, get_fixture_dir, gradebook, values

NO_BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    MAX_BROADCAST_BYTES: 0,
}

# Make Spark plan for thousands of rows the way it would for billions.
LARGE_SCALE_SETTINGS = NO_BROADCAST_SETTINGS | {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.shuffle.partitions": 32,
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which one hot key holds a third of the rows."""
    df = spark.range(30_000, numPartitions=8)
    return df.selectExpr("if(id % 3 = 0, -1, id) AS key", "xxhash64(id) AS value")


def test_report_prunes_columns_pushes_down_filters_and_shuffles_at_most_three_times(
    spark,
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = final_plan(
            QUERIES["performance_report"](spark, get_fixture_dir("sf0.001"))
        )
    assert "In(prova, [P1,P2,P3,P4,SUB1,SUB2,T1,T2,T3,T4])" in plan
    assert "IsNotNull(cod_disc)" in plan
    assert not re.search("etapa|data_prova|situacao|valor_maximo", plan)
    assert plan.count("Exchange hashpartitioning") <= 3


def test_student_filter_is_pushed_down_to_both_scans(spark):
    report_df = QUERIES["performance_report"](spark, get_fixture_dir("sf0.001"))
    student = report_df.first().id_aluno
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = final_plan(report_df.filter(col("id_aluno") == student))
    scans = [
        line for line in plan.splitlines() if "FileScan" in line and "id_aluno" in line
    ]
    assert len(scans) >= 2
    assert all(f"EqualTo(id_aluno,{student})" in scan for scan in scans)


@pytest.mark.parametrize(
    "name", ["course_standing", "missing_grades", "override_impact", "score_timeline"]
)
def test_plan_has_no_forced_broadcast_cartesian_join_python_udf_or_single_partition(
    spark, name
):
    with settings(spark, NO_BROADCAST_SETTINGS):
        plan = final_plan(QUERIES[name](spark, get_fixture_dir("sf0.001")))
    assert not re.search("Broadcast|Cartesian|Python|SinglePartition", plan)


def test_small_weights_table_is_broadcast_with_auto_broadcast_disabled(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = final_plan(
            QUERIES["performance_report"](spark, get_fixture_dir("sf0.001"))
        )
    assert re.findall(r"BroadcastHashJoin \[(\w+)", plan) == ["cod_disc"]


def test_documents_are_decoded_once_without_shuffle(spark):
    plan = final_plan(QUERIES["read_feed"](spark, get_fixture_dir("sf0.001")))
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan


def test_latest_applies_partial_group_limit_before_shuffle(skewed):
    plan = final_plan(latest(skewed, ["key"], ["value"]))
    assert re.search("Exchange.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL)


def test_join_with_aggregate_splits_skewed_partition(spark, skewed):
    counts_df = skewed.groupBy("key").count()
    with settings(spark, LARGE_SCALE_SETTINGS):
        assert "skew=true" in final_plan(lookup(skewed, counts_df, ["key"]))
        assert "skew=true" in final_plan(anti_join(skewed, counts_df, ["key"]))


def test_merge_splits_skewed_partition_and_read_is_plain_scan(spark, store, skewed):
    txn = store.draft()
    txn.replace("t", skewed)
    txn.overwrite = Mock(wraps=txn.overwrite)
    with settings(spark, LARGE_SCALE_SETTINGS):
        txn.merge("t", skewed.filter("key = 1"), ["key"])
        assert "skew=true" in final_plan(txn.overwrite.call_args.args[1])
        assert not re.search("Join|Exchange|Union", final_plan(txn.read("t")))


def test_point_lookup_on_merged_table_reads_single_bucket(spark, store):
    txn = store.draft()
    df = spark.range(32_000).selectExpr("id AS key", "0L AS value")
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1, BUCKET_BYTES_CONF: 10_000}
    ):
        txn.replace("t", df, bucket_by="key")
        txn.merge(
            "t", df.filter("key % 2 = 0").withColumn("value", col("key")), ["key"]
        )
        selected_df = txn.publish().read("t", KeySelection(df.filter("key = 8"), "key"))
        plan = final_plan(selected_df)
    assert values(selected_df) == [(8, 8)]
    all_files = set(store.read("t").inputFiles())
    assert (len(all_files), len(all_files.intersection(selected_df.inputFiles()))) == (
        16,
        1,
    )
    assert "Exchange hashpartitioning" not in plan


def test_clustered_gradebook_is_aggregated_and_joined_without_shuffle(spark, store):
    fixture_dir = get_fixture_dir("sf0.001")
    create_tables(
        store, {table: f"{fixture_dir}/{table}.parquet" for table in STORED_TABLES}
    )
    version = cluster_gradebook(store).version
    assert cluster_gradebook(store).version == version
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        book = get_scoring_gradebook(Store(spark, store.root).snapshot())
        grades_df = aggregate_section_grades(book.assessments, book.scheme.labels)
        plan = final_plan(join_assessments(book.sections, grades_df))
        report_df = performance_report(book)
        assert final_plan(report_df).count("Exchange hashpartitioning") == 1
    assert (plan.count("SortMergeJoin"), plan.count("Exchange")) == (1, 0)
    assert values(report_df) == values(
        QUERIES["performance_report"](spark, fixture_dir)
    )


def test_stale_clustered_copy_is_ignored_after_grades_change(spark, store):
    def compute_scores():
        return values(store_report(store), "nota_final_ponderada")

    for grade in (4, 9):
        populate_store(
            store, gradebook(spark, [{"grades": {"P1": grade}}], [("C", [1])])
        )
        assert compute_scores() == [(grade,)]
        cluster_gradebook(store)
    assert compute_scores() == [(9,)]


def test_upsert_and_read_sheet_do_not_rescan_inputs(spark, skewed, tmp_path):
    (tmp_path / "sheet.csv").write_text("a\n1")
    assert "csv" not in final_plan(
        read_sheet(spark, str(tmp_path / "sheet.csv"), ["a"])
    )
    target_df = spark.sql("SELECT 1L AS key, 2L AS value")
    assert "Range" not in final_plan(upsert(target_df, skewed, ["key"], ["value"]))


@pytest.mark.parametrize(
    "name", ["override_impact", "label_repair_impact", "rescaling_impact"]
)
def test_preview_pivots_grades_once(spark, name):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        preview_df = QUERIES[name](spark, get_fixture_dir("sf0.001"))
        plan = preview_df._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("avaliacoes.parquet") == 1


def test_number_rows_spreads_hot_key_across_partitions(spark, skewed):
    with settings(spark, LARGE_SCALE_SETTINGS | {MAX_GROUP_ROWS: 1000}):
        numbered_df = number_rows(skewed, ["key"], ["value"])
        numbered_df = numbered_df.withColumn("task", spark_partition_id())
        hot_key_rows = values(
            numbered_df.filter("key = -1"), "value", "position", "task"
        )
    assert [position for _, position, _ in hot_key_rows] == list(range(1, 10_001))
    assert len({partition_id for _, _, partition_id in hot_key_rows}) > 10


def test_sliced_groups_match_single_window(spark):
    df = spark.range(500).selectExpr(
        "id % 3 AS key", "-id AS n", "nullif(id % 4, 0) AS value"
    )
    unsliced_df, sliced_df = (
        groups_cls(["key"]).walk(
            df, ["n"], previous=["value"], following=["n", "value"]
        )
        for groups_cls in (Groups, SlicedGroups)
    )
    assert sliced_df.dtypes == unsliced_df.dtypes
    assert values(sliced_df) == values(unsliced_df)
