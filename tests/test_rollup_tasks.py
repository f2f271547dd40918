"""Tests that grade rollup task sizes stay bounded as the input tables grow."""

import re

from pyspark.sql import DataFrameWriter

from gradeflow.analytics.courses import grade_rollup
from gradeflow.operators.joins import MAX_BROADCAST_BYTES
from gradeflow.session import settings
from gradeflow.sources.workspace import TASK_BYTES_CONF
from tests.support import final_plan, values


def test_rollup_scales_partitions_with_input_and_does_not_broadcast_sections(
    spark, monkeypatch
):
    plans, write_parquet = [], DataFrameWriter.parquet

    def spy_write_parquet(writer, path):
        plans.append(final_plan(writer._df))
        write_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write_parquet)
    for row_count in (1000, 4000):
        keys_df = spark.range(row_count).selectExpr(
            "id AS id_aluno", "id % 7 AS id_turma_disc"
        )
        sections_df = keys_df.selectExpr("*", "'C' AS cod_disc", "'A' AS cod_turma")
        assessments_df = keys_df.selectExpr("*", "'P1' AS prova", "7.5 AS nota_obtida")
        with settings(spark, {TASK_BYTES_CONF: 100_000, MAX_BROADCAST_BYTES: 100}):
            rollup_df = grade_rollup(sections_df, assessments_df)
        assert values(rollup_df, "students", "mean_grade") == [(row_count, 7.5)] * 4
    base_partitions, scaled_partitions = (
        int(re.search(r"hashpartitioning\(.*, (\d+)\), E", plan)[1]) for plan in plans
    )
    assert scaled_partitions >= 4 * base_partitions
    assert not any("Broadcast" in plan for plan in plans)
