"""Tests that Python workers receive prompts in bounded batches. All prompts are synthetic."""

import pytest
from pyspark.sql.functions import col, format_string

from gradeflow.operators.generation import CallPolicy
from gradeflow.plans.diagnosis import diagnose


@pytest.mark.parametrize(("count", "length"), [(900, 10_000), (3000, 10)])
def test_diagnose_processes_all_prompts_in_small_batches(
    spark, store, monkeypatch, count, length
):
    prompt_col = format_string(f"%{length}d", "id").alias("prompt")
    prompts_df = spark.range(count).select(col("id").alias("id_aluno"), prompt_col)
    small_batch_row_count = spark.sparkContext.accumulator(0)
    map_in_arrow = type(prompts_df).mapInArrow

    def record_batch(batch):
        if len(batch) <= 1000 and batch.nbytes < 3_000_000:
            small_batch_row_count.add(len(batch))
        return batch

    def spy_map_in_arrow(df, func, schema):
        return map_in_arrow(
            df, lambda batches: func(map(record_batch, batches)), schema
        )

    monkeypatch.setattr(type(prompts_df), "mapInArrow", spy_map_in_arrow)
    diagnoses_df = diagnose(
        store, prompts_df, lambda: str.strip, CallPolicy(concurrency=1)
    )
    assert small_batch_row_count.value == count
    assert diagnoses_df.filter("diagnosis = string(id_aluno)").count() == count
