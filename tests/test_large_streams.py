"""Tests for output compression and sort-free joins in large streams. All data is synthetic."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from gradeflow.operators.joins import MAX_BROADCAST_BYTES, hash_lookup
from gradeflow.plans.setup import create_tables
from gradeflow.session import settings
from gradeflow.sources.workspace import TASK_BYTES_CONF
from tests.inbox import make_delivery, make_graded_item, stream_deliveries
from tests.support import final_plan, values

LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    MAX_BROADCAST_BYTES: 1,
    TASK_BYTES_CONF: 16_000,
}


def test_tables_rewritten_by_every_batch_use_zstd(store, inbox, tmp_path):
    create_tables(store)
    inbox.deliver_text(make_delivery(1, 1, make_graded_item("P1", 6)))
    stream_deliveries(store, inbox, tmp_path)
    assert values(store.read("avaliacoes"), "prova", "nota_obtida") == [("P1", 6)]
    for table in ("avaliacoes", "materias", "delivered_items", "last_arrivals"):
        assert {path.split(".")[-2] for path in store.read(table).inputFiles()} == {
            "zstd"
        }


@pytest.mark.parametrize("count", [9000, 27_000])
def test_hash_lookup_avoids_sort_and_bounds_partition_size(spark, count):
    df = spark.range(count).selectExpr(
        "id DIV 12 AS student", "id % 2 AS section", "id"
    )
    lookup_df = df.filter("id % 12 < 2").withColumnRenamed("id", "code")
    with settings(spark, LARGE_SCALE_SETTINGS):
        joined_df = hash_lookup(df, lookup_df, ["student", "section"])
        assert "Sort" not in final_plan(joined_df)
        partition_sizes = dict(
            values(joined_df.groupBy(spark_partition_id()).agg(F.count("code")))
        )
    assert sum(partition_sizes.values()) == count
    assert max(partition_sizes.values()) < 1300


def test_hash_lookup_matches_left_join_with_null_duplicate_and_hot_keys(spark):
    key_exprs = (
        "if(id % 3 = 0, 0, nullif(id % 50, 1)) AS student",
        "nullif(id % 2, 1) AS section",
    )
    df = spark.range(6000).selectExpr("id", *key_exprs)
    lookup_df = spark.range(9).selectExpr(*key_exprs, "id AS code")
    with settings(spark, LARGE_SCALE_SETTINGS):
        joined_df = hash_lookup(df, lookup_df, ["student", "section"])
    expected_df = df.join(lookup_df, ["student", "section"], "left")
    assert joined_df.dtypes == expected_df.dtypes
    assert values(joined_df) == values(expected_df)
