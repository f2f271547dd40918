"""Tests that a merge shuffles the affected rows rather than the whole table."""

import pytest
from pyspark.sql.functions import col

from gradeflow.operators.joins import (
    MAX_BROADCAST_BYTES,
    bloom_semi_join,
    bloom_anti_join,
)
from gradeflow.session import settings
from gradeflow.sources.buckets import BUCKET_BYTES_CONF, KeySelection
from gradeflow.sources.store import MIN_FILE_BYTES_CONF
from tests.support import count_shuffled_rows, values

LOW_BROADCAST_LIMIT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    MAX_BROADCAST_BYTES: 200,
}


@pytest.mark.parametrize("bucket_bytes", [50_000, 10_000])
def test_merge_shuffles_small_fraction_of_stored_rows(
    spark, store, written, bucket_bytes
):
    txn = store.draft()
    df = spark.range(32_000).selectExpr("id AS key", "0L AS value")
    with settings(
        spark,
        LOW_BROADCAST_LIMIT_SETTINGS
        | {BUCKET_BYTES_CONF: bucket_bytes, MIN_FILE_BYTES_CONF: 0},
    ):
        txn.replace("t", df, bucket_by="key")
        txn.merge(
            "t", df.filter("key % 100 = 0").withColumn("value", col("key")), ["key"]
        )
        assert 0 < count_shuffled_rows(written) < 3200
        assert len(txn.folders) > 1
        assert values(txn.read("t", KeySelection(df.filter("key = 7"), "key"))) == [
            (7, 0)
        ]
    assert values(txn.read("t")) == [
        (key, 0 if key % 100 else key) for key in range(32_000)
    ]


@pytest.mark.parametrize(
    ("masks", "kind"), [(0, "long"), (1, "long"), (200, "long"), (200, "int")]
)
def test_bloom_joins_match_plain_joins_at_any_filter_saturation(spark, masks, kind):
    label_expr = "named_struct('name', nullif(id % 3, 0)) AS label"
    df = spark.range(4000).selectExpr(
        "nullif(id % 2000, 14) AS number", label_expr, "id"
    )
    keys_df = spark.range(0, 3000, 7).selectExpr(
        f"cast(nullif(id, 14) AS {kind}) AS number", label_expr
    )
    with settings(spark, {MAX_BROADCAST_BYTES: masks}):
        matched_df = bloom_semi_join(df, keys_df, keys_df.columns)
        shuffled_df, unshuffled_df = bloom_anti_join(df, keys_df, keys_df.columns)
    assert values(matched_df, "id") == values(
        df.join(keys_df, keys_df.columns, "semi"), "id"
    )
    assert values(shuffled_df.union(unshuffled_df), "id") == values(
        df.join(keys_df, keys_df.columns, "anti"), "id"
    )


def test_overlapping_settings_contexts_restore_config_on_last_exit(spark):
    first, second = (settings(spark, {MIN_FILE_BYTES_CONF: 1}) for _ in range(2))
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(MIN_FILE_BYTES_CONF, None) == "1"
    assert spark.conf.get(MIN_FILE_BYTES_CONF, None) is None
