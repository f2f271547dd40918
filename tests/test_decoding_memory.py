"""Tests that feed decoding bounds the batch size in Python workers. All payloads are synthetic."""

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, format_string

from gradeflow.analytics.lineage import score_lineage
from gradeflow.schemas import WEIGHT_LINES
from gradeflow.sources.feed import DecodedFeed, read_feed
from gradeflow.sources.sheets import OVERRIDE_LAYOUT
from tests.support import make_df, gradebook


def make_padded_payloads(spark):
    """Build 20 MB of payloads in one partition, with Arrow batch byte sizes in ``id_aluno``."""

    @arrow_udf("long")
    def batch_bytes(bodies: pa.Array) -> pa.Array:
        return pa.array([bodies.nbytes] * len(bodies))

    body = format_string(
        '{"data": [{"CODDISC": "C"}], "padding": %10000d}', "id"
    ).alias("body")
    payloads_df = spark.range(0, 2000, 1, 1).select(col("id").alias("payload_id"), body)
    return payloads_df.withColumn("id_aluno", batch_bytes("body"))


def test_load_decodes_in_bounded_batches(spark):
    decoded = DecodedFeed.of(make_padded_payloads(spark))
    assert decoded.counts["items"] == 2000
    assert decoded.rows.agg(F.max("id_aluno")).first()[0] < 3_000_000


def test_score_lineage_decodes_in_bounded_batches(spark):
    sheets = make_df(spark, OVERRIDE_LAYOUT.schema), make_df(spark, WEIGHT_LINES)
    lineage_df = score_lineage(
        gradebook(spark, []), read_feed(make_padded_payloads(spark)), *sheets
    )
    assert lineage_df.agg(F.max("id_aluno")).first()[0] < 3_000_000
