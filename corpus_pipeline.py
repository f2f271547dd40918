"""Build a training mix from raw documents: filter, deduplicate, decontaminate, mask and mix.

Each stage takes the Spark session, the previous stage's output and the table directory. Its result
is written as Parquet to the shared checkpoint directory and read back, so losing an executor only
requires recomputing part of one stage. Edge cases are handled as described in `gradeflow.llm`, and
extra columns pass through each stage unchanged.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gradeflow.llm.decontamination import drop_contaminated
from gradeflow.llm.mixing import mix_sources
from gradeflow.llm.near_dedup import drop_near_duplicates
from gradeflow.llm.pii import mask_personal_data
from gradeflow.llm.quality import filter_by_quality
from gradeflow.llm.queries import MIN_QUALITY, SOURCE_WEIGHTS, quality_model, table
from gradeflow.llm.secret_scan import find_frequent_identifiers, build_secret_scanner
from gradeflow.session import build_session
from gradeflow.sources.workspace import materialize_with_cleanup


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled data in ``sf_dir``.

    Each row is classified only on its full text, regardless of length. Null and empty texts all
    get the same prediction. Empty input produces empty output.
    """
    return filter_by_quality(docs, quality_model(spark, sf_dir), MIN_QUALITY)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate group, choosing the lowest id.

    Identical rows count as duplicates, null and blank texts form one group, and null ids sort last.
    Long texts are compared without truncation. Empty input produces empty output.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing an exact or edited copy of a benchmark item from ``sf_dir``.

    Each row is checked independently on its full text, regardless of length. Null and empty texts
    are kept. Empty input produces empty output.
    """
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and credentials with placeholders such as ``[EMAIL]``.

    No rows are dropped. Null texts, empty texts and texts with no matches are unchanged. Long
    texts are scanned without truncation. Empty input produces empty output.
    """
    return mask_personal_data(
        docs, build_secret_scanner(find_frequent_identifiers(docs))
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights, and count the copies.

    A null source is treated as a separate source, texts with no words are dropped, and long texts
    are never truncated. Empty input produces empty output.
    """
    return mix_sources(docs, SOURCE_WEIGHTS)


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", mask),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from ``documents`` in ``sf_dir``, with one row per sampled copy."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "tables", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the mix")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
