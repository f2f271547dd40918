"""Queries that run each operator with production settings on a directory of ``<table>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    coalesce,
    col,
    crc32,
    get,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from gradeflow.llm import pii, secret_scan
from gradeflow.llm.corpus import WHITESPACE_CHARS
from gradeflow.llm.decontamination import find_leaks
from gradeflow.llm.findings import summarize_findings
from gradeflow.llm.lexical_search import build_lexical_index, rank_documents
from gradeflow.llm.licenses import find_licenses
from gradeflow.llm.mixing import plan_mix
from gradeflow.llm.near_dedup import find_duplicate_clusters
from gradeflow.llm.neighbour_graph import build_index
from gradeflow.llm.neighbour_recall import search_with_recall
from gradeflow.llm.quality import QualityModel, fit_quality_model, score_quality
from gradeflow.llm.sharding import assign_shards
from gradeflow.llm.substring_dedup import remove_repeated_passages
from gradeflow.llm.suffix_dedup import remove_repeated_bytes
from gradeflow.sources.files import literal_path

SOURCE_WEIGHTS = (5, 2, 1)
MIN_QUALITY = 0.3
RECORD_HEADER_BYTES = 16


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(literal_path(f"{data_dir}/{name}.parquet"))


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on ``labels.quality``, holding out 20% of the documents."""
    labels = table(spark, data_dir, "labels").filter(~_is_held_out())
    labels = labels.select("doc_id", col("quality").alias("label"))
    return fit_quality_model(table(spark, data_dir, "documents"), labels)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-grams seen in earlier documents; return word counts and a hash of the kept text."""
    normalized_text = trim(
        regexp_replace(
            "text", rf"[{WHITESPACE_CHARS}]{{2,}}|[{WHITESPACE_CHARS}&&[^ ]]", " "
        )
    )
    return remove_repeated_passages(
        table(spark, data_dir, "documents"), min_words=50
    ).select(
        "doc_id",
        "n_words",
        _total_length("removed").alias("n_removed"),
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate spans of 400+ bytes; return byte counts and a hash of the kept text."""
    return remove_repeated_bytes(
        table(spark, data_dir, "documents"), min_bytes=400
    ).select(
        "doc_id",
        "n_bytes",
        _total_length("removed").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the lowest id in its near-duplicate cluster (similarity >= 0.8)."""
    return find_duplicate_clusters(table(spark, data_dir, "documents"))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the best match for each."""
    leaks = find_leaks(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )
    best_match = get("leaks", 0)
    return leaks.select(
        "doc_id",
        best_match.isNotNull().alias("contaminated"),
        size("leaks").alias("n_items"),
        coalesce(best_match["similarity"], lit(0.0)).alias("similarity"),
        best_match["item_id"].alias("item_id"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the words to sample from each document, using source weights 5, 2, 1, 5, ..."""
    return plan_mix(table(spark, data_dir, "documents"), SOURCE_WEIGHTS)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours by inner product for every 20th embedding."""
    embeddings = table(spark, data_dir, "embeddings")
    query_vectors = embeddings.filter(col("vec_id") % 20 == 0)
    return search_with_recall(build_index(embeddings), query_vectors, k=20).found


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    scored = score_quality(
        table(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    predicted = (col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts and offsets of PII findings in each document."""
    return summarize_findings(
        pii.find_personal_data(table(spark, data_dir, "documents")), pii.KINDS
    )


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts and offsets of credentials in each document."""
    docs = table(spark, data_dir, "documents")
    findings = secret_scan.find_secrets(
        docs, secret_scan.find_frequent_identifiers(docs)
    )
    return summarize_findings(findings, secret_scan.BASE_KINDS)


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the highest containment score."""
    return find_licenses(table(spark, data_dir, "documents")).select(
        "doc_id",
        size("matches").alias("n_licenses"),
        array_join("matches.license", ",").alias("licenses"),
        coalesce(array_max("matches.containment"), lit(0.0)).alias("containment"),
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's record size and position across 40 shards balanced by row count."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    records = table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + RECORD_HEADER_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    return assign_shards(records, shards=40).withColumn(
        "grown_shard", lit(None).cast("int")
    )


def lexical_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item."""
    index = build_lexical_index(table(spark, data_dir, "documents"))
    return rank_documents(index, table(spark, data_dir, "benchmark"), k=10)


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def _total_length(spans_col: str) -> Column:
    zero = lit(0).cast("long")
    return aggregate(
        spans_col, zero, lambda total, span: total + span["end"] - span["start"]
    )
