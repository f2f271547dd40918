"""Detect drift between the actual schema of feed documents and the schema the load expects."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline_outer, lit

from gradeflow.functions.documents import ITEM_PATH, infer_document_shape
from gradeflow.sources.feed import ITEM_FIELDS

EXPECTED_PATHS = (
    "$",
    "$.data",
    ITEM_PATH,
    *(f"{ITEM_PATH}.{field}" for field in ITEM_FIELDS),
)


def detect_schema_drift(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return the value count, document count and first document per source, path and JSON type.

    Each source row needs a ``body`` and a ``document`` number. Malformed bodies are skipped; see
    `infer_document_shape` for details. The load ignores paths that are not ``expected``. An
    expected path with multiple types or the type ``absent`` may indicate data loss.
    """
    tagged_sources = (
        df.select(lit(name).alias("source_table"), "document", "body")
        for name, df in sources.items()
    )
    shapes = reduce(DataFrame.union, tagged_sources).select(
        "source_table",
        "document",
        infer_document_shape(col("body"), list(ITEM_FIELDS)).alias("shape"),
    )
    # Use inline_outer so Spark does not infer a filter that would parse every body a second time.
    paths = shapes.select("source_table", "document", inline_outer("shape")).dropna(
        subset="path"
    )
    path_stats = paths.groupBy("source_table", "path", "json_type").agg(
        F.sum("occurrences").alias("occurrences"),
        count("*").alias("documents"),
        F.min("document").alias("first_document"),
    )
    return path_stats.withColumn("expected", col("path").isin(*EXPECTED_PATHS))
