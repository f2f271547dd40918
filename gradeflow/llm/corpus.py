"""Shared helpers for operators on document DataFrames."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    row_number,
    spark_partition_id,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gradeflow.llm.kernels.arrays import rows_to_batches
from gradeflow.operators.joins import lookup
from gradeflow.sources.workspace import materialize

# Composite document key for intermediate results. Neither column is ever null, and ``version``
# distinguishes different texts with the same id.
KEY = ["doc", "version"]
KEY_SCHEMA = "doc long, version int"

WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"

_MAX_ID = (1 << 63) - 1


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit("")).alias("text")


def key_columns() -> list[Column]:
    """Build the `KEY` column expressions for a document row."""
    doc_id = col("doc_id").cast("long")
    return [
        coalesce(doc_id, lit(_MAX_ID)).alias("doc"),
        F.hash(doc_id.isNull(), col("text").cast("string")).alias("version"),
    ]


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the `KEY`, ``doc_id`` and `sanitized_text` of each document."""
    return docs.select(
        *key_columns(), col("doc_id").cast("long").alias("doc_id"), sanitized_text()
    )


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the `KEY` and nest all input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(*key_columns(), struct("*").alias("row"))


def map_to_rows(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields rows as tuples."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: rows_to_batches(func(batches), arrow_schema), schema
    )


def with_row_index(df: DataFrame, order: Column, index_col: str) -> DataFrame:
    """Add a contiguous zero-based row index, computed in parallel. ``order`` must have no ties."""
    partitioned = materialize(
        df.repartitionByRange(order).withColumn("range", spark_partition_id())
    )
    rows_before = F.sum("count").over(Window.orderBy("range")) - col("count")
    offsets = (
        partitioned.groupBy("range")
        .count()
        .select("range", rows_before.alias("before"))
    )
    partition_window = Window.partitionBy("range").orderBy(order)
    numbered = partitioned.withColumn(index_col, row_number().over(partition_window))
    row_index = col("before") + col(index_col) - 1
    return (
        lookup(numbered, offsets, ["range"])
        .withColumn(index_col, row_index)
        .drop("range", "before")
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
