"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names."""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager
from contextvars import ContextVar
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from gradeflow.session import settings
from gradeflow.sources.files import TemporaryFolder

# Session config for the maximum input size of a task that holds all of its input in memory.
TASK_BYTES_CONF = "spark.gradeflow.taskBytes"
_DEFAULT_TASK_BYTES = 8 << 20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PARQUET_CODEC_CONF = "spark.sql.parquet.compression.codec"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


class ObservedMetrics:
    """Aggregate metrics collected during a write, without running a separate job.

    Look them up by name after writing the DataFrame returned by `on`. They may be ``None`` if it
    is empty.
    """

    def __init__(self, **aggregates: Column) -> None:
        self._aggregates = aggregates
        self._observation = Observation()

    def __getitem__(self, name: str) -> Any:
        return self._results.get(name)

    def on(self, rows: DataFrame) -> DataFrame:
        """Attach the metrics to ``rows``. Write the returned DataFrame exactly once."""
        metric_exprs = (
            aggregate.alias(name) for name, aggregate in self._aggregates.items()
        )
        return rows.observe(self._observation, *metric_exprs)

    @cached_property
    def _results(self) -> dict[str, Any]:
        return self._observation.get


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a directory that all executors can access for the lifetime of the application."""
    return str(TemporaryFolder(spark, _shared_folder(spark), purpose))


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the shared directory and read the result back.

    This truncates the lineage in a way that survives executor loss. It also lets downstream
    steps prune columns and plan joins from the table's actual size.
    """
    path = _create_staging_path(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def get_task_bytes(spark: SparkSession) -> int:
    """Return the compressed input limit for a task that sorts its rows or keeps per-row state."""
    return int(spark.conf.get(TASK_BYTES_CONF, str(_DEFAULT_TASK_BYTES)))


def limit_scan_partition_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap scan partitions and written Parquet row groups at `get_task_bytes` within the context.

    Grade rows are dozens of times larger in memory than in Parquet, so sorting a default-sized
    split spills to disk.
    """
    max_bytes = get_task_bytes(spark)
    limits = {
        "spark.sql.files.maxPartitionBytes": max_bytes,
        "spark.sql.files.openCostInBytes": max_bytes // 32,
        "parquet.block.size": max_bytes,
    }
    return settings(spark, limits)


def use_zstd_compression(spark: SparkSession) -> AbstractContextManager[None]:
    """Write Parquet with Zstandard within the context, unless the session already sets a codec."""
    return settings(
        spark, {_PARQUET_CODEC_CONF: spark.conf.get(_PARQUET_CODEC_CONF, "zstd")}
    )


def materialize_with_scan_limit(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame whose tasks sort their input; see `limit_scan_partition_size`."""
    with limit_scan_partition_size(rows.sparkSession):
        return materialize(rows)


def materialize_hash_partitions(
    rows: DataFrame, key: Sequence[str], count: int
) -> Iterator[DataFrame]:
    """Hash-partition ``rows`` on ``key`` into ``count`` DataFrames for sequential processing.

    Each is a partition of one materialized table, so reading all of them scans every row once.
    """
    return materialize_partitions_by_id(rows, pmod(xxhash64(*key), lit(count)), count)


def materialize_partitions_by_id(
    rows: DataFrame, partition_expr: Column, count: int
) -> Iterator[DataFrame]:
    """Like `materialize_hash_partitions`, with ``partition_expr`` giving IDs in ``[0, count)``."""
    if count == 1:
        yield rows
        return
    path = _create_staging_path(rows.sparkSession)
    tagged_df = rows.withColumn("_portion", partition_expr)
    tagged_df.hint("rebalance", "_portion").write.partitionBy("_portion").parquet(path)
    materialized_df = rows.sparkSession.read.schema(tagged_df.schema).parquet(path)
    for partition_id in range(count):
        yield materialized_df.filter(col("_portion") == partition_id).drop("_portion")


@contextmanager
def short_lived_steps() -> Iterator[None]:
    """Delete data materialized in the context on exit, so long-running jobs don't accumulate it."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup))
        yield


def materialize_with_cleanup(
    spark: SparkSession, steps: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the DataFrame returned by ``steps`` and release its intermediate resources.

    Intermediate tables are deleted at the end, and each job's shuffle files as soon as that job
    finishes. Spark releases broadcasts and plans only during JVM garbage collection, so a GC is
    also requested; otherwise they accumulate over the many short jobs of an iterative algorithm.
    """
    with ExitStack() as cleanup, settings(spark, {_SHUFFLE_CLEANUP_CONF: "true"}):
        token = _cleanup_stack.set(cleanup)
        try:
            rows = steps()
        finally:
            _cleanup_stack.reset(token)
        result = materialize(rows)
    spark._jvm.System.gc()
    return result


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer knows to be empty."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*columns).limit(0)


def _create_staging_path(spark: SparkSession) -> str:
    staging_dir = TemporaryFolder(spark, _shared_folder(spark), "step")
    if cleanup := _cleanup_stack.get():
        cleanup.callback(staging_dir.remove)
    return f"{staging_dir}/rows"


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gradeflow-"))
    return sc.getCheckpointDir()
