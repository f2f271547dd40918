"""Hash bucketing, which lets a job read a few keys from a large table without a full scan."""

import threading
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, lit, pmod, xxhash64

from gradeflow.operators.joins import lookup
from gradeflow.sources.workspace import ObservedMetrics, materialize

BUCKET_COLUMN = "bucket"

# Session config key for the target maximum bucket size, in bytes.
BUCKET_BYTES_CONF = "spark.gradeflow.bucketBytes"
_DEFAULT_BUCKET_BYTES = 64 << 20
# Bucket counts are powers of two, so a key's bucket id at the maximum count determines its
# bucket id at any smaller count.
_MAX_BUCKETS = 1 << 16


def compute_bucket_count(spark: SparkSession, table_bytes: int) -> int:
    """Return a power-of-two bucket count for the configured bucket size, up to the maximum."""
    max_bucket_bytes = int(
        spark.conf.get(BUCKET_BYTES_CONF, str(_DEFAULT_BUCKET_BYTES))
    )
    return min(1 << (table_bytes // max_bucket_bytes).bit_length(), _MAX_BUCKETS)


def bucket_id_expr(column: str, buckets: int) -> Column:
    """Return an expression that hashes each value of ``column`` to a bucket id."""
    return pmod(xxhash64(column), lit(buckets)).cast("int")


def finest_bucket_id_expr(column: str) -> Column:
    """Return the bucket id at the maximum count, from which any table's bucket id is derived."""
    return bucket_id_expr(column, _MAX_BUCKETS)


def collect_bucket_ids(column: str) -> Column:
    """Aggregate a column's distinct bucket ids, in the form that `KeySelection` expects."""
    return collect_set(finest_bucket_id_expr(column))


class BucketSelection(NamedTuple):
    """A selection of keys identified only by their bucket ids from `finest_bucket_id_expr`."""

    column: str
    buckets: Collection[int]

    def buckets_among(self, num_buckets: int) -> set[int]:
        """Return the keys' bucket ids in a table with ``num_buckets`` buckets on the column."""
        return {bucket % num_buckets for bucket in self.buckets}


class KeySelection:
    """The distinct keys in one column of ``rows``, such as the student ids in a batch.

    The keys are computed lazily. A job that already observed `collect_bucket_ids` for the
    column while writing the rows can pass the result as ``buckets``.
    """

    def __init__(
        self,
        rows: DataFrame,
        column: str = "id_aluno",
        buckets: Collection[int] | None = None,
    ) -> None:
        self.column = column
        self._rows = rows
        self._buckets = buckets
        self._values = None
        self._looking = threading.Lock()

    @property
    def values(self) -> DataFrame:
        """The distinct keys, materialized so that Spark has an accurate size estimate."""
        self._look()
        return self._values

    def buckets_among(self, num_buckets: int) -> set[int]:
        """Return the keys' bucket ids in a table with ``num_buckets`` buckets on the column."""
        if num_buckets == 1:
            return {0}
        if self._buckets is None:
            self._look()
        return BucketSelection(self.column, self._buckets).buckets_among(num_buckets)

    def narrow(self, rows: DataFrame) -> DataFrame:
        """Filter ``rows`` to the selected keys with a semi join."""
        return lookup(rows, self.values, [self.column], "semi").select(*rows.columns)

    def _look(self) -> None:
        with self._looking:
            if self._values is None:
                metrics = ObservedMetrics(buckets=collect_bucket_ids(self.column))
                self._values = materialize(
                    metrics.on(self._rows.select(self.column).distinct())
                )
                self._buckets = metrics["buckets"] or ()
