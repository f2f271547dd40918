"""Join helpers that keep tasks balanced when join keys are skewed."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    count,
    isnotnull,
    isnull,
    lit,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from gradeflow.session import settings
from gradeflow.sources.workspace import limit_scan_partition_size, get_task_bytes

# Session config key for the maximum table size at which a broadcast join is forced.
MAX_BROADCAST_BYTES = "spark.gradeflow.maxBroadcastBytes"
_DEFAULT_MAX_BROADCAST_BYTES = 1 << 20

_NO_OP_COALESCE_PARTITIONS = 1 << 22

# Bytes of on-disk key data per 64-bit mask in the Bloom filter.
_KEY_BYTES_PER_MASK = 16
# Offsets in a key's hash from which its three Bloom filter bit positions are read.
_BIT_OFFSETS = (40, 46, 52)
# Longer keys are filtered on their leading columns, so a section's rows share one entry.
_MAX_BLOOM_COLUMNS = 2

# Row size that `run_partitioned_by` assumes to convert `get_task_bytes` into rows per task.
_BYTES_PER_ROW = 16
# Approximate number of rows sampled per task when estimating the partition count.
_SAMPLES_PER_TASK = 100
# Lets a join skip the shuffle when both sides are co-partitioned on a subset of the join key.
_COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def lookup(
    df: DataFrame, table: DataFrame, key_cols: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may have skewed keys, to a lookup table with few rows per key.

    A table that is small on disk is broadcast. Otherwise Spark decides at runtime: it broadcasts
    the table if it turns out to be small, or else splits the skewed partitions of ``df``. Spark
    skips that split when the table is an aggregate already partitioned on the key, or when the
    next step would reuse the join's partitioning, so both partitionings are cleared.
    """
    if is_small(table):
        return df.join(broadcast(table), list(key_cols), how)
    return clear_partitioning(df.join(clear_partitioning(table), list(key_cols), how))


def hash_lookup(df: DataFrame, table: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Run a left `lookup` as a hash join, for wide rows that would spill during a sort.

    Each task holds a bounded partition of ``table`` in memory and streams ``df`` against it.
    See `run_partitioned_by`.
    """
    if is_small(table):
        return lookup(df, table, key_cols, "left")

    def pack_key(input_df: DataFrame) -> DataFrame:
        return input_df.withColumn("_key", struct(*key_cols)).drop(*key_cols)

    # Nulls inside structs compare equal, so drop lookup rows with a null in any key column.
    joined_df = run_partitioned_by(
        "_key",
        [pack_key(df), pack_key(table.dropna(subset=list(key_cols)))],
        lambda left, right: left.join(right.hint("shuffle_hash"), "_key", "left"),
        lambda left, right: lookup(left, right, ["_key"], "left"),
    )
    return joined_df.select("_key.*", "*").drop("_key")


def run_partitioned_by(
    partition_col: str,
    tables: Sequence[DataFrame],
    transform: Callable[..., DataFrame],
    fallback: Callable[..., DataFrame] | None = None,
    sized_by: Sequence[DataFrame] | None = None,
) -> DataFrame:
    """Run ``transform(*tables)`` after a single shuffle on ``partition_col``.

    ``transform`` must process each partition key independently. A student's rows are nearly
    identical, so they compress far better when co-located than when shuffled on a longer key, and
    later steps need no further shuffle. The partition count scales with the row count to keep task
    size bounded. Write the result inside `owners_in_place`.

    Small tables, and skewed keys that would fill half a task, skip the repartition and go to
    ``fallback``, which defaults to ``transform``. Sizes are estimated from a sample of ``tables``,
    or of ``sized_by`` if those are cheaper to read. They affect only the plan, not the result.
    """
    fallback = fallback or transform
    sized_by = sized_by or tables
    # Equal values of different types have different hashes.
    if (
        all(map(is_small, sized_by))
        or len({df.schema[partition_col].dataType for df in tables}) > 1
    ):
        return fallback(*tables)
    num_partitions, skewed_hashes = _estimate_tasks_and_skewed_keys(
        partition_col, sized_by
    )
    if not skewed_hashes:
        return transform(
            *(df.repartition(num_partitions, partition_col) for df in tables)
        )
    is_skewed = xxhash64(partition_col).isin(skewed_hashes)
    regular_df = transform(
        *(
            df.filter(~is_skewed).repartition(num_partitions, partition_col)
            for df in tables
        )
    )
    return regular_df.unionByName(fallback(*(df.filter(is_skewed) for df in tables)))


@contextmanager
def owners_in_place(spark: SparkSession) -> Iterator[None]:
    """Apply `limit_scan_partition_size` and let joins reuse `run_partitioned_by` partitioning."""
    with limit_scan_partition_size(spark), settings(spark, _COPARTITIONED_JOIN_CONF):
        yield


def split_by_bloom_filter(
    df: DataFrame, table: DataFrame, key_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose key may be in ``table`` and the rest.

    Broadcasts a Bloom filter of the keys with at most `max_broadcast_bytes` 64-bit masks.
    The false positive rate rises as the filter fills up, but there are no false negatives.
    """
    keys_df = table.select(*key_cols)
    num_masks = estimate_size_bytes(keys_df) // _KEY_BYTES_PER_MASK
    num_masks = min(num_masks, max_broadcast_bytes(df.sparkSession))
    # Equal values of different types have different hashes.
    if num_masks <= 0 or keys_df.dtypes != df.select(*key_cols).dtypes:
        return df, df.limit(0)
    key_hash = xxhash64(*key_cols)
    one = lit(1).cast("long")
    bit_positions = (
        shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in _BIT_OFFSETS
    )
    bit1, bit2, bit3 = (
        call_function("shiftleft", one, position) for position in bit_positions
    )
    mask_index = pmod(key_hash, lit(num_masks))
    key_bits = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    masks_df = keys_df.groupBy(mask_index.alias("_number")).agg(
        bit_or(key_bits).alias("_mask")
    )
    joined_df = df.join(broadcast(masks_df), mask_index == col("_number"), "left")
    might_match = col("_mask").bitwiseAND(key_bits).eqNullSafe(key_bits)
    return joined_df.filter(might_match).select(*df.columns), joined_df.filter(
        ~might_match
    ).select(*df.columns)


def bloom_semi_join(
    df: DataFrame, table: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Semi join, shuffling only rows that pass the Bloom filter. May read its inputs repeatedly."""
    keys_df = table.select(*key_cols)
    if is_small(keys_df):
        return lookup(df, keys_df, key_cols, "semi")
    matched_df, _ = _bloom_filtered_lookup(df, keys_df, "semi")
    return matched_df


def bloom_anti_join(
    df: DataFrame, table: DataFrame, key_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the unmatched rows in two parts: those that required a shuffle, and the rest."""
    keys_df = table.select(*key_cols)
    if is_small(keys_df):
        return df.limit(0), lookup(df, keys_df, key_cols, "anti")
    return _bloom_filtered_lookup(df, keys_df, "anti")


def semi_join(df: DataFrame, other_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the rows whose key is in ``other_df``. Either side may contain duplicate keys."""
    return lookup(df, other_df.select(*key_cols).distinct(), key_cols, "semi").select(
        *df.columns
    )


def anti_join(df: DataFrame, other_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in ``other_df``. Keys containing a null never match."""
    return lookup(df, other_df.select(*key_cols).distinct(), key_cols, "anti").select(
        *df.columns
    )


def clear_partitioning(df: DataFrame) -> DataFrame:
    """Hide the output partitioning of ``df`` from the planner without moving any rows."""
    return df.coalesce(_NO_OP_COALESCE_PARTITIONS)


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum table size, in bytes, for an explicit broadcast hint."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(_DEFAULT_MAX_BROADCAST_BYTES)))


def is_small(table: DataFrame) -> bool:
    """Return whether the table's estimated file size is within `max_broadcast_bytes`."""
    return estimate_size_bytes(table) <= max_broadcast_bytes(table.sparkSession)


def estimate_size_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate, based on input file sizes, without running a job."""
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _bloom_filtered_lookup(
    df: DataFrame, keys_df: DataFrame, how: str
) -> tuple[DataFrame, DataFrame]:
    """Return the semi or anti join of rows that pass the Bloom filter, and the rejected rows."""
    key_cols = keys_df.columns
    candidates_df, rejected_df = split_by_bloom_filter(
        df, keys_df, key_cols[:_MAX_BLOOM_COLUMNS]
    )

    def sort_merge_join(left: DataFrame, right: DataFrame) -> DataFrame:
        return lookup(left, right.hint("merge"), key_cols, how)

    def copartitioned_join(left: DataFrame, right: DataFrame) -> DataFrame:
        # Use a left join and a filter: Spark would push a semi or anti join below the repartition.
        flagged_keys = (
            right.distinct().withColumn("_found", lit(True)).hint("shuffle_hash")
        )
        predicate = isnull("_found") if how == "anti" else isnotnull("_found")
        return (
            left.join(flagged_keys, key_cols, "left").filter(predicate).drop("_found")
        )

    if len(key_cols) == 1:
        return sort_merge_join(candidates_df, keys_df), rejected_df
    return (
        run_partitioned_by(
            key_cols[0],
            [candidates_df, keys_df],
            copartitioned_join,
            sort_merge_join,
            [df, keys_df],
        ),
        rejected_df,
    )


def _estimate_tasks_and_skewed_keys(
    partition_col: str, tables: Sequence[DataFrame]
) -> tuple[int, list[int]]:
    """Return the estimated task count and the hashes of skewed keys (at most two per task)."""
    spark = tables[0].sparkSession
    rows_per_task = math.ceil(get_task_bytes(spark) / _BYTES_PER_ROW)
    samples_per_task = min(rows_per_task, _SAMPLES_PER_TASK)
    keys_df = reduce(DataFrame.union, (df.select(partition_col) for df in tables))
    key_counts = (
        keys_df.sample(samples_per_task / rows_per_task, seed=0)
        .groupBy(partition_col)
        .agg(count("*").alias("_n"))
    )
    hash_if_skewed = when(col("_n") > samples_per_task / 2, xxhash64(partition_col))
    sample_size, skewed_hashes = key_counts.agg(
        F.sum("_n"), collect_list(hash_if_skewed)
    ).first()
    return (
        max(
            math.ceil((sample_size or 0) / samples_per_task),
            spark.sparkContext.defaultParallelism,
        ),
        skewed_hashes,
    )
