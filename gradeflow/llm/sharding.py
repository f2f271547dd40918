"""Deterministic shuffling of a dataset into shards balanced by row count.

Rows are indexed in id order, and a keyed Feistel network permutes the indices. Shard and slot are
computed from a row's shuffled position. The permutation is invertible, so a trainer can compute
which row is at any position without a lookup table. Everything runs in the JVM.
"""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    call_function,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)

from gradeflow.llm.corpus import with_row_index
from gradeflow.sources.workspace import materialize

_ROUNDS = 8


@dataclass(frozen=True)
class Permutation:
    """A pseudo-random permutation of the integers from 0 to ``size - 1``.

    The Feistel network permutes a nearly square grid of integers that just covers ``size``. An
    out-of-range result is permuted again until it is in range (cycle walking). Fewer than
    sqrt(size) values are out of range and none is visited twice, so the iteration count is bounded.
    """

    size: int
    seed: int = 0

    def forward(self, index: Column) -> Column:
        """Map an index to its shuffled position."""
        rows, columns = self._rectangle

        def feistel_round(value: Column, round_index: Column) -> Column:
            left = _quotient(value, columns)
            right = value % columns
            return right * rows + (left + self._scramble(right, round_index)) % rows

        return self._walk(index, feistel_round, range(_ROUNDS))

    def backward(self, position: Column) -> Column:
        """Map a shuffled position back to its original index."""
        rows, columns = self._rectangle

        def inverse_round(value: Column, round_index: Column) -> Column:
            right = _quotient(value, rows)
            return (
                pmod(value - self._scramble(right, round_index), lit(rows)) * columns
                + right
            )

        return self._walk(position, inverse_round, reversed(range(_ROUNDS)))

    @property
    def _rectangle(self) -> tuple[int, int]:
        max_index = max(self.size - 1, 0)
        rows = math.isqrt(max_index) + 1
        return rows, max_index // rows + 1

    def _scramble(self, half: Column, round_index: Column) -> Column:
        seed = lit(self.seed).cast("long")
        return pmod(xxhash64(seed, round_index, half), lit(self._rectangle[0]))

    def _walk(
        self,
        start: Column,
        round_fn: Callable[[Column, Column], Column],
        round_indices: Iterable[int],
    ) -> Column:
        rounds = array(*map(lit, round_indices))
        max_steps = math.prod(self._rectangle) - self.size

        def step(value: Column, _: Column) -> Column:
            return when(value < self.size, value).otherwise(
                aggregate(rounds, value, round_fn)
            )

        def cycle_walk(value: Column) -> Column:
            in_range_value = aggregate(array_repeat(value, max_steps), value, step)
            return when(value < self.size, value).otherwise(in_range_value)

        return aggregate(rounds, start.cast("long"), round_fn, cycle_walk)


def assign_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Assign each document a zero-based ``shard`` and a contiguous, zero-based ``slot`` within it.

    Shard row counts differ by at most one. With unique ids, the result depends only on the ids,
    ``shards`` and ``seed``. Null ids sort last, rows sharing an id are ordered by content hash, and
    duplicate rows each get a slot. Text has no other effect, even if null, duplicated or long. All
    columns are preserved, except that an existing ``shard`` or ``slot`` is overwritten. Empty input
    returns an empty result.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    docs = docs.drop("shard", "slot")
    doc_id, row = col("doc_id"), struct("*")
    # The final tiebreaker lets any number of duplicate rows be indexed across multiple tasks.
    sort_key = struct(
        doc_id.isNull(), doc_id, xxhash64(to_json(row)), monotonically_increasing_id()
    )
    rows = materialize(docs.select(sort_key.alias("order"), row.alias("row")))
    position = Permutation(rows.count(), seed).forward(col("number")).alias("place")
    permuted = with_row_index(rows, col("order"), "number").select("row", position)
    return permuted.select(
        "row.*",
        (col("place") % shards).cast("int").alias("shard"),
        _quotient(col("place"), shards).alias("slot"),
    )


def row_index_at(
    shard: Column, slot: Column, row_count: int, shards: int, seed: int = 0
) -> Column:
    """Invert `assign_shards`: return the zero-based row index, in id order, of a shard's slot."""
    return Permutation(row_count, seed).backward(slot.cast("long") * shards + shard)


def write_shards(
    docs: DataFrame, path: str, shards: int, seed: int = 0, file_rows: int = 100_000
) -> None:
    """Write `assign_shards` output as Parquet to a new ``path``, as ``shard=<n>/part=<m>``.

    Part ``m`` contains ``file_rows`` slots in order, starting at ``m * file_rows``. This lets a
    shard of any size be written in parallel, and lets readers compute which file contains a slot.
    """
    sharded = assign_shards(docs.drop("part"), shards, seed)
    parts = sharded.withColumn("part", _quotient(col("slot"), file_rows))
    ordered = parts.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    ordered.write.partitionBy("shard", "part").parquet(path)


def slice_shards(
    sharded: DataFrame, start: int, stop: int, shards: int, file_rows: int = 100_000
) -> DataFrame:
    """Return the rows of `write_shards` output whose shuffled position is in ``[start, stop)``.

    Positions are assigned to shards round-robin, so a run that has consumed ``n`` rows can resume
    at ``n`` with any number of readers. Partitions outside the range are pruned, and positions past
    the end return no rows. ``shards`` and ``file_rows`` must match those passed to `write_shards`.
    """
    first_part, last_part = (
        position // shards // file_rows for position in (start, stop - 1)
    )
    parts = sharded.filter(col("part").between(first_part, last_part))
    return parts.filter((col("slot") * shards + col("shard")).between(start, stop - 1))


def _quotient(value: Column, divisor: int) -> Column:
    return call_function("div", value, lit(divisor).cast("long"))
