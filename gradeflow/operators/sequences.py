"""Compute row numbers and lag/lead values over ordered groups of any size.

A window sends each group to one task. That is the cheapest plan for regular groups but the worst
for heavily skewed ones, so `apply_per_group` uses two strategies: plain windows for regular groups,
and range partitions (slices) with corrections at their boundaries for large groups.
Both are exact; the choice affects only the plan, not the result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    lead,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from gradeflow.operators.joins import lookup
from gradeflow.sources.workspace import materialize

# Session config key for the row count above which a group is range-partitioned into slices.
MAX_GROUP_ROWS = "spark.gradeflow.maxGroupRows"
_DEFAULT_MAX_GROUP_ROWS = 250_000

# Expected number of rows sampled from a maximum-size group when detecting large groups.
_SAMPLED_ROWS = 50


@dataclass(frozen=True)
class Groups:
    """Window and join operations for groups that each fit in one task."""

    group: Sequence[str]

    def lookup(self, df: DataFrame, table: DataFrame) -> DataFrame:
        """Left join a table that has at most one row per group."""
        return df.join(table, list(self.group), "left")

    def walk(
        self,
        df: DataFrame,
        order: Sequence[str],
        previous: Sequence[str] = (),
        following: Sequence[str] = (),
    ) -> DataFrame:
        """Add ``position`` (1-based, ascending by ``order``) and ``group_size`` to each row.

        Also adds the lag ``previous_c`` for each column ``c`` in ``previous``, and the lead
        ``next_c`` for each in ``following``. These are null at group boundaries.
        """
        ordered_window = Window.partitionBy(*self.group).orderBy(*order)
        full_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return df.select(
            "*",
            row_number().over(ordered_window).cast("long").alias("position"),
            count("*").over(full_window).alias("group_size"),
            *(
                lag(name).over(ordered_window).alias(f"previous_{name}")
                for name in previous
            ),
            *(
                lead(name).over(ordered_window).alias(f"next_{name}")
                for name in following
            ),
        )


class SlicedGroups(Groups):
    """Operations for groups of any size; group-wide windows see only one summary row per slice."""

    def lookup(self, df: DataFrame, table: DataFrame) -> DataFrame:
        """See `Groups.lookup`."""
        return lookup(df, table, self.group, "left")

    def walk(
        self,
        df: DataFrame,
        order: Sequence[str],
        previous: Sequence[str] = (),
        following: Sequence[str] = (),
    ) -> DataFrame:
        """See `Groups.walk`."""
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        # Range boundaries are sampled, so materialize to keep the partition ids stable.
        partitioned_df = materialize(
            df.repartitionByRange(num_partitions, *self.group, *order).withColumn(
                "_slice", spark_partition_id()
            )
        )
        slice_key = [*self.group, "_slice"]
        sortable_row = struct(*dict.fromkeys([*order, *previous, *following]))
        summaries = partitioned_df.groupBy(*slice_key).agg(
            count("*").alias("rows"),
            F.min(sortable_row).alias("first"),
            F.max(sortable_row).alias("last"),
        )
        summary_window = Window.partitionBy(*self.group).orderBy("_slice")
        boundaries = summaries.select(
            *slice_key,
            (F.sum("rows").over(summary_window) - col("rows")).alias("_rows_before"),
            F.sum("rows").over(Window.partitionBy(*self.group)).alias("_rows_in_all"),
            lag("last").over(summary_window).alias("_before"),
            lead("first").over(summary_window).alias("_after"),
        )
        windowed_df = Groups(slice_key).walk(partitioned_df, order, previous, following)
        position = col("position")
        is_first = position == 1
        is_last = position == col("group_size")
        corrections = [
            (f"previous_{name}", is_first, f"_before.{name}") for name in previous
        ]
        corrections += [
            (f"next_{name}", is_last, f"_after.{name}") for name in following
        ]
        return windowed_df.join(boundaries, slice_key).select(
            *df.columns,
            (position + col("_rows_before")).alias("position"),
            col("_rows_in_all").alias("group_size"),
            *(
                when(is_boundary, col(neighbour_col)).otherwise(col(name)).alias(name)
                for name, is_boundary, neighbour_col in corrections
            ),
        )


@dataclass(frozen=True)
class GroupSplit:
    """The keys of the groups that are too ``large`` for one task, if any.

    Exposes the detection and execution steps of `apply_per_group` separately, for jobs that
    detect large groups alongside other work.
    """

    group: Sequence[str]
    large: DataFrame | None

    @classmethod
    def of(cls, df: DataFrame, group: Sequence[str]) -> "GroupSplit":
        """Detect large groups from a sample of ``df``."""
        max_rows = max_group_rows(df.sparkSession)
        fraction = min(1.0, _SAMPLED_ROWS / max_rows)
        sample_df = df.select(*group).sample(fraction, seed=0)
        large_groups = (
            sample_df.groupBy(*group)
            .count()
            .filter(col("count") > max_rows * fraction)
            .select(*group)
        )
        return cls(group, None if large_groups.isEmpty() else materialize(large_groups))

    def run(
        self, df: DataFrame, transform: Callable[[DataFrame, Groups], DataFrame]
    ) -> DataFrame:
        """Apply ``transform`` to regular and large groups separately and union the results."""
        group = self.group
        if self.large is None:
            return transform(df.repartition(*group), Groups(group))
        regular_df = lookup(df, self.large, group, "anti").repartition(*group)
        skewed_df = lookup(df, self.large, group, "semi")
        return transform(regular_df, Groups(group)).unionByName(
            transform(skewed_df, SlicedGroups(group))
        )


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows of one group that a task should process."""
    return int(spark.conf.get(MAX_GROUP_ROWS, str(_DEFAULT_MAX_GROUP_ROWS)))


def apply_per_group(
    df: DataFrame,
    group: Sequence[str],
    transform: Callable[[DataFrame, Groups], DataFrame],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Run ``transform(df, groups)`` with the `Groups` strategy that suits each group's size.

    The group columns must not be null. Large groups are detected from a sample of ``df``, or
    of ``sized_by`` if that table is cheaper to read and has similar group sizes.
    """
    return GroupSplit.of(df if sized_by is None else sized_by, group).run(df, transform)


def number_rows(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, ascending by ``order``."""
    numbered_df = apply_per_group(
        df, group, lambda subset_df, groups: groups.walk(subset_df, order), sized_by
    )
    return numbered_df.drop("group_size")
