"""Find each row's predecessor and successor at the time it was inserted into its sorted group.

A regular group is collected into one array and processed with a stack in linear time. A large
group is range-partitioned twice: by sort order (``stretch``) and by insertion time (``period``).
A row's neighbour is in the same stretch, in the same period, or is the minimum or maximum entry of
another stretch at the start of that period. It is therefore enough to process each stretch, and
each period together with those boundary entries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    get,
    inline,
    lead,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    zip_with,
)

from gradeflow.functions.turns import find_nearest_earlier
from gradeflow.operators.joins import lookup
from gradeflow.operators.sequences import GroupSplit, max_group_rows
from gradeflow.sources.workspace import materialize


def find_neighbours_at_insertion(df: DataFrame, group: Sequence[str]) -> DataFrame:
    """Return each row that has a ``turn``, with the entries ``before`` and ``after`` it on insert.

    ``df`` must contain non-null group columns, an ``entry`` sort key that is unique within its
    group, and an integer ``turn`` giving the insertion order. Rows with a null turn are treated as
    pre-existing. On equal turns, the lower entry is inserted first.
    """
    df = df.select(*group, "entry", "turn")
    large_groups = GroupSplit.of(df, group).large
    if large_groups is None:
        return _find_neighbours_in_arrays(df, group)
    regular_df, skewed_df = (
        lookup(df, large_groups, group, how) for how in ("anti", "semi")
    )
    return _find_neighbours_in_arrays(regular_df, group).unionByName(
        _find_neighbours_in_slices(skewed_df, group)
    )


def _find_neighbours_in_arrays(
    df: DataFrame, group: Sequence[str], *within: str
) -> DataFrame:
    members = sort_array(collect_list(struct("entry", "turn"))).alias("members")
    grouped_df = df.groupBy(*group, *within).agg(members)
    grouped_df = grouped_df.withColumn(
        "nearest", find_nearest_earlier(col("members.turn"))
    )

    def with_neighbours(member: Column, nearest: Column) -> Column:
        neighbours = (
            get("members", nearest[side])["entry"].alias(side)
            for side in ("before", "after")
        )
        return struct(
            member["entry"].alias("entry"), member["turn"].alias("turn"), *neighbours
        )

    exploded_df = grouped_df.select(
        *group, inline(zip_with("members", "nearest", with_neighbours))
    )
    return exploded_df.filter(col("turn").isNotNull())


def _find_neighbours_in_slices(df: DataFrame, group: Sequence[str]) -> DataFrame:
    num_partitions = df.count() // max_group_rows(df.sparkSession) + 1
    for partition_col, order_cols in (
        ("stretch", ["entry"]),
        ("period", ["turn", "entry"]),
    ):
        # Range boundaries are sampled, so materialize to keep the partition ids stable.
        partitioned_df = df.repartitionByRange(num_partitions, *group, *order_cols)
        df = materialize(partitioned_df.withColumn(partition_col, spark_partition_id()))

    entry_ranges = df.groupBy(*group, "stretch", "period")
    entry_ranges = entry_ranges.agg(
        F.min("entry").alias("first"), F.max("entry").alias("last")
    )
    running_window = Window.partitionBy(*group, "stretch").orderBy("period")
    boundaries = entry_ranges.select(
        *group,
        array(
            F.min("first").over(running_window), F.max("last").over(running_window)
        ).alias("entries"),
        sequence(
            col("period") + 1, lead("period", 1, num_partitions).over(running_window)
        ).alias("periods"),
    )
    boundaries = boundaries.select(*group, "periods", explode("entries").alias("entry"))
    boundaries = boundaries.select(*group, "entry", explode("periods").alias("period"))

    by_order = _find_neighbours_in_arrays(df, group, "stretch")
    by_insertion = _find_neighbours_in_arrays(
        df.unionByName(boundaries, allowMissingColumns=True), group, "period"
    )
    candidates = by_order.unionByName(by_insertion).groupBy(*group, "entry", "turn")
    return candidates.agg(
        F.max("before").alias("before"), F.min("after").alias("after")
    )
