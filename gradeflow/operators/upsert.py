"""Last-write-wins upserts of feed items and manual overrides into the stored tables.

An incoming row fully replaces every stored row with the same key, so a later null overwrites an
earlier value. Keys containing a null never match, so those rows are appended. Stored rows with no
incoming match are left unchanged, including duplicates.
"""

import operator
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, struct, when

from gradeflow.operators.joins import (
    is_small,
    lookup,
    run_partitioned_by,
    split_by_bloom_filter,
)
from gradeflow.schemas import ASSESSMENT_KEY, SECTION_KEY
from gradeflow.sources.workspace import materialize_with_scan_limit

ITEM_ORDER = ("load_id", "pos")
LINE_ORDER = ("line_no",)


def has_complete_key(key: Sequence[str]) -> Column:
    """Return a predicate that is true when every key column is non-null."""
    return reduce(operator.and_, (col(name).isNotNull() for name in key))


def latest(
    rows: DataFrame, group: Sequence[str | Column], order: Sequence[str]
) -> DataFrame:
    """Return the latest row of each group according to ``order``.

    Spark plans the rank filter as a window group limit on both sides of the shuffle: each task
    emits at most one row per group, so a hot key does not skew the shuffle.
    """
    window = Window.partitionBy(*group).orderBy(*(desc(name) for name in order))
    ranked_df = rows.withColumn("_rank", row_number().over(window))
    return ranked_df.filter(col("_rank") == 1).drop("_rank")


def last_writes(
    incoming: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate ``incoming`` to the latest row per key, keeping rows with a null in the key.

    Rows that also tie on ``order`` are duplicate deliveries and are kept only once.
    """
    # Sort by student last so classmates' nearly identical rows are adjacent and compress well.
    return latest(
        incoming, [*key[1:], key[0], _null_key_discriminator(key, order)], order
    )


def last_writes_per_owner(
    incoming: DataFrame, key: Sequence[str], order: Sequence[str], resent: bool = False
) -> DataFrame:
    """Compute `last_writes` for file-backed rows, partitioned by the first key column.

    Use this when duplicates are far apart, so map-side deduplication would remove few rows.
    Set ``resent`` if successive loads, numbered by the first ``order`` column, repeat the same
    keys: a key-only pass then first finds the loads that still contain a latest row.
    See `run_partitioned_by`.
    """
    deduplicate = partial(
        latest, group=[*key, _null_key_discriminator(key, order)], order=order
    )
    candidates_df = incoming
    if resent and not is_small(incoming):
        candidates_df = _drop_superseded_loads(incoming, key, order[0])
    return run_partitioned_by(key[0], [candidates_df], deduplicate, sized_by=[incoming])


def upsert(
    target: DataFrame, incoming: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return ``target`` with ``incoming`` upserted in the given order. Reads ``incoming`` once."""
    updates = materialize_with_scan_limit(
        last_writes(incoming, key, order).select(*target.columns)
    )
    return updates.unionByName(
        lookup(target, updates.select(*key).dropna(), key, "anti")
    )


def upsert_sections(
    sections: DataFrame, items: DataFrame, order: Sequence[str] = ITEM_ORDER
) -> DataFrame:
    """Upsert typed feed items into the sections, deduplicating the items to one per section."""
    return upsert(sections, items, SECTION_KEY, order)


def upsert_assessments(
    assessments: DataFrame, items: DataFrame, order: Sequence[str] = ITEM_ORDER
) -> DataFrame:
    """Upsert typed feed items into the assessments, matching on student, section and label."""
    return upsert(assessments, items, ASSESSMENT_KEY, order)


def apply_overrides(assessments: DataFrame, overrides: DataFrame) -> DataFrame:
    """Upsert typed overrides into the assessments; the last line wins, even with a lower grade."""
    return upsert(assessments, overrides, ASSESSMENT_KEY, LINE_ORDER)


def get_latest_overrides(overrides: DataFrame) -> DataFrame:
    """Return the last override line for each key, ignoring keys that contain a null."""
    return latest(
        overrides.filter(has_complete_key(ASSESSMENT_KEY)), ASSESSMENT_KEY, LINE_ORDER
    )


def _drop_superseded_loads(
    incoming: DataFrame, key: Sequence[str], load_col: str
) -> DataFrame:
    """Drop most rows of fully superseded loads with a Bloom filter, without shuffling full rows."""

    def find_active_loads(keys_df: DataFrame) -> DataFrame:
        latest_loads = keys_df.groupBy(
            *key, _null_key_discriminator(key, [load_col])
        ).agg(F.max(load_col).alias(load_col))
        return latest_loads.select(key[0], load_col, has_key).distinct()

    # Null-key rows are always kept, and must not prevent pruning the rest of their load.
    has_key = has_complete_key(key).alias("_keyed")
    active_loads = run_partitioned_by(
        key[0],
        [incoming.select(*key, load_col)],
        find_active_loads,
        sized_by=[incoming],
    )
    active_loads = materialize_with_scan_limit(active_loads)
    candidates_df, _ = split_by_bloom_filter(
        incoming.select("*", has_key), active_loads, active_loads.columns
    )
    return candidates_df.drop("_keyed")


def _null_key_discriminator(key: Sequence[str], order: Sequence[str]) -> Column:
    return when(~has_complete_key(key), struct(*order))
