"""Last-write-wins merging of feed items that may arrive or be revoked in any order.

Each item is a merge candidate for two slots (target rows): its section and its assessment. If a key
contains a null, the slot is unique to the item. The ``last_arrivals`` table tracks the latest
``arrival`` per slot, so older items are ignored. When an item is revoked, its slots fall back to
the next latest candidates or, if there are none, to the rows stored before the feed replaced them.
"""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from gradeflow.operators.joins import (
    lookup,
    bloom_semi_join,
    run_partitioned_by,
    bloom_anti_join,
)
from gradeflow.operators.upsert import has_complete_key
from gradeflow.plans.load import raise_alerts
from gradeflow.schemas import (
    ASSESSMENT_KEY,
    ASSESSMENTS,
    SECTION_KEY,
    SECTIONS,
    STORED_TABLES,
    TEXT,
)
from gradeflow.session import run_concurrently
from gradeflow.sources.buckets import KeySelection
from gradeflow.sources.feed import ARRIVAL_SCHEMA
from gradeflow.sources.store import Transaction
from gradeflow.sources.workspace import ObservedMetrics, materialize

STANDING_CORRECTIONS = "standing_corrections"
LAST_ARRIVALS = "last_arrivals"
DISPLACED_ROWS = "displaced_rows"

_TABLE_KEYS = {"materias": SECTION_KEY, "avaliacoes": ASSESSMENT_KEY}
_SLOT_KEY = ("id_aluno", "slot")


def merge_newer(
    draft: Transaction,
    items: DataFrame,
    students: KeySelection,
    at: datetime,
    undoable: bool = False,
) -> None:
    """Upsert the items with the highest ``arrival`` so far and raise alerts for their new grades.

    Corrected assessments are skipped. If ``undoable`` is set, stored rows that the feed replaces
    for the first time are backed up to ``displaced_rows`` so that `take_back` can restore them.
    """
    stored = {name: draft.read_around(name, students) for name in _TABLE_KEYS}
    candidates = _build_merge_candidates(dict.fromkeys(_TABLE_KEYS, items))
    draft.create(
        LAST_ARRIVALS, candidates.select(*_SLOT_KEY, "item.arrival").schema, "id_aluno"
    )
    latest_arrivals = run_partitioned_by(
        "id_aluno",
        [
            items,
            draft.read_around(LAST_ARRIVALS, students),
            _get_corrected_slots(draft, students),
        ],
        lambda df, *state_dfs: _resolve_latest_arrivals(
            _get_latest_candidates(df), *state_dfs
        ),
        lambda df, *state_dfs: _resolve_latest_arrivals(
            _build_merge_candidates(dict.fromkeys(_TABLE_KEYS, df)), *state_dfs
        ),
    )
    metrics = ObservedMetrics(
        has_news=bool_or(isnotnull("item")), has_firsts=bool_or("is_first")
    )
    latest_arrivals = draft.overwrite(
        LAST_ARRIVALS, metrics.on(latest_arrivals.dropna(subset="arrival")), students
    )

    writes = []
    if metrics["has_news"]:
        updates = {
            name: _extract_table_rows(name, latest_arrivals) for name in _TABLE_KEYS
        }
        writes += [
            partial(draft.merge, n, updates[n], _TABLE_KEYS[n], within=students)
            for n in _TABLE_KEYS
        ]
        writes.append(
            partial(
                raise_alerts, draft, stored["avaliacoes"], updates["avaliacoes"], at
            )
        )
    if undoable and metrics["has_firsts"]:
        new_slots = latest_arrivals.filter("is_first").select("id_aluno", "slot.*")
        new_keys = {
            name: new_slots.filter(col("table") == name) for name in _TABLE_KEYS
        }
        displaced = _build_merge_candidates(
            {
                n: bloom_semi_join(stored[n], new_keys[n], _TABLE_KEYS[n])
                for n in _TABLE_KEYS
            }
        )
        writes.append(partial(draft.append, DISPLACED_ROWS, displaced, "id_aluno"))
    run_concurrently(draft.spark, *writes)


def take_back(
    draft: Transaction,
    revoked: DataFrame,
    standing: DataFrame,
    students: KeySelection,
    at: datetime,
) -> None:
    """Roll back the ``revoked`` items, leaving the tables as if they had never been merged.

    The revoked items belong to ``students``, and ``standing`` holds all active items for those
    students. The alert history is append-only: a reverted grade raises an alert like any other
    change.
    """
    candidates = _build_merge_candidates(
        dict.fromkeys(_TABLE_KEYS, revoked)
    ).withColumn("arrival", col("item.arrival"))
    current = lookup(
        candidates, draft.read(LAST_ARRIVALS, students), [*_SLOT_KEY, "arrival"], "semi"
    )
    fallbacks = _build_merge_candidates(dict.fromkeys(_TABLE_KEYS, standing))
    fallbacks = fallbacks.groupBy(*_SLOT_KEY).agg(F.max("item").alias("heir"))
    affected = lookup(
        lookup(current, fallbacks, _SLOT_KEY, "left"),
        _get_corrected_slots(draft, students),
        _SLOT_KEY,
        "left",
    )
    affected = materialize(affected)

    without_fallback = affected.filter(isnull("heir"))
    is_uncorrected = isnull("is_corrected")
    displaced = draft.read_around(DISPLACED_ROWS, students)
    restored = bloom_semi_join(
        displaced, without_fallback.filter(is_uncorrected), _SLOT_KEY
    )
    promoted = affected.filter(is_uncorrected).select(
        *_SLOT_KEY, col("heir").alias("item")
    )

    def roll_back_table(name: str) -> None:
        stored = draft.read_around(name, students)
        key = _TABLE_KEYS[name]
        removed = _extract_table_rows(name, affected.filter(is_uncorrected))
        replacements = _extract_table_rows(name, restored.unionByName(promoted))
        shuffled, unshuffled = bloom_anti_join(
            stored.filter(has_complete_key(key)), removed, key
        )
        null_key_rows = stored.filter(~has_complete_key(key)).exceptAll(removed)
        draft.overwrite(
            name,
            _union_by_name([replacements, shuffled, null_key_rows]),
            students,
            unshuffled,
        )
        if name == "avaliacoes":
            raise_alerts(draft, stored, replacements, at)

    latest_arrivals = affected.select(*_SLOT_KEY, "heir.arrival").dropna(
        subset="arrival"
    )
    run_concurrently(
        draft.spark,
        *(partial(roll_back_table, name) for name in _TABLE_KEYS),
        partial(
            draft.merge, LAST_ARRIVALS, latest_arrivals, _SLOT_KEY, affected, students
        ),
        partial(
            draft.merge,
            DISPLACED_ROWS,
            displaced.limit(0),
            _SLOT_KEY,
            without_fallback,
            students,
        ),
    )


def _resolve_latest_arrivals(
    candidates: DataFrame, existing: DataFrame, corrected: DataFrame
) -> DataFrame:
    """Return each slot's highest ``arrival``, with ``item`` set only if it should be upserted."""
    grouped = _union_by_name([candidates, existing, corrected]).groupBy(*_SLOT_KEY)
    latest_per_slot = grouped.agg(
        *(F.max(name).alias(name) for name in ("item", "arrival", "is_corrected"))
    )
    stored_arrival = col("arrival")
    incoming_arrival = col("item.arrival")
    should_upsert = (
        stored_arrival.isNull() | (incoming_arrival > stored_arrival)
    ) & isnull("is_corrected")
    return latest_per_slot.select(
        *_SLOT_KEY,
        greatest(stored_arrival, incoming_arrival).alias("arrival"),
        when(should_upsert, col("item")).alias("item"),
        stored_arrival.isNull().alias("is_first"),
    )


def _get_latest_candidates(items: DataFrame) -> DataFrame:
    """Return the latest `_build_merge_candidates` rows per slot for both tables in one pass."""
    arrival = col("arrival")
    is_section = col("on_section")

    def is_latest(key: tuple[str, ...]) -> Column:
        return ~has_complete_key(key) | (
            arrival == F.max(arrival).over(Window.partitionBy(*key))
        )

    # The latest item for a section is also the latest for its own assessment.
    latest_items = items.withColumn("leads", is_latest(ASSESSMENT_KEY)).filter("leads")
    section_flags = when(col("leads"), lit([False, True])).otherwise(lit([False]))
    exploded = latest_items.withColumn("leads", is_latest(SECTION_KEY)).withColumn(
        "on_section", explode(section_flags)
    )

    def project_column(name: str) -> Column:
        is_stored = when(is_section, name in SECTIONS.names).otherwise(
            name in ASSESSMENTS.names
        )
        return when(is_stored, col(name)).alias(name)

    slot = when(is_section, _build_slot_key("materias", arrival)).otherwise(
        _build_slot_key("avaliacoes", arrival)
    )
    item = struct(
        arrival, *map(project_column, dict.fromkeys(SECTIONS.names + ASSESSMENTS.names))
    )
    return exploded.select("id_aluno", slot.alias("slot"), item.alias("item"))


def _build_merge_candidates(rows_by_table: dict[str, DataFrame]) -> DataFrame:
    """Return each row's target ``slot`` and the row as an ``item`` struct that sorts by arrival."""

    def build_candidates(name: str, df: DataFrame) -> DataFrame:
        arrival = (
            col("arrival")
            if "arrival" in df.columns
            else lit(None).cast(ARRIVAL_SCHEMA)
        )
        item = struct(arrival.alias("arrival"), *STORED_TABLES[name].names)
        return df.select("id_aluno", _build_slot_key(name, arrival), item.alias("item"))

    return _union_by_name(
        [build_candidates(name, df) for name, df in rows_by_table.items()]
    )


def _build_slot_key(name: str, arrival: Column) -> Column:
    label = col("prova") if "prova" in _TABLE_KEYS[name] else lit(None).cast(TEXT)
    surrogate_key = when(~has_complete_key(_TABLE_KEYS[name]), arrival).alias("place")
    table = lit(name).alias("table")
    return struct(table, "id_turma_disc", label.alias("prova"), surrogate_key).alias(
        "slot"
    )


def _extract_table_rows(name: str, candidates: DataFrame) -> DataFrame:
    """Flatten the candidate items for one table into that table's schema."""
    table_candidates = candidates.filter(
        (col("slot.table") == name) & isnotnull("item")
    )
    return table_candidates.select(
        *(f"item.{column}" for column in STORED_TABLES[name].names)
    )


def _get_corrected_slots(draft: Transaction, students: KeySelection) -> DataFrame:
    corrections = _build_merge_candidates(
        {"avaliacoes": draft.read_around(STANDING_CORRECTIONS, students)}
    )
    return corrections.select(*_SLOT_KEY, lit(True).alias("is_corrected"))


def _union_by_name(dfs: list[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
