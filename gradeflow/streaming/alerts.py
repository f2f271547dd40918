"""Announce new and changed grades as loads arrive, and retract those invalidated by late loads."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from gradeflow.operators.changelog import compute_net_changes, get_stored_grades
from gradeflow.operators.joins import (
    bloom_semi_join,
    run_partitioned_by,
    split_by_bloom_filter,
)
from gradeflow.operators.sequences import Groups, apply_per_group
from gradeflow.operators.upsert import ITEM_ORDER, has_complete_key, latest
from gradeflow.schemas import ASSESSMENT_KEY, ID
from gradeflow.session import run_concurrently
from gradeflow.sources.buckets import KeySelection, collect_bucket_ids
from gradeflow.sources.store import Transaction, Store
from gradeflow.sources.workspace import ObservedMetrics, materialize
from gradeflow.streaming.sink import publish_item_batches

ANNOUNCEMENTS = "grade_announcements"
LAST_GRADES = "last_seen_grades"
LOAD_READINGS = "load_readings"

_ITEM_KEY = (*ASSESSMENT_KEY, *ITEM_ORDER)
_READING_COLUMNS = (*_ITEM_KEY, "cod_prova", "nota_obtida", "fetched_at")


def stream_grade_alerts(
    delivered: DataFrame, store: Store, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Append each grade that changed since the previous load to ``grade_announcements``.

    A key's first load is compared with the stored assessments. A removed grade is tracked but not
    announced, so it is announced if it reappears. Redelivered items have no effect.

    The changelog is append-only. Each entry has a ``delta`` of 1, or -1 for a retraction, and the
    store ``version`` that added it. Complete, in-order loads never cause retractions. If an item
    arrives after a newer load or after another part of its own load, its key is reprocessed and
    the difference is logged, so `get_active_announcements` is independent of arrival order.
    """
    return publish_item_batches(
        delivered, _READING_COLUMNS, store, checkpoint, _update_announcements, interval
    )


def get_active_announcements(changelog: DataFrame) -> DataFrame:
    """Return the announcements that have not been retracted."""
    return compute_net_changes(changelog.drop("version")).drop("delta")


def _update_announcements(draft: Transaction, items: DataFrame) -> None:
    """Update announcements in one pass over the batch and the history of its late keys."""

    def initialize_state() -> None:
        if LAST_GRADES not in draft:
            baseline = get_stored_grades(draft.read("avaliacoes")).toDF(
                *ASSESSMENT_KEY, "first_grade"
            )
            initial_state = {
                "last_load": lit(None).cast(ID),
                "last_grade": col("first_grade"),
            }
            draft.replace(LAST_GRADES, baseline.withColumns(initial_state), "id_aluno")

    metrics = ObservedMetrics(
        buckets=collect_bucket_ids("id_aluno"), lowest=F.min("load_id")
    )
    keyed_items = metrics.on(
        items.filter(has_complete_key(ASSESSMENT_KEY)).select(*_READING_COLUMNS)
    )
    append_readings = partial(draft.append, LOAD_READINGS, keyed_items, "id_aluno")
    readings, _ = run_concurrently(draft.spark, append_readings, initialize_state)
    students = KeySelection(readings, buckets=metrics["buckets"])
    state = draft.read_around(LAST_GRADES, students)

    if (
        metrics["lowest"] is None
        or state.filter(col("last_load") >= metrics["lowest"]).isEmpty()
    ):
        transitions = _materialize_transitions(
            readings, state.withColumn("is_late", lit(False))
        )
        entries = _build_announcements(transitions)
    else:
        transitions, entries = _reprocess_late_keys(draft, readings, state)

    last_grades = transitions.filter("is_last").select(
        *ASSESSMENT_KEY,
        "first_grade",
        col("load_id").alias("last_load"),
        col("nota_obtida").alias("last_grade"),
    )
    entries = entries.withColumn("version", lit(draft.version + 1))
    run_concurrently(
        draft.spark,
        partial(draft.append, ANNOUNCEMENTS, entries, "id_aluno"),
        partial(draft.merge, LAST_GRADES, last_grades, ASSESSMENT_KEY, within=students),
    )


def _reprocess_late_keys(
    draft: Transaction, readings: DataFrame, state: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return a batch's transitions and changelog entries, replaying its late keys' full history."""
    initial_state = materialize(_starts(readings, state))
    late_keys = initial_state.filter("is_late").select(*ASSESSMENT_KEY)
    students = KeySelection(late_keys)
    snapshot = draft.base()
    prior_readings, changelog = (
        snapshot.read_around(table, students)
        for table in (LOAD_READINGS, ANNOUNCEMENTS)
    )
    # Bloom filter false positives are harmless: they are treated as already processed if their key
    # is in the batch, and otherwise have no initial state and are dropped.
    history, _ = split_by_bloom_filter(prior_readings, late_keys, ASSESSMENT_KEY)
    transitions = _materialize_transitions(
        readings.unionByName(history),
        initial_state,
        [readings, prior_readings, initial_state],
    )
    transitions = transitions.dropna(subset="is_late")
    retractions = bloom_semi_join(changelog, late_keys, ASSESSMENT_KEY).withColumn(
        "delta", -col("delta")
    )
    late_changes = _build_announcements(transitions.filter("is_late")).unionByName(
        retractions.drop("version")
    )
    return transitions, _build_announcements(
        transitions.filter("NOT is_late")
    ).unionByName(compute_net_changes(late_changes))


def _starts(readings: DataFrame, state: DataFrame) -> DataFrame:
    """Return each key's initial state: as of its last load, or before any load if ``is_late``."""
    earliest_loads = readings.groupBy(*ASSESSMENT_KEY).agg(
        F.min("load_id").alias("load_id")
    )
    is_late = (col("load_id") <= col("last_load")).eqNullSafe(True)
    return earliest_loads.join(
        state.hint("merge"), list(ASSESSMENT_KEY), "left"
    ).select(
        *ASSESSMENT_KEY,
        "first_grade",
        when(~is_late, col("last_load")).alias("last_load"),
        when(is_late, col("first_grade"))
        .otherwise(col("last_grade"))
        .alias("last_grade"),
        is_late.alias("is_late"),
    )


def _materialize_transitions(
    readings: DataFrame, state: DataFrame, sizing_inputs: list[DataFrame] | None = None
) -> DataFrame:
    """Materialize the transitions that add or change a grade, or are the last for their key."""
    deduplicate_per_load = partial(
        latest, group=[*ASSESSMENT_KEY, "load_id"], order=["pos"]
    )

    def compute_copartitioned(items: DataFrame, initial_state: DataFrame) -> DataFrame:
        # Spark would reshuffle both sides on the full join key if both came directly from a shuffle.
        groups = Groups(ASSESSMENT_KEY)
        initial_state = initial_state.distinct().hint("shuffle_hash")
        return _compute_transitions(
            deduplicate_per_load(groups.lookup(items, initial_state)), groups
        )

    def compute_per_key(items: DataFrame, initial_state: DataFrame) -> DataFrame:
        def process_groups(df: DataFrame, groups: Groups) -> DataFrame:
            return _compute_transitions(
                groups.lookup(deduplicate_per_load(df), initial_state), groups
            )

        return apply_per_group(items, ASSESSMENT_KEY, process_groups)

    transitions = run_partitioned_by(
        "id_aluno",
        [readings, state],
        compute_copartitioned,
        compute_per_key,
        sizing_inputs,
    )
    return materialize(transitions.filter("is_news OR is_last"))


def _compute_transitions(readings: DataFrame, groups: Groups) -> DataFrame:
    """Return the reading per key and load, flagging new or changed grades and each key's last."""
    grade = col("nota_obtida")
    last_load = col("last_load")
    is_processed = (col("load_id") <= last_load).eqNullSafe(True)
    is_first = (col("position") == 1) | (col("previous_load_id") <= last_load)
    previous_grade = when(is_first, col("last_grade")).otherwise(
        col("previous_nota_obtida")
    )
    transitions = groups.walk(
        readings, ["load_id"], previous=["nota_obtida", "load_id"]
    ).select(
        *_READING_COLUMNS,
        "first_grade",
        "is_late",
        previous_grade.alias("previous_grade"),
        (~is_processed & grade.isNotNull() & ~grade.eqNullSafe(previous_grade)).alias(
            "is_news"
        ),
        (~is_processed & (col("position") == col("group_size"))).alias("is_last"),
    )
    return transitions.drop("pos")


def _build_announcements(transitions: DataFrame) -> DataFrame:
    return transitions.filter("is_news").select(
        *ASSESSMENT_KEY,
        "load_id",
        "cod_prova",
        "previous_grade",
        col("nota_obtida").alias("nota_nova"),
        "fetched_at",
        lit(1).alias("delta"),
    )
