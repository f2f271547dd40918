"""Maintain one LLM-generated diagnosis per student without repeating paid model calls."""

import logging
import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    isnull,
    lit,
    sha2,
    when,
)

from gradeflow.operators.generation import (
    DEFAULT_POLICY,
    CallPolicy,
    ClientFactory,
    generate_text,
    require_client,
)
from gradeflow.plans.triage import assign_turns
from gradeflow.schemas import STUDENT_KEY
from gradeflow.session import settings
from gradeflow.sources.buckets import KeySelection
from gradeflow.sources.store import Snapshot, Store
from gradeflow.sources.workspace import (
    ObservedMetrics,
    materialize,
    materialize_hash_partitions,
    materialize_partitions_by_id,
)

log = logging.getLogger(__name__)

DIAGNOSES = "diagnoses"

_PENDING = "_pending"
# Each task holds a batch of prompts and responses in memory as both Arrow and Python objects.
_SMALL_ARROW_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": 2 << 20,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 1000,
}


class ModelUnavailableError(ConnectionError):
    """Repeated model failures aborted the run. Responses are saved, so the next run resumes."""


def diagnose(
    store: Store,
    prompts: DataFrame,
    client_factory: ClientFactory,
    policy: CallPolicy = DEFAULT_POLICY,
    table: str = DIAGNOSES,
    urgency: DataFrame | None = None,
) -> DataFrame:
    """Sync the diagnoses table with ``prompts`` and return the updated table.

    The model is called only for students with no stored response to their current prompt, so the
    same call handles the initial run, recovery from an outage, and an incremental refresh after a
    load. Students who no longer have a prompt are deleted.

    In addition to ``prompt``, ``diagnosis`` and ``error``, each row records the last ``run`` that
    called the model, the ``attempts`` in that run and the ``total_attempts`` for this prompt.

    The work queue has one partition per batch, so each prompt is read once regardless of the number
    of batches. Each batch's responses are committed immediately. Updates to an existing table are
    staged in ``<table>_pending`` and merged together at the end of this run or by the next one.

    With a ``quota`` or ``give_up_after``, `assign_turns` orders the queue using each student's
    ``urgency``. Students who are not processed keep their stored rows. An aborted run raises
    `ModelUnavailableError`.
    """
    require_client(client_factory)
    snapshot = _merge_pending(store, table)
    run_id = snapshot.marks.get(f"runs:{table}", 0) + 1
    if table in snapshot:
        queue = _find_stale_students(prompts, snapshot.read(table))
        target = table + _PENDING
    else:
        queue = prompts.withColumn("earlier_attempts", lit(0))
        target = table
    queue_metrics = ObservedMetrics(students=count("*"), prompts=count("prompt"))
    queue = materialize(queue_metrics.on(queue))
    if table in snapshot and not queue_metrics["students"]:
        return snapshot.read(table)

    backlog = queue_metrics["prompts"] or 0
    limit = min(backlog, policy.quota or backlog)
    if policy.may_stop_early:
        ranked = queue.join(
            assign_turns(queue.dropna(subset="prompt"), urgency),
            list(STUDENT_KEY),
            "left",
        )
        queue = materialize(ranked.filter(isnull("prompt") | (col("turn") < limit)))
    if limit < backlog:
        log.warning(
            "The quota leaves %d of %d students for the next run",
            backlog - limit,
            backlog,
        )

    for batch in _split_into_batches(queue.dropna(subset="prompt"), limit, policy):
        responses = generate_text(
            batch, client_factory, policy, f"{store.root}/{table}"
        ).select(
            *STUDENT_KEY,
            "prompt",
            "diagnosis",
            "attempts",
            "error",
            lit(run_id).alias("run"),
            (col("earlier_attempts") + col("attempts")).alias("total_attempts"),
        )
        attempted = col("attempts") > 0
        call_metrics = ObservedMetrics(
            due=count("*"), asked=count_if(attempted), answered=count("diagnosis")
        )
        draft = store.draft()
        with settings(responses.sparkSession, _SMALL_ARROW_BATCH_CONF):
            draft.append(target, call_metrics.on(responses).filter(attempted))
        draft.marks[f"runs:{table}"] = run_id
        draft.publish()
        if policy.give_up_after and _is_model_unavailable(
            call_metrics, policy.give_up_after
        ):
            _merge_pending(store, table)
            raise ModelUnavailableError(
                f"{policy.give_up_after} prompts failed in a row; see {table}"
            )
    return _merge_pending(store, table, outdated=queue).read(table)


def diff_diagnoses(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each student's change type and model call count between two versions of the table."""
    old_df = before.select(
        *STUDENT_KEY,
        sha2("prompt", 256).alias("old_digest"),
        col("run").alias("old_run"),
    )
    new_df = after.withColumn("digest", sha2("prompt", 256))
    outcome = (
        when(col("old_digest").isNull(), "new")
        .when(col("digest").isNull(), "removed")
        .when(col("digest") == col("old_digest"), "kept")
        .otherwise("changed")
    )
    has_newer_run = col("run") > coalesce("old_run", lit(0))
    return new_df.join(old_df, list(STUDENT_KEY), "full").select(
        *STUDENT_KEY,
        outcome.alias("outcome"),
        "diagnosis",
        when(has_newer_run, col("attempts")).otherwise(0).alias("calls"),
    )


def _split_into_batches(
    queue: DataFrame, size: int, policy: CallPolicy
) -> Iterator[DataFrame]:
    """Split the queue into batches.

    ``turn`` varies between runs, so it is dropped to keep it out of the idempotency key.
    """
    num_batches = max(math.ceil(size / policy.instalment_size), policy.instalments)
    if not policy.may_stop_early:
        return materialize_hash_partitions(queue, STUDENT_KEY, num_batches)
    batch_id = floor(col("turn") * num_batches / max(size, 1))
    return (
        batch.drop("turn")
        for batch in materialize_partitions_by_id(queue, batch_id, num_batches)
    )


def _is_model_unavailable(metrics: ObservedMetrics, max_failures: int) -> bool:
    """Return whether a task aborted, or at least ``max_failures`` prompts ran and all failed.

    The second check covers batches in which no single task had enough prompts to abort.
    """
    scheduled, attempted, succeeded = (
        metrics[name] or 0 for name in ("due", "asked", "answered")
    )
    return attempted < scheduled or (not succeeded and attempted >= max_failures)


def _find_stale_students(prompts: DataFrame, stored: DataFrame) -> DataFrame:
    """Return students who need a model call, plus those to delete (marked by a null prompt)."""
    existing = stored.select(
        *STUDENT_KEY,
        sha2("prompt", 256).alias("digest"),
        col("diagnosis").isNotNull().alias("answered"),
        "total_attempts",
    )
    unchanged = sha2("prompt", 256).eqNullSafe(col("digest"))
    return (
        prompts.join(existing, list(STUDENT_KEY), "full")
        .filter(~(unchanged & col("answered")))
        .select(
            *STUDENT_KEY,
            "prompt",
            when(unchanged, col("total_attempts"))
            .otherwise(0)
            .alias("earlier_attempts"),
        )
    )


def _merge_pending(
    store: Store, table: str, outdated: DataFrame | None = None
) -> Snapshot:
    """Upsert any staged responses, replacing the rows of all ``outdated`` students if given."""
    snapshot = store.snapshot()
    staging_table = table + _PENDING
    if staging_table not in snapshot or not snapshot.folders_of(staging_table):
        return snapshot
    draft = store.draft()
    responses = draft.read(staging_table)
    students = responses if outdated is None else outdated
    draft.merge(table, responses, STUDENT_KEY, students, KeySelection(students))
    draft.clear(staging_table)
    return draft.publish()
