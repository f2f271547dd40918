"""Compact the state that the document stream retains for rollbacks.

A rollback needs the revoked delivery's items and the next latest active item for each of their
keys. Once all arrival numbers below a watermark have been read, deliveries below it can no longer
be revoked. Only their latest item per key can still serve as a fallback, so the stream's state
shrinks from the whole feed to the size of the stored assessments plus the non-final deliveries.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, struct, when

from gradeflow.operators.joins import lookup, owners_in_place, run_partitioned_by
from gradeflow.operators.upsert import latest
from gradeflow.schemas import ASSESSMENT_KEY
from gradeflow.sources.store import Store
from gradeflow.streaming.deliveries import DELIVERY_KEY
from gradeflow.streaming.ingest import COUNTED_PAYLOADS, DELIVERED_ITEMS


class CompactionStats(NamedTuple):
    """Row counts of ``delivered_items`` before and after compaction."""

    rows_before: int
    rows_after: int


def compact_deliveries(store: Store, before: int | None = None) -> CompactionStats:
    """Drop retained items that no rollback can need. Run only while `ingest_stream` is stopped.

    Duplicates and items of inactive deliveries are always dropped. ``before`` is a watermark: the
    caller guarantees that every delivery with a lower or null ``arrival_no`` has been read, and
    the active ones are then marked final. As long as that holds, compaction does not change the
    stream's results. A late delivery that would supersede a final one is recorded in
    ``overdue_deliveries`` and otherwise ignored.
    """
    draft = store.draft()
    delivered = draft.read(DELIVERED_ITEMS)
    ledger = draft.read(COUNTED_PAYLOADS)
    if before is not None:
        arrival_no = col("delivery.arrival_no")
        is_final = col("is_settled") | arrival_no.isNull() | (arrival_no < before)
        ledger = draft.overwrite(
            COUNTED_PAYLOADS, ledger.withColumn("is_settled", is_final)
        )
    with owners_in_place(store.spark):
        retained = draft.overwrite(
            DELIVERED_ITEMS, _filter_retained_items(delivered, ledger)
        )
    draft.publish()
    return CompactionStats(delivered.count(), retained.count())


def _filter_retained_items(delivered: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the items that a rollback may still need.

    Items with a null label share one key here, so a section's latest item is always retained.
    """
    active_items = lookup(delivered.dropna(subset="pos"), ledger, DELIVERY_KEY)
    is_revocable = ~col("is_settled")
    surrogate_key = when(is_revocable, struct("payload_id", "pos"))
    candidates = active_items.filter(is_revocable | isnotnull("id_turma_disc"))
    deduplicate = partial(
        latest, group=[*ASSESSMENT_KEY, surrogate_key], order=["sent", "pos"]
    )
    latest_items = run_partitioned_by(
        "id_aluno", [candidates], deduplicate, sized_by=[delivered]
    )
    return latest_items.select(*delivered.columns)
