"""Streaming ingestion of feed documents or individual feed items.

Neither stream depends on arrival order or batch boundaries; see `precedence`.
Sheet edits take effect with the next batch. The feed never overwrites corrected assessments, so
corrections remain active without being reapplied.
"""

from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from gradeflow.operators.coercion import InputLayout, find_rejected_cells
from gradeflow.operators.joins import lookup, bloom_semi_join, owners_in_place
from gradeflow.operators.reports import report_per_student
from gradeflow.operators.scoring import Gradebook
from gradeflow.operators.upsert import has_complete_key
from gradeflow.plans import load
from gradeflow.plans.reporting import REPORT, row_changes
from gradeflow.schemas import ASSESSMENT_KEY, ASSESSMENTS
from gradeflow.scheme import DEFAULT_SCHEME, GradingScheme
from gradeflow.session import run_concurrently
from gradeflow.sources import feed, sheets
from gradeflow.sources.buckets import KeySelection
from gradeflow.sources.store import Transaction, Store
from gradeflow.sources.workspace import use_zstd_compression, materialize
from gradeflow.streaming.deliveries import (
    DELIVERY_KEY,
    RevokedDeliveries,
    register_deliveries,
    with_delivery_order,
)
from gradeflow.streaming.edits import (
    ActiveCorrections,
    MaterializedReport,
    poll_sheet_modified,
)
from gradeflow.streaming.precedence import STANDING_CORRECTIONS, merge_newer, take_back
from gradeflow.streaming.sink import publish_batches, publish_item_batches

KEYLESS_CORRECTIONS = "keyless_corrections"
COUNTED_PAYLOADS = "counted_payloads"
DELIVERED_ITEMS = "delivered_items"


def ingest_stream(
    store: Store,
    inputs: load.Inputs,
    checkpoint: str,
    interval: str | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Ingest documents from the feed directory, handling out-of-order and duplicate deliveries.

    For each ``payload_id``, the valid delivery with the lowest ``arrival_no`` is accepted, even if
    it is read after another. All items are stored in ``delivered_items``, bucketed by student, so
    a superseded delivery can be rolled back from that student's bucket alone. Regardless of
    ``max_files``, the resulting sections, assessments and weights match a single batch load of the
    accepted documents. `compact_deliveries` keeps ``delivered_items`` from growing with the feed.
    """
    reader = store.spark.readStream
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    payloads = inputs.payloads(store.spark, reader)
    corrections = ActiveCorrections(
        STANDING_CORRECTIONS, inputs.overrides, inputs.student
    )
    sheet_loader = _SheetLoader(inputs.weights, corrections)

    def sync_sheets(draft: Transaction) -> None:
        with use_zstd_compression(draft.spark):
            sheet_loader.apply_edits(draft)

    def process_batch(draft: Transaction, batch: DataFrame) -> None:
        with use_zstd_compression(draft.spark), use_zstd_compression(
            batch.sparkSession
        ):
            _apply_payloads(draft, batch, inputs)

    return publish_batches(
        payloads, store, checkpoint, process_batch, interval, sync_sheets
    )


def ingest_items(
    delivered: DataFrame,
    weights: str | None,
    overrides: str | None,
    store: Store,
    checkpoint: str,
    interval: str | None = None,
    scheme: GradingScheme = DEFAULT_SCHEME,
) -> StreamingQuery:
    """Ingest feed items and the weight and override sheets, and maintain ``performance_report``.

    Items may arrive out of order and more than once. Each batch commits the tables together with
    the report rows of every student affected by its items or by a sheet edit.
    """

    def load_gradebook(draft: Transaction, students: KeySelection | None) -> Gradebook:
        tables = (draft.read(name, students) for name in ("materias", "avaliacoes"))
        return Gradebook(*tables, draft.read("pesos"), scheme)

    sheet_loader = _SheetLoader(
        weights, ActiveCorrections(STANDING_CORRECTIONS, overrides)
    )
    report = MaterializedReport(REPORT, load_gradebook, report_per_student)

    def sync_sheets(draft: Transaction) -> None:
        report.catch_up(draft, sheet_loader.apply_edits(draft))

    def process_batch(draft: Transaction, items: DataFrame) -> None:
        items = materialize(items.drop("fetched_at", "rejected"))
        students = KeySelection(items)
        merge_newer(
            draft, items.select("*", feed.item_arrival_order()), students, _now()
        )
        report.rescore(draft, students)

    columns = feed.ITEM_LAYOUT.schema.names
    return publish_item_batches(
        delivered, columns, store, checkpoint, process_batch, interval, sync_sheets
    )


def _apply_payloads(
    draft: Transaction, payloads: DataFrame, inputs: load.Inputs
) -> None:
    def append_delivered_items(df: DataFrame) -> DataFrame:
        projected_df = df.select(*feed.PAYLOAD_LAYOUT.schema.names, "delivery", "sent")
        draft.create(DELIVERED_ITEMS, projected_df.schema, bucket_by="id_aluno")
        return draft.append(DELIVERED_ITEMS, df)

    known_files = draft.read(load.FEED_FILES) if load.FEED_FILES in draft else None
    payloads = with_delivery_order(
        inputs.with_empty_files(payloads, besides=known_files)
    )
    batch = feed.DecodedFeed.of(payloads, append_delivered_items)
    now = _now()
    items, revoked = register_deliveries(draft, COUNTED_PAYLOADS, batch)

    def quarantine_rejected_cells() -> None:
        cells = find_rejected_cells(
            items.filter("rejected"), feed.PAYLOAD_LAYOUT
        ).distinct()
        if batch.counts["rejected"] or load.REJECTED_CELLS not in draft:
            load.quarantine_cells(draft, [cells], now)

    items_with_order = items.select("*", feed.payload_arrival_order())
    with owners_in_place(draft.spark):
        if revoked is not None:
            _revoke_deliveries(draft, revoked, now)
        run_concurrently(
            draft.spark,
            partial(
                merge_newer, draft, items_with_order, batch.students, now, undoable=True
            ),
            partial(load.account_for_documents, draft, batch, now),
            quarantine_rejected_cells,
        )


def _revoke_deliveries(
    draft: Transaction, revoked: RevokedDeliveries, at: datetime
) -> None:
    """Roll back the rows and rejected cells of superseded deliveries."""
    deliveries = revoked.deliveries.select(*DELIVERY_KEY)
    bucket_items = draft.read_around(DELIVERED_ITEMS, revoked.students)
    bucket_items = bucket_items.dropna(subset="pos").select(
        "*", feed.payload_arrival_order()
    )
    # Deduplicate: a delivery that was read twice was applied once, so it must be rolled back once.
    revoked_items = materialize(
        bloom_semi_join(bucket_items, deliveries, DELIVERY_KEY).distinct()
    )
    students = KeySelection(revoked_items)
    student_items = students.narrow(bucket_items)
    accepted_deliveries = draft.read_around(
        COUNTED_PAYLOADS, KeySelection(student_items, "payload_id")
    )
    active_items = lookup(student_items, accepted_deliveries, DELIVERY_KEY, "semi")

    source_table = lit(feed.PAYLOAD_LAYOUT.name).alias("source_table")
    delete_keys = deliveries.select(col("payload_id").alias("record_id"), source_table)
    empty_df = draft.read(load.REJECTED_CELLS).limit(0)
    run_concurrently(
        draft.spark,
        partial(take_back, draft, revoked_items, active_items, students, at),
        partial(
            draft.merge, load.REJECTED_CELLS, empty_df, delete_keys.columns, delete_keys
        ),
    )


@dataclass(frozen=True)
class _SheetLoader:
    weights: str | None
    corrections: ActiveCorrections

    def apply_edits(self, draft: Transaction) -> DataFrame | None:
        """Apply sheet changes to the store and return the assessments written, if any."""
        if poll_sheet_modified(draft, "sheet:pesos", self.weights):
            self._apply_weights(draft, load.optional_weights(draft.spark, self.weights))
        sheet_rows = self.corrections.saved_lines(draft)
        if sheet_rows is None:
            return self.corrections.adopt(draft, None)
        _quarantine_new_cells(draft, sheet_rows, sheets.OVERRIDE_LAYOUT)
        return self._apply_corrections(draft, sheets.cast_overrides(sheet_rows))

    @staticmethod
    def _apply_weights(draft: Transaction, sheet_rows: DataFrame | None) -> None:
        if sheet_rows is None:
            return
        _quarantine_new_cells(draft, sheet_rows, sheets.WEIGHT_LAYOUT)
        weights = sheets.cast_weights(sheet_rows)
        if not row_changes(draft.read("pesos"), weights).isEmpty():
            draft.replace("pesos", weights)

    def _apply_corrections(
        self, draft: Transaction, overrides: DataFrame
    ) -> DataFrame | None:
        """Apply corrections. Keyless rows are matched by content, so moving one doesn't re-add it."""
        updates = overrides.filter(~has_complete_key(ASSESSMENT_KEY)).select(
            *ASSESSMENTS.names
        )
        if KEYLESS_CORRECTIONS in draft:
            updates = updates.exceptAll(draft.read(KEYLESS_CORRECTIONS))
        changes = self.corrections.adopt(draft, overrides)
        if changes is None and updates.isEmpty():
            return None
        updates = draft.append(KEYLESS_CORRECTIONS, updates)
        if changes is not None:
            updates = updates.unionByName(
                changes.filter("delta > 0").select(*ASSESSMENTS.names)
            )
        load.write_assessments(draft, updates, _now())
        return updates


def _quarantine_new_cells(
    draft: Transaction, sheet_rows: DataFrame, layout: InputLayout
) -> None:
    cells = find_rejected_cells(sheet_rows, layout)
    if load.REJECTED_CELLS in draft:
        quarantined = draft.read(load.REJECTED_CELLS).filter(
            col("source_table") == layout.name
        )
        cells = cells.exceptAll(quarantined.select(*cells.columns))
    if not (cells := materialize(cells)).isEmpty():
        load.quarantine_cells(draft, [cells], _now())


def _now() -> datetime:
    return datetime.now(timezone.utc)
