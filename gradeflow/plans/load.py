"""Load feed documents, the weights sheet and the overrides sheet into the store."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial, reduce

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType

from gradeflow.operators.alerts import detect_grade_changes, with_alert_ids
from gradeflow.operators.coercion import find_rejected_cells
from gradeflow.operators.joins import owners_in_place
from gradeflow.operators.upsert import last_writes, last_writes_per_owner
from gradeflow.schemas import (
    ASSESSMENT_KEY,
    ASSESSMENTS,
    DEFAULT_STUDENT,
    FEED_PAYLOADS,
    SECTION_KEY,
    TIME,
)
from gradeflow.session import run_concurrently
from gradeflow.sources import feed, sheets
from gradeflow.sources.buckets import KeySelection, collect_bucket_ids
from gradeflow.sources.files import StoragePath
from gradeflow.sources.store import Transaction, Snapshot, Store
from gradeflow.sources.workspace import (
    ObservedMetrics,
    use_zstd_compression,
    materialize_with_scan_limit,
    short_lived_steps,
)

log = logging.getLogger(__name__)

FEED_FORMATS = ("documents", "deliveries")
QUARANTINED_PAYLOADS = "quarantined_payloads"
REJECTED_CELLS = "rejected_cells"
FEED_FILES = "feed_files"
# Metadata key for the `DecodedFeed.counts` of the latest load or streaming micro-batch.
LAST_FEED_COUNTS = "last_feed_counts"

_LAST_ALERT_ID = "last_alert_id"
_QUARANTINE = StructType([*FEED_PAYLOADS, StructField("found_at", TIME)])


@dataclass(frozen=True)
class Inputs:
    """Input paths and options for a load. Only the feed is required.

    Attributes:
        feed: a file or folder of feed documents.
        weights: the weights sheet, which replaces all stored weights.
        overrides: the manual overrides sheet, whose rows take precedence over the feed.
        feed_format: ``documents`` for one portal document per file, or ``deliveries`` for JSON
            Lines files with many documents each. Use ``deliveries`` at scale.
        student: the default student id for files that do not specify one.
        feed_order: how to order ``documents`` from oldest to newest: by ``path`` or by
            ``modified`` time.
    """

    feed: str
    weights: str | None = None
    overrides: str | None = None
    feed_format: str = "documents"
    student: int = DEFAULT_STUDENT
    feed_order: str = "path"

    def __post_init__(self) -> None:
        if self.feed_format not in FEED_FORMATS:
            raise ValueError(f"feed_format must be one of {FEED_FORMATS}")

    def payloads(
        self,
        spark: SparkSession,
        reader: DataFrameReader | DataStreamReader | None = None,
    ) -> DataFrame:
        """Read the feed payloads. Raises ``FileNotFoundError`` if the feed is missing."""
        if not StoragePath(spark, self.feed).exists():
            raise FileNotFoundError(f"there is no feed at {self.feed}")
        if self.feed_format == "deliveries":
            return feed.scan_deliveries(reader or spark.read, self.feed)
        return feed.scan_documents(
            reader or spark.read, self.feed, self.student, self.feed_order
        )

    def with_empty_files(
        self, payloads: DataFrame, besides: DataFrame | None = None
    ) -> DataFrame:
        """Add a payload for each zero-byte document whose ``file`` is not in ``besides``.

        An empty ``deliveries`` file is valid: it contains no records.
        """
        if self.feed_format == "deliveries":
            return payloads
        empty_docs = feed.find_empty_documents(
            payloads.sparkSession, self.feed, self.student
        )
        if besides is not None:
            empty_docs = empty_docs.join(besides.select("file"), "file", "anti")
        return payloads.unionByName(empty_docs)


def optional_weights(spark: SparkSession, path: str | None) -> DataFrame | None:
    """Read the weights sheet. Warn and return None if it is missing; raise if it is unreadable."""
    try:
        return sheets.read_weight_lines(spark, path) if path else None
    except FileNotFoundError:
        log.warning("No weights sheet at %s; keeping the stored weights", path)
        return None


def optional_overrides(
    spark: SparkSession, path: str | None, student: int
) -> DataFrame | None:
    """Read the overrides sheet. Return None if it is missing or, with a warning, unreadable."""
    try:
        return sheets.read_override_lines(spark, path, student) if path else None
    except FileNotFoundError:
        return None
    except sheets.UnreadableSheetError as error:
        log.warning("Skipping all manual corrections: %s", error)
        return None


@short_lived_steps()
def load(
    store: Store, inputs: Inputs, name: str | None = None, at: datetime | None = None
) -> Snapshot:
    """Apply the inputs to the store and commit all tables atomically.

    A failed or interrupted load changes nothing and can be retried. Pass ``name`` as an idempotency
    key to make retries safe when the outcome is unknown: a load already committed under that name
    is skipped. ``at`` is the alert timestamp and defaults to the current time.

    The decoded inputs are deleted from the shared folder whether the load succeeds or fails.
    """
    draft = store.draft()
    if name is not None:
        if f"load:{name}" in draft.marks:
            log.info("Load %s is already in the store", name)
            return draft.publish()
        draft.marks[f"load:{name}"] = inputs.feed
    payloads = inputs.with_empty_files(inputs.payloads(store.spark))
    weight_lines, override_lines = run_concurrently(
        store.spark,
        partial(optional_weights, store.spark, inputs.weights),
        partial(optional_overrides, store.spark, inputs.overrides, inputs.student),
    )
    with use_zstd_compression(store.spark):
        apply_inputs(draft, payloads, weight_lines, override_lines, at=at)
    return draft.publish()


@short_lived_steps()
def load_weights(store: Store, path: str) -> Snapshot:
    """Overwrite the weights table from a sheet, dropping the weights of courses it omits."""
    draft = store.draft()
    lines = optional_weights(store.spark, path)
    if lines is None:
        return draft.publish()
    apply_inputs(draft, weight_lines=lines)
    return draft.publish()


def apply_inputs(
    draft: Transaction,
    payloads: DataFrame | None = None,
    weight_lines: DataFrame | None = None,
    override_lines: DataFrame | None = None,
    at: datetime | None = None,
) -> None:
    """Write all table changes derived from the given inputs to the ``draft`` transaction.

    Documents are decoded once, and only the buckets of affected students are rewritten.
    """
    at = at or datetime.now(timezone.utc)
    writes = []
    assessments = []
    rejected = []
    order_cols = []
    if override_lines is not None:
        assessments.append(sheets.cast_overrides(override_lines))
        rejected.append(find_rejected_cells(override_lines, sheets.OVERRIDE_LAYOUT))
        order_cols.append("line_no")
    if payloads is not None:
        decoded = feed.DecodedFeed.of(payloads)
        items = decoded.items.select("*", feed.payload_arrival_order())
        sections = last_writes(items, SECTION_KEY, ["arrival"])
        writes.append(partial(draft.merge, "materias", sections, SECTION_KEY))
        writes.append(partial(account_for_documents, draft, decoded, at))
        assessments.append(items.select(*ASSESSMENTS.names, "arrival"))
        rejected.append(
            find_rejected_cells(items.filter("rejected"), feed.PAYLOAD_LAYOUT)
        )
        order_cols.append("arrival")
    if weight_lines is not None:
        writes.append(
            partial(draft.replace, "pesos", sheets.cast_weights(weight_lines))
        )
        rejected.append(find_rejected_cells(weight_lines, sheets.WEIGHT_LAYOUT))
    if assessments:
        # Feed items have a null line number, which sorts first, so overrides take precedence.
        incoming = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), assessments
        )
        latest_assessments = last_writes_per_owner(incoming, ASSESSMENT_KEY, order_cols)
        writes.append(partial(write_assessments, draft, latest_assessments, at))
    if rejected:
        writes.append(partial(quarantine_cells, draft, rejected, at))
    with owners_in_place(draft.spark):
        run_concurrently(draft.spark, *writes)


def write_assessments(draft: Transaction, rows: DataFrame, at: datetime) -> DataFrame:
    """Upsert assessments (at most one row per key) and return their alerts from `raise_alerts`."""
    metrics = ObservedMetrics(buckets=collect_bucket_ids("id_aluno"))
    rows = materialize_with_scan_limit(metrics.on(rows.select(*ASSESSMENTS.names)))
    students = KeySelection(rows, buckets=metrics["buckets"])
    with owners_in_place(draft.spark):
        alerts, _ = run_concurrently(
            draft.spark,
            partial(
                raise_alerts, draft, draft.read_around("avaliacoes", students), rows, at
            ),
            partial(draft.merge, "avaliacoes", rows, ASSESSMENT_KEY, within=students),
        )
    return alerts


def raise_alerts(
    draft: Transaction, before: DataFrame, written: DataFrame, at: datetime
) -> DataFrame:
    """Append an alert to the history for each written grade that is new or differs from ``before``.

    The history is scanned only on first use; after that the last id comes from store metadata.
    Returns the alerts with their labels, which the history table does not store.
    """
    max_id = draft.marks.get(_LAST_ALERT_ID)
    if max_id is None:
        max_id = max(
            draft.read("historico_alertas").agg(F.max("id_alerta")).first()[0] or 0, 0
        )
    metrics = ObservedMetrics(highest=F.max("id_alerta"))
    alerts = with_alert_ids(
        detect_grade_changes(before, written, at), max_id, sized_by=written
    )
    alerts = draft.append("historico_alertas", metrics.on(alerts))
    draft.marks[_LAST_ALERT_ID] = metrics["highest"] or max_id
    return alerts


def account_for_documents(
    draft: Transaction, decoded: feed.DecodedFeed, at: datetime
) -> None:
    """Record feed counts and each payload's source file, and quarantine malformed payloads."""
    draft.marks[LAST_FEED_COUNTS] = decoded.counts
    if "file" in decoded.rows.columns:
        documents = decoded.rows.filter(coalesce("pos", lit(0)) == 0)
        draft.append(FEED_FILES, documents.select("payload_id", "id_aluno", "file"))
    draft.create(QUARANTINED_PAYLOADS, _QUARANTINE)
    if decoded.counts["malformed"]:
        quarantine_payloads(draft, decoded.rows, at)


def quarantine_payloads(
    draft: Transaction, parsed: DataFrame, at: datetime
) -> DataFrame:
    """Append malformed payloads to the quarantine table with their raw bodies intact."""
    malformed = feed.filter_malformed_payloads(parsed).withColumn("found_at", lit(at))
    return draft.append(QUARANTINED_PAYLOADS, malformed)


def quarantine_cells(
    draft: Transaction, lists: Sequence[DataFrame], at: datetime
) -> DataFrame:
    """Append rejected cells to their quarantine table so they can be fixed at the source."""
    cells = reduce(DataFrame.unionByName, lists).withColumn("found_at", lit(at))
    return draft.append(REJECTED_CELLS, cells)
