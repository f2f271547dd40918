"""Jobs that apply a single input to the store, and standalone input validation."""

from collections.abc import Sequence
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when

from gradeflow.operators.coercion import find_rejected_cells
from gradeflow.operators.joins import owners_in_place
from gradeflow.operators.upsert import ITEM_ORDER, LINE_ORDER, last_writes
from gradeflow.plans.load import (
    quarantine_cells,
    quarantine_payloads,
    write_assessments,
)
from gradeflow.schemas import ASSESSMENT_KEY, SECTION_KEY
from gradeflow.session import run_concurrently
from gradeflow.sources import feed, sheets
from gradeflow.sources.buckets import KeySelection, collect_bucket_ids
from gradeflow.sources.store import Store
from gradeflow.sources.workspace import ObservedMetrics, materialize


def merge_overrides(store: Store, overrides: DataFrame) -> DataFrame:
    """Upsert typed overrides into the assessments table and return the updated table."""
    draft = store.draft()
    draft.merge(
        "avaliacoes", last_writes(overrides, ASSESSMENT_KEY, LINE_ORDER), ASSESSMENT_KEY
    )
    return draft.publish().read("avaliacoes")


def merge_into(
    store: Store, table_name: str, key: Sequence[str], feed_items: DataFrame
) -> DataFrame:
    """Upsert feed items into one table and return the updated table."""
    draft = store.draft()
    with owners_in_place(store.spark):
        draft.merge(table_name, feed.get_latest_items(feed_items, key), key)
    return draft.publish().read(table_name)


def merge_items(store: Store, feed_items: DataFrame) -> DataFrame:
    """Atomically upsert feed items into sections and assessments without generating alerts.

    Returns the upserted sections, which cover every student whose report may have changed.
    """
    draft = store.draft()
    metrics = ObservedMetrics(buckets=collect_bucket_ids("id_aluno"))
    with owners_in_place(store.spark):
        # A section's latest item is also the latest for its assessment, so sort the feed only once.
        items = materialize(
            metrics.on(
                feed.get_latest_items(feed_items, ASSESSMENT_KEY).drop("fetched_at")
            )
        )
        students = KeySelection(items, buckets=metrics["buckets"])
        latest_per_section = last_writes(items, SECTION_KEY, ITEM_ORDER)
        sections, _ = run_concurrently(
            store.spark,
            partial(draft.merge, "materias", latest_per_section, SECTION_KEY),
            partial(draft.merge, "avaliacoes", items, ASSESSMENT_KEY, within=students),
        )
    draft.publish()
    return sections


def merge_grades(
    store: Store, feed_items: DataFrame, at: datetime | None = None
) -> DataFrame:
    """Upsert feed items into the assessments table, with an alert per new or changed grade.

    Grades and alerts are committed atomically, so replaying items never creates duplicate alerts.
    Returns the new alerts with their labels, which the alert history does not store.
    """
    draft = store.draft()
    latest_items = feed.get_latest_items(feed_items, ASSESSMENT_KEY)
    alerts = write_assessments(draft, latest_items, at or datetime.now(timezone.utc))
    draft.publish()
    return alerts


def deduplicate_table(store: Store, table_name: str = "avaliacoes") -> DataFrame:
    """Remove exact duplicate rows left by repeated loads. Reports are unaffected.

    Returns the distinct rows with their original counts in ``copies``.
    """
    draft = store.draft()
    df = draft.read(table_name)
    row_counts = materialize(df.groupBy(*df.columns).agg(count("*").alias("copies")))
    draft.replace(table_name, row_counts.drop("copies"))
    draft.publish()
    return row_counts


def validate_payloads(store: Store, payloads: DataFrame) -> DataFrame:
    """Return each payload's validation result and quarantine malformed ones, without loading."""
    malformed_body = when(col("verdict") == "malformed", col("body"))
    parsed = (
        feed.parse_payloads(payloads).drop("items").withColumn("body", malformed_body)
    )
    with feed.limit_decode_batch_size(payloads.sparkSession):
        parsed = materialize(parsed)
    draft = store.draft()
    quarantine_payloads(draft, parsed, datetime.now(timezone.utc))
    draft.publish()
    return parsed.select("payload_id", "id_aluno", "verdict", "item_count")


def validate_cells(
    store: Store,
    feed_items: DataFrame,
    override_lines: DataFrame,
    weight_lines: DataFrame,
) -> DataFrame:
    """Quarantine and return all unparseable numeric cells, without loading the inputs."""
    rejected = [
        find_rejected_cells(feed_items, feed.ITEM_LAYOUT).distinct(),
        find_rejected_cells(override_lines, sheets.OVERRIDE_LAYOUT),
        find_rejected_cells(weight_lines, sheets.WEIGHT_LAYOUT),
    ]
    draft = store.draft()
    cells = quarantine_cells(draft, rejected, datetime.now(timezone.utc))
    draft.publish()
    return cells.drop("found_at")
