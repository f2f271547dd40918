"""Queries that validate inputs and merge them into the stored tables."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from gradeflow.analytics import deliveries, repairs
from gradeflow.analytics.profile import describe_tables
from gradeflow.analytics.structure import detect_schema_drift
from gradeflow.plans import erasure, updates
from gradeflow.plans.setup import create_tables
from gradeflow.queries.context import overrides, create_temp_store, table
from gradeflow.schemas import ASSESSMENT_KEY, SECTION_KEY, STORED_TABLES
from gradeflow.sources import feed

TERM_CLOSED_AT = datetime(2027, 1, 1, tzinfo=timezone.utc)


def init_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a store that has grades but no alert history, and list its columns.

    Setup is idempotent. It runs twice here because every later job run repeats it.
    """
    store = create_temp_store(spark, data_dir, ["materias", "avaliacoes", "pesos"])
    create_tables(store)
    return describe_tables(create_tables(store), STORED_TABLES)


def check_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each feed payload as ok, empty or malformed, and quarantine the malformed ones."""
    payloads = table(spark, data_dir, "feed_payloads")
    return updates.validate_payloads(create_temp_store(spark, data_dir, []), payloads)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed payloads into typed items, each with its position in the payload."""
    return feed.read_feed(table(spark, data_dir, "feed_payloads"))


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every JSON path and type in the feed payloads, and whether the path is expected."""
    id_columns = {"feed_payloads": "payload_id", "feed_arrivals": "arrival_no"}
    sources = {
        name: table(spark, data_dir, name).withColumnRenamed(id_column, "document")
        for name, id_column in id_columns.items()
    }
    return detect_schema_drift(sources)


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each delivery as accepted, duplicate, conflicting or unusable."""
    return deliveries.audit_deliveries(table(spark, data_dir, "feed_arrivals"))


def resend_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the payloads that never arrived intact or arrived in conflicting versions."""
    return deliveries.build_resend_requests(delivery_audit(spark, data_dir))


def coerce_feed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and deduplicate the feed items, flagging those with unparseable numbers."""
    return feed.deduplicate_items(table(spark, data_dir, "feed_items"))


def rejected_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unparseable numbers in the item feed and the override and weight sheets."""
    inputs = [
        table(spark, data_dir, name)
        for name in ("feed_items", "notas_manuais", "pesos_csv")
    ]
    return updates.validate_cells(create_temp_store(spark, data_dir, []), *inputs)


def repair_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a correction for each unparseable value and count the cells that contain it."""
    return repairs.repair_suggestions(rejected_cells(spark, data_dir))


def upsert_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the item feed into the stored sections and return the resulting table."""
    store = create_temp_store(spark, data_dir, ["materias"])
    return updates.merge_into(
        store, "materias", SECTION_KEY, table(spark, data_dir, "feed_items")
    )


def upsert_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the item feed into the stored assessments and return the resulting table."""
    store = create_temp_store(spark, data_dir, ["avaliacoes"])
    items = table(spark, data_dir, "feed_items")
    return updates.merge_into(store, "avaliacoes", ASSESSMENT_KEY, items)


def apply_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the manual overrides to the stored assessments and return the resulting table."""
    store = create_temp_store(spark, data_dir, ["avaliacoes"])
    return updates.merge_overrides(store, overrides(spark, data_dir))


def grade_alerts(
    spark: SparkSession, data_dir: str, at: datetime = TERM_CLOSED_AT
) -> DataFrame:
    """Merge the item feed and return the alerts appended to the alert history."""
    store = create_temp_store(spark, data_dir, ["avaliacoes", "historico_alertas"])
    return updates.merge_grades(store, table(spark, data_dir, "feed_items"), at)


def compact_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored assessments, returning each distinct row with its original count."""
    return updates.deduplicate_table(create_temp_store(spark, data_dir, ["avaliacoes"]))


def erase_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase students with no active section from a copy of the store and return the receipt."""
    store = create_temp_store(spark, data_dir, copy=True)
    former_students = erasure.find_former_students(store.read("materias"))
    return erasure.erase_students(store, former_students).final_receipt()
