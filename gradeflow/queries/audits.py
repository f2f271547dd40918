"""Data quality audits of the stored tables and manual overrides."""

from pyspark.sql import DataFrame, SparkSession

from gradeflow.analytics import audits
from gradeflow.queries.context import gradebook, overrides, table


def store_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows that violate each key, referential integrity and range constraint."""
    book = gradebook(spark, data_dir)
    alerts = table(spark, data_dir, "historico_alertas")
    return audits.store_integrity(book.sections, book.assessments, alerts)


def weights_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each course for missing, unused, duplicate or negative weights, or a wrong total."""
    book = gradebook(spark, data_dir)
    return audits.weights_audit(book.sections, book.weights)


def override_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each manual override would affect the stored grade."""
    book = gradebook(spark, data_dir)
    return audits.override_audit(
        overrides(spark, data_dir), book.sections, book.assessments
    )


def ignored_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find assessment labels excluded from scoring and flag likely typos."""
    return audits.ignored_labels(table(spark, data_dir, "avaliacoes"))


def missing_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find students missing a grade that most of their section already has."""
    book = gradebook(spark, data_dir)
    return audits.missing_grades(book.sections, book.assessments)


def outcome_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find courses whose computed result contradicts the registrar's status."""
    return audits.outcome_mismatches(gradebook(spark, data_dir))


def alert_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the latest alerts whose grade no longer matches the store."""
    alerts = table(spark, data_dir, "historico_alertas")
    return audits.alert_reconciliation(alerts, table(spark, data_dir, "avaliacoes"))
