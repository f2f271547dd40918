"""Queries that build, export and refresh the performance report and the grade sheet."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from gradeflow.analytics import lineage
from gradeflow.operators import reports, workbooks
from gradeflow.plans import reporting
from gradeflow.plans.clustering import cluster_gradebook
from gradeflow.plans.updates import merge_items
from gradeflow.queries.context import (
    gradebook,
    overrides,
    create_temp_export,
    create_temp_store,
    table,
)
from gradeflow.scheme import EXAMS, GradingScheme
from gradeflow.sources.exports import FORMATS
from gradeflow.sources.feed import read_feed

SINGLE_MAKEUP_SCHEME = GradingScheme(
    components=(*EXAMS, "T1", "T2"),
    makeups=dict.fromkeys(EXAMS, "SUB1"),
    pass_mark=Decimal("7.0"),
    pass_text="Pass",
    fail_text="Short by {gap}",
)


def pivot_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's best grade per course and label, before any make-up is applied."""
    return gradebook(spark, data_dir).courses()


def performance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each student's weighted score per course and the points needed to pass."""
    return reports.performance_report(gradebook(spark, data_dir))


def custom_scheme_report(
    spark: SparkSession, data_dir: str, scheme: GradingScheme = SINGLE_MAKEUP_SCHEME
) -> DataFrame:
    """Build the performance report with a custom grading scheme.

    The default has one make-up exam, two assignments and a pass mark of 7.
    """
    return reports.performance_report(gradebook(spark, data_dir, scheme))


def detail_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the grade sheet as CSV and read it back."""
    export = create_temp_export(spark)
    reporting.export_sheet(gradebook(spark, data_dir), export)
    return reporting.read_exported_sheet(export)


def export_report_by_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the grade sheet in every format, partitioned by course, and return control totals."""
    export = create_temp_export(spark)
    reporting.export_sheet(gradebook(spark, data_dir), export, FORMATS, by_course=True)
    return reporting.compute_control_totals(export)


def report_column_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the display width needed for each column of the grade sheet."""
    return reports.compute_column_widths(gradebook(spark, data_dir))


def student_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each student's grade sheet as a formatted workbook, serialized to bytes."""
    return workbooks.student_workbooks(gradebook(spark, data_dir))


def report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the report, merge the item feed, and return the added and removed report rows."""
    store = create_temp_store(spark, data_dir, ["materias", "avaliacoes", "pesos"])
    reporting.store_report(store)
    students = merge_items(store, table(spark, data_dir, "feed_items"))
    return reporting.refresh_report(store, students).drop("meta_aprovacao")


def clustered_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the performance report from a bucketed gradebook copy to avoid a join shuffle."""
    store = create_temp_store(spark, data_dir, ["materias", "avaliacoes", "pesos"])
    cluster_gradebook(store)
    return reporting.store_report(store)


def score_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each score component after a load to its source feed item, sheet line or stored row."""
    items = read_feed(table(spark, data_dir, "feed_payloads"))
    sheets = overrides(spark, data_dir), table(spark, data_dir, "pesos_csv")
    return lineage.score_lineage(gradebook(spark, data_dir), items, *sheets)
