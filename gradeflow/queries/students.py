"""Queries for student advice and what-if analysis of score changes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gradeflow.analytics import students, what_if
from gradeflow.queries.context import gradebook, overrides, table
from gradeflow.sources.sheets import cast_weights

TERM_START = date(2026, 8, 1)


def student_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each student's passed and at-risk courses, mean score and point deficit."""
    return students.student_summary(gradebook(spark, data_dir))


def rank_deficits(
    spark: SparkSession, data_dir: str, k: int | None = None
) -> DataFrame:
    """Rank each student's failing courses by point deficit, largest first."""
    return students.rank_deficits(gradebook(spark, data_dir), k)


def required_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average grade needed on the remaining assessments to pass each failing course."""
    return students.required_grade(gradebook(spark, data_dir))


def makeup_needed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum make-up grade needed to pass each failing course."""
    return students.required_makeup_grade(gradebook(spark, data_dir))


def recovery_plan(
    spark: SparkSession, data_dir: str, start: date = TERM_START
) -> DataFrame:
    """List each student's upcoming assessments in failing courses, with the points available."""
    return students.recovery_plan(gradebook(spark, data_dir), start)


def override_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scores and results that the manual overrides would change."""
    return what_if.override_impact(
        gradebook(spark, data_dir), overrides(spark, data_dir)
    )


def label_repair_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scores and results that would change if mistyped labels were corrected."""
    return what_if.label_repair_impact(gradebook(spark, data_dir))


def rescaling_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scores and results that rescaling grades (e.g. 0-100) to 0-10 would change."""
    return what_if.rescaling_impact(gradebook(spark, data_dir))


def weights_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the impact of loading the new weights sheet on each course."""
    new_weights = cast_weights(table(spark, data_dir, "pesos_csv"))
    return what_if.weights_change_impact(gradebook(spark, data_dir), new_weights)


def merged_section_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the score students gain by combining their best grades across a course's sections."""
    return what_if.merged_section_gain(gradebook(spark, data_dir))
