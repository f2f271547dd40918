"""Queries over the term's change history, as recorded in the item feed."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gradeflow.analytics import history, timeline
from gradeflow.queries.context import feed_items, gradebook, table

MONTH_STARTS = (*(date(2026, month, 1) for month in range(9, 13)), date(2027, 1, 1))


def grade_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each grade, with the range of loads in which it was valid."""
    return history.grade_history(feed_items(spark, data_dir))


def score_timeline(
    spark: SparkSession, data_dir: str, days: Sequence[date] = MONTH_STARTS
) -> DataFrame:
    """Return each course's results as of each date in ``days`` (month starts by default)."""
    return timeline.score_timeline(
        gradebook(spark, data_dir), feed_items(spark, data_dir), days
    )


def grading_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay in days from assessment to first grade for each section."""
    return history.grading_delay(feed_items(spark, data_dir))


def enrolment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the feed's enrolment status transitions for each course."""
    sections = table(spark, data_dir, "materias")
    return history.enrolment_changes(feed_items(spark, data_dir), sections)


def vanished_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find assessments that were removed from the portal but remain in the store after loading."""
    assessments = table(spark, data_dir, "avaliacoes")
    return history.vanished_assessments(feed_items(spark, data_dir), assessments)


def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find grades where late-arriving data overwrote a more recently fetched value."""
    return history.stale_overwrites(feed_items(spark, data_dir))


def approx_active_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly and cumulative counts of students who checked each course's grades."""
    return history.estimate_active_students(feed_items(spark, data_dir))
