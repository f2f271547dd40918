"""Queries backed by models fitted to the grades."""

from pyspark.sql import DataFrame, SparkSession

from gradeflow.models import difficulty, forecast, risk, segments
from gradeflow.queries.context import gradebook, table


def course_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each course's mean grade, adjusted for student ability."""
    return difficulty.course_difficulty(gradebook(spark, data_dir).courses())


def failure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each enrolment's probability of failing from its first exam and assignment."""
    book = gradebook(spark, data_dir)
    return risk.failure_risk(book.sections, book.assessments)


def grade_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the second exam grade for every course that has a first exam grade."""
    return forecast.grade_forecast(gradebook(spark, data_dir).courses())


def student_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster students into four segments by their mean exam and assignment grades."""
    return segments.student_segments(table(spark, data_dir, "avaliacoes"))
