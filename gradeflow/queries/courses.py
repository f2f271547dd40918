"""Course-level analytics queries."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gradeflow.analytics import courses
from gradeflow.queries.context import gradebook, table

PASS_MARKS = tuple(map(Decimal, ("5.0", "5.5", "6.0", "6.5", "7.0")))


def course_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each course's pass rate and score distribution."""
    return courses.course_results(gradebook(spark, data_dir))


def course_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank students within each course."""
    return courses.course_standing(gradebook(spark, data_dir))


def pass_mark_sweep(
    spark: SparkSession, data_dir: str, marks: Sequence[Decimal] = PASS_MARKS
) -> DataFrame:
    """Compute each course's pass rate at several pass marks, given to one decimal place."""
    sweep = courses.pass_mark_sweep(gradebook(spark, data_dir), marks)
    return sweep.withColumn("pass_mark", col("pass_mark").cast("decimal(3,1)"))


def makeup_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the results that make-up exams improved or turned into a pass, per course."""
    return courses.makeup_effect(gradebook(spark, data_dir))


def review_sample(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Draw a deterministic sample of passing and failing students per course for manual review."""
    return courses.review_sample(gradebook(spark, data_dir), size)


def grade_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute grading progress and mean grade by course, class and label, with subtotals."""
    book = gradebook(spark, data_dir)
    return courses.grade_rollup(book.sections, book.assessments)


def approx_grade_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate 10th, 50th and 90th grade percentiles per course and label."""
    return courses.grade_quantiles(gradebook(spark, data_dir).courses())


def course_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group course codes that are linked by shared names."""
    return courses.group_related_courses(table(spark, data_dir, "materias"))
