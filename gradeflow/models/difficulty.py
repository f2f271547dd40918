"""Course difficulty estimates, adjusted for student ability."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, octet_length, try_divide

from gradeflow.functions.grading import null_if_out_of_range, zero_if_null
from gradeflow.functions.numbers import total
from gradeflow.operators.joins import lookup, max_broadcast_bytes
from gradeflow.scheme import DEFAULT_SCHEME, GradingScheme, grade_column
from gradeflow.sources.workspace import materialize

# Estimated broadcast size of one course level, excluding the course code.
_BYTES_PER_LEVEL = 32


def course_difficulty(
    courses: DataFrame, sweeps: int = 10, scheme: GradingScheme = DEFAULT_SCHEME
) -> DataFrame:
    """Return the raw and adjusted mean grade per course code; lower means harder.

    A student's mean grade in a course is modelled as the course level plus the student's ability.
    Each sweep of alternating least squares fits the levels given the abilities (initially zero),
    then the abilities given the levels. Abilities are shrunk towards zero by adding one
    pseudo-observation with a zero residual.
    """
    observations = materialize(_build_observations(courses, scheme))
    course_stats = materialize(
        observations.groupBy("cod_disc").agg(
            count("*").alias("students"), avg("grade").alias("raw_mean")
        )
    )
    level_bytes = course_stats.agg(
        F.sum(octet_length("cod_disc") + _BYTES_PER_LEVEL)
    ).first()[0]
    can_broadcast = (level_bytes or 0) <= max_broadcast_bytes(courses.sparkSession)
    run_sweep = _sweep_by_broadcast if can_broadcast else _sweep_by_shuffle

    levels = course_stats.select("cod_disc", col("raw_mean").alias("level"))
    for _ in range(sweeps - 1):
        levels = run_sweep(observations, levels)
    return course_stats.join(
        levels.withColumnRenamed("level", "adjusted_mean"), "cod_disc"
    )


def _build_observations(courses: DataFrame, scheme: GradingScheme) -> DataFrame:
    grades = [
        null_if_out_of_range(col(grade_column(label)), scheme)
        for label in scheme.components
    ]
    grade_sum = F.sum(total(map(zero_if_null, grades))).cast("double")
    grade_count = F.sum(total(grade.isNotNull().cast("int") for grade in grades))
    means = courses.groupBy("id_aluno", "cod_disc").agg(
        try_divide(grade_sum, grade_count).alias("grade")
    )
    return means.filter(col("grade").isNotNull())


def _sweep_by_broadcast(observations: DataFrame, levels: DataFrame) -> DataFrame:
    """Run one sweep with a broadcast join, for a small course catalogue.

    The catalogue size also bounds the number of rows in each student's window. All sweeps reuse
    one shuffle of the observations and otherwise shuffle only per-course sums.
    """
    student_window = Window.partitionBy("id_aluno")
    ability = F.sum(_grade_residual()).over(student_window) / (
        count("*").over(student_window) + 1
    )
    joined = observations.repartition("id_aluno").join(broadcast(levels), "cod_disc")
    return _estimate_course_levels(joined.withColumn("ability", ability))


def _sweep_by_shuffle(observations: DataFrame, levels: DataFrame) -> DataFrame:
    """Run one sweep for any catalogue size, with aggregations and joins that can split hot keys."""
    abilities = (
        lookup(observations, levels, ["cod_disc"])
        .groupBy("id_aluno")
        .agg((F.sum(_grade_residual()) / (count("*") + 1)).alias("ability"))
    )
    return materialize(
        _estimate_course_levels(lookup(observations, abilities, ["id_aluno"]))
    )


def _grade_residual() -> Column:
    return col("grade") - col("level")


def _estimate_course_levels(df: DataFrame) -> DataFrame:
    return df.groupBy("cod_disc").agg(avg(col("grade") - col("ability")).alias("level"))
