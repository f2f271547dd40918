"""What-if analysis: preview how a change would affect scores before persisting it."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, expr, lit, struct, when

from gradeflow.functions.grading import grade_literal, is_passing, zero_if_null
from gradeflow.functions.numbers import exact_mean
from gradeflow.functions.text import bare_label
from gradeflow.operators.joins import lookup
from gradeflow.operators.scoring import (
    Gradebook,
    join_assessments,
    score_courses,
    aggregate_section_grades,
)
from gradeflow.operators.upsert import get_latest_overrides
from gradeflow.schemas import ASSESSMENT_KEY, COURSE_KEY, GRADE, SCORE, STUDENT_KEY
from gradeflow.scheme import grade_column
from gradeflow.sources.workspace import materialize


def override_impact(gradebook: Gradebook, overrides_df: DataFrame) -> DataFrame:
    """Return the `score_changes` from applying the overrides, scoring only affected students."""
    grade_cols = [*ASSESSMENT_KEY, "nota_obtida"]
    updates_df = materialize(get_latest_overrides(overrides_df).select(*grade_cols))
    updates_df = updates_df.withColumn("is_after", lit(True))
    affected_gradebook = gradebook.of_students(updates_df)
    stored_df = _duplicate_as_before_after(
        affected_gradebook.assessments.select(*grade_cols)
    )
    unchanged_df = lookup(stored_df, updates_df, [*ASSESSMENT_KEY, "is_after"], "anti")
    return score_changes(
        replace(affected_gradebook, assessments=unchanged_df.unionByName(updates_df))
    )


def label_repair_impact(gradebook: Gradebook) -> DataFrame:
    """Return the `score_changes` from normalizing mistyped labels such as ``p1`` and ``P-1``."""
    label = col("prova")
    normalized_label = bare_label(col("prova"))
    is_mistyped = ~label.isin(*gradebook.scheme.labels) & normalized_label.isin(
        *gradebook.scheme.labels
    )
    return _compute_update_impact(gradebook, "prova", is_mistyped, normalized_label)


def rescaling_impact(gradebook: Gradebook) -> DataFrame:
    """Return the `score_changes` from converting grades to the school's scale.

    Scoring uses unscaled grades, so 35 out of 100 passes a course while 5 out of 5 does not.
    Grades outside their own scale are left unchanged.
    """
    grade = col("nota_obtida")
    source_max = col("valor_maximo")
    target_max = grade_literal(gradebook.scheme.top_grade)
    needs_rescaling = (
        (source_max > 0) & (source_max != target_max) & grade.between(0, source_max)
    )
    return _compute_update_impact(
        gradebook,
        "nota_obtida",
        needs_rescaling,
        (grade * target_max / source_max).cast(GRADE),
    )


def score_changes(gradebook: Gradebook) -> DataFrame:
    """Return the courses whose score changes, with the effect on their pass/fail status.

    The gradebook must hold the assessments from before and after the change, distinguished by
    ``is_after``. Both versions are pivoted and scored in a single pass.
    """
    scores_df = replace(
        gradebook, sections=_duplicate_as_before_after(gradebook.sections)
    ).scores([*STUDENT_KEY, "is_after"])
    before = col("score_before")
    after = col("score_after")
    passed_before = is_passing(before, gradebook.scheme)
    passes_after = is_passing(after, gradebook.scheme)
    effect = (
        when(passed_before == passes_after, "same_result")
        .when(passes_after, "now_passes")
        .otherwise("now_fails")
    )
    changed_df = _get_best_scores_before_after(scores_df).filter(before != after)
    return changed_df.select(
        *COURSE_KEY, before.cast("double"), after.cast("double"), effect.alias("effect")
    )


def weights_change_impact(gradebook: Gradebook, new_weights_df: DataFrame) -> DataFrame:
    """Compare each course's scores and pass counts under the stored and the new weights.

    The grades are pivoted once and matched to both sets of weights in a single join.
    """
    weights_df = _union_before_after(gradebook.weights, new_weights_df).distinct()
    results_df = _get_best_scores_before_after(
        score_courses(gradebook.courses(), weights_df, gradebook.scheme)
    )
    before = col("score_before")
    after = col("score_after")
    passed_before = is_passing(before, gradebook.scheme)
    passes_after = is_passing(after, gradebook.scheme)
    return results_df.groupBy("cod_disc").agg(
        count("*").alias("results"),
        count_if(before != after).alias("changed"),
        count_if(passes_after & ~passed_before).alias("now_pass"),
        count_if(passed_before & ~passes_after).alias("now_fail"),
        exact_mean(before).alias("mean_before"),
        exact_mean(after).alias("mean_after"),
    )


def merged_section_gain(gradebook: Gradebook) -> DataFrame:
    """Compare the reported score with the best section score for courses taken in several sections.

    The report uses each label's best grade across sections, so a student can pass the course
    without passing any individual section.
    """
    scheme = gradebook.scheme
    weights_df = gradebook.weights.distinct()
    sections_df = join_assessments(
        gradebook.sections,
        aggregate_section_grades(gradebook.assessments, scheme.labels),
    )
    courses_df = (
        score_courses(sections_df, weights_df, scheme)
        .groupBy(*COURSE_KEY)
        .agg(
            count("*").alias("section_scores"),
            F.max(struct("score", "id_turma_disc")).alias("best"),
            *(F.max(name).alias(name) for name in map(grade_column, scheme.labels)),
        )
        .filter(col("section_scores") > 1)
    )
    merged_df = (
        score_courses(courses_df, weights_df, scheme)
        .groupBy(*COURSE_KEY, "section_scores", "best")
        .agg(count("*").alias("weight_rows"), F.max("score").alias("merged_score"))
    )
    merged_score = col("merged_score")
    best_score = col("best.score")
    return merged_df.select(
        *COURSE_KEY,
        expr("section_scores div weight_rows").alias("sections"),
        merged_score.cast("double"),
        col("best.id_turma_disc").alias("best_section"),
        best_score.cast("double").alias("best_score"),
        (is_passing(merged_score, scheme) & ~is_passing(best_score, scheme)).alias(
            "passes_only_merged"
        ),
    ).filter(col("sections") > 1)


def _compute_update_impact(
    gradebook: Gradebook, col_name: str, condition: Column, new_value: Column
) -> DataFrame:
    """Return the `score_changes` from a conditional column update, for affected students only."""
    students_df = materialize(
        gradebook.assessments.filter(condition).select(*STUDENT_KEY).distinct()
    )
    affected_gradebook = gradebook.of_students(students_df)
    updated_col = when(col("is_after") & condition, new_value).otherwise(col(col_name))
    assessments_df = _duplicate_as_before_after(
        affected_gradebook.assessments
    ).withColumn(col_name, updated_col)
    return score_changes(replace(affected_gradebook, assessments=assessments_df))


def _duplicate_as_before_after(df: DataFrame) -> DataFrame:
    return df.withColumn("is_after", explode(lit([False, True])))


def _union_before_after(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    return before_df.withColumn("is_after", lit(False)).unionByName(
        after_df.withColumn("is_after", lit(True))
    )


def _get_best_scores_before_after(scores_df: DataFrame) -> DataFrame:
    """Return each course's maximum score before and after, or zero where it has no weights."""

    def max_score_where(condition: Column) -> Column:
        return zero_if_null(F.max(when(condition, col("score"))), SCORE)

    return scores_df.groupBy(*COURSE_KEY).agg(
        max_score_where(~col("is_after")).alias("score_before"),
        max_score_where(col("is_after")).alias("score_after"),
    )
