"""Forecast the second exam grade from early grades."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit

from gradeflow.functions.grading import null_if_out_of_range
from gradeflow.functions.numbers import exact_mean
from gradeflow.models.crossfit import FOLDS, linear_term, with_course_effect, with_fold
from gradeflow.operators.joins import lookup
from gradeflow.schemas import COURSE_KEY, STUDENT_KEY
from gradeflow.scheme import DEFAULT_SCHEME, GradingScheme
from gradeflow.sources.workspace import materialize

# All but the first two features are differences from the first exam grade, so shrinking their
# coefficients towards zero leaves a simple linear regression of the second exam on the first.
_FEATURES = ("intercept", "exam", "assignment", "usual_exam", "usual_assignment")
_RIDGE = np.diag([1e-6, 1e-6, 10.0, 10.0, 10.0])
_COURSE_SHRINKAGE = 20.0


def grade_forecast(
    courses: DataFrame, scheme: GradingScheme = DEFAULT_SCHEME
) -> DataFrame:
    """Return the ``forecast`` and any ``actual`` second exam for pivoted courses with a first exam.

    The forecast is a cross-fitted linear regression on the course's first exam and assignment
    and on the student's means of those over all courses, plus a course effect. Out-of-range
    grades are treated as missing.
    """
    grades = materialize(
        courses.select(
            *COURSE_KEY,
            null_if_out_of_range(col("p1"), scheme).alias("p1"),
            null_if_out_of_range(col("t1"), scheme).alias("t1"),
            null_if_out_of_range(col("p2"), scheme).alias("actual"),
        ).filter(col("p1").isNotNull())
    )
    student_means = grades.groupBy(*STUDENT_KEY).agg(
        exact_mean("p1").alias("mean_p1"), exact_mean("t1").alias("mean_t1")
    )
    exam = col("p1").cast("double")

    def diff_from_exam(name: str) -> Column:
        return coalesce(col(name).cast("double") - exam, lit(0.0))

    feature_cols = [
        lit(1.0),
        exam,
        diff_from_exam("t1"),
        diff_from_exam("mean_p1"),
        diff_from_exam("mean_t1"),
    ]
    features_df = with_fold(lookup(grades, student_means, STUDENT_KEY)).withColumns(
        dict(zip(_FEATURES, feature_cols, strict=True))
    )
    training_df = features_df.filter(col("actual").isNotNull())
    coefficients = _fit(training_df)

    def residual_and_weight(fold_col: str) -> tuple[Column, Column]:
        return col("actual") - linear_term(_FEATURES, coefficients, fold_col), lit(1.0)

    estimate = linear_term(_FEATURES, coefficients) + col("course_effect")
    forecast = least(greatest(estimate, lit(0.0)), lit(float(scheme.top_grade)))
    return with_course_effect(
        features_df, training_df, residual_and_weight, _COURSE_SHRINKAGE
    ).select(*COURSE_KEY, "p1", "actual", forecast.alias("forecast"))


def _fit(training_df: DataFrame) -> np.ndarray:
    """Fit each fold's ridge regression coefficients from per-fold Gram matrices.

    With no training data, the forecast falls back to the first exam grade.
    """
    columns = [col(name).cast("double") for name in (*_FEATURES, "actual")]
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    sums = training_df.groupBy("fold").agg(
        *(F.sum(columns[i] * columns[j]) for i, j in pairs)
    )
    fold_grams = np.zeros((FOLDS, len(columns), len(columns)))
    row_idx, col_idx = np.transpose(pairs)
    for fold, *values in sums.collect():
        fold_grams[fold, row_idx, col_idx] = fold_grams[fold, col_idx, row_idx] = values

    prior = np.array([name == "exam" for name in _FEATURES], dtype=float)
    training_grams = [
        np.delete(fold_grams, fold, axis=0).sum(axis=0) for fold in range(FOLDS)
    ]
    return np.array(
        [
            np.linalg.solve(g[:-1, :-1] + _RIDGE, g[:-1, -1] + _RIDGE @ prior)
            for g in training_grams
        ]
    )
