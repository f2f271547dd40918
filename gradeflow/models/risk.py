"""Predict an enrolment's probability of failure from its first exam and first assignment."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    greatest,
    isnull,
    least,
    lit,
    rint,
    when,
)

from gradeflow.models.crossfit import FOLDS, linear_term, with_course_effect, with_fold
from gradeflow.operators.scoring import join_assessments, aggregate_section_grades
from gradeflow.schemas import FAILED, FAILED_FOR_ABSENCE, PASSED, SECTION_KEY
from gradeflow.scheme import DEFAULT_SCHEME, GradingScheme
from gradeflow.sources.workspace import materialize

_FEATURES = ("intercept", "p1_level", "p1_missing", "t1_level", "t1_missing")

# Number of grade discretization steps; limits training to FOLDS * (_STEPS + 2) ** 2 cells.
_STEPS = 20
_RIDGE = 0.5
_COURSE_SHRINKAGE = 8.0
_NEWTON_STEPS = 25


def failure_risk(
    sections: DataFrame, assessments: DataFrame, scheme: GradingScheme = DEFAULT_SCHEME
) -> DataFrame:
    """Return every coded enrolment with its failure ``risk`` and, if known, its ``failed`` label.

    The risk comes from a cross-fitted logistic regression on the two grades, trained on completed
    enrolments and adjusted for the course's observed versus expected failures.
    """
    status = col("situacao")
    failed = when(status.isin(FAILED, FAILED_FOR_ABSENCE), True).when(
        status == PASSED, False
    )
    graded = join_assessments(
        sections, aggregate_section_grades(assessments, ["P1", "T1"])
    )
    enrolments = materialize(
        graded.select(*SECTION_KEY, "cod_disc", "p1", "t1", failed.alias("failed"))
    )
    features = {"intercept": lit(1.0)}
    for name in ("p1", "t1"):
        features[f"{name}_level"] = _discretize_grade(col(name), scheme)
        features[f"{name}_missing"] = isnull(name).cast("double")
    features_df = with_fold(enrolments).withColumns(features)
    training_df = features_df.filter(col("failed").isNotNull())
    coefficients = _fit(training_df)

    def residual_and_weight(fold_col: str) -> tuple[Column, Column]:
        risk = _logistic(linear_term(_FEATURES, coefficients, fold_col))
        return col("failed").cast("double") - risk, risk * (1 - risk)

    scored = with_course_effect(
        features_df, training_df, residual_and_weight, _COURSE_SHRINKAGE
    )
    risk = _logistic(linear_term(_FEATURES, coefficients) + col("course_effect"))
    return scored.select(*enrolments.columns, risk.alias("risk"))


def _discretize_grade(grade: Column, scheme: GradingScheme) -> Column:
    """Clip a grade to the scale, discretize it and rescale it to [-2, 2]; null becomes 0."""
    normalized = grade.cast("double") / float(scheme.top_grade)
    bin_index = rint(least(greatest(normalized, lit(0.0)), lit(1.0)) * _STEPS)
    return when(grade.isNull(), 0.0).otherwise(bin_index * (4 / _STEPS) - 2)


def _logistic(value: Column) -> Column:
    return 1 / (1 + exp(-value))


def _fit(training_df: DataFrame) -> np.ndarray:
    """Fit each fold's coefficients with Newton's method on the counts per feature combination."""
    cells = training_df.groupBy("fold", *_FEATURES).agg(count("*"), count_if("failed"))
    table = np.array(sorted(cells.collect()), dtype=float).reshape(
        -1, len(cells.columns)
    )
    penalty = _RIDGE * np.eye(len(_FEATURES))
    coefficients = np.zeros((FOLDS, len(_FEATURES)))
    for fold, weights in enumerate(coefficients):
        train = table[table[:, 0] != fold]
        features = train[:, 1:-2]
        counts = train[:, -2]
        failures = train[:, -1]
        for _ in range(_NEWTON_STEPS):
            risk = 1 / (1 + np.exp(-features @ weights))
            gradient = features.T @ (failures - counts * risk) - penalty @ weights
            neg_hessian = (
                features.T * (counts * risk * (1 - risk))
            ) @ features + penalty
            step = np.linalg.solve(neg_hessian, gradient)
            weights += step / max(1.0, np.abs(step).max())
    return coefficients
