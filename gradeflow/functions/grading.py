"""Course score calculations using exact decimal arithmetic."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, replace, when
from pyspark.sql.types import DecimalType

from gradeflow.functions.numbers import short_text, total
from gradeflow.schemas import GRADE, SCORE, WEIGHT
from gradeflow.scheme import GradingScheme, grade_column, weight_column


def grade_literal(value: Decimal | int) -> Column:
    """Create a literal of the grade type, such as the pass mark."""
    return lit(str(value)).cast(GRADE)


def zero_if_null(value: Column, kind: DecimalType = GRADE) -> Column:
    """Replace a null grade or weight with zero."""
    return coalesce(value, lit(0).cast(kind))


def null_if_out_of_range(grade: Column, scheme: GradingScheme) -> Column:
    """Return the grade if it is between zero and the maximum grade, otherwise null."""
    return when(grade.between(0, grade_literal(scheme.top_grade)), grade)


def apply_makeup_grade(exam: Column, makeup: Column) -> Column:
    """Return the higher of the exam and make-up grades, treating null as zero."""
    return greatest(zero_if_null(exam), zero_if_null(makeup))


def weight_of(label: str) -> Column:
    """Return a component's weight, or zero if the course does not define one."""
    return zero_if_null(col(weight_column(label)), WEIGHT)


def effective_grade(
    label: str,
    scheme: GradingScheme,
    makeup_overrides: Mapping[str, Column] | None = None,
) -> Column:
    """Return the component grade used for scoring, after applying any make-up.

    ``makeup_overrides`` maps make-up labels to grades that replace the recorded ones.
    """
    grade = col(grade_column(label))
    makeup = scheme.makeups.get(label)
    if makeup is None:
        return zero_if_null(grade)
    return apply_makeup_grade(
        grade, (makeup_overrides or {}).get(makeup, col(grade_column(makeup)))
    )


def weighted_score(
    scheme: GradingScheme, makeup_overrides: Mapping[str, Column] | None = None
) -> Column:
    """Compute the weighted sum of component grades to date, without rescaling or capping."""
    return total(
        effective_grade(label, scheme, makeup_overrides) * weight_of(label)
        for label in scheme.components
    )


def round_score(raw_score: Column) -> Column:
    """Round to two decimal places, with ties rounded away from zero."""
    return F.round(raw_score, SCORE.scale).cast(SCORE)


def is_passing(score: Column, scheme: GradingScheme) -> Column:
    """Check whether a rounded score meets the pass mark."""
    return score >= grade_literal(scheme.pass_mark)


def points_missing(score: Column, scheme: GradingScheme) -> Column:
    """Return the rounded difference between the pass mark and a score.

    Results for raw and rounded scores can differ by 0.01: with a pass mark of 6, 4.125 gives
    1.88 while 4.13 gives 1.87.
    """
    return round_score(grade_literal(scheme.pass_mark) - score)


def status_text(score: Column, gap: Column, scheme: GradingScheme) -> Column:
    """Return the scheme's pass message, or its fail message formatted with the points missing."""
    fail_message = replace(lit(scheme.fail_text), lit("{gap}"), short_text(gap))
    return when(is_passing(score, scheme), scheme.pass_text).otherwise(fail_message)
