"""Compute a score per student and course from sections, assessments and weights.

Assessments are aggregated to one row per section before any join. The aggregation combines
map-side, and joins see each key only once, regardless of how many duplicates are stored.

``by`` lists the columns that identify whose grades are scored and defaults to the student key.
Pass ``by=()`` for single-student tables that have no such column.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from gradeflow.functions.grading import round_score, weighted_score
from gradeflow.operators.joins import lookup, semi_join
from gradeflow.schemas import STUDENT_KEY
from gradeflow.scheme import DEFAULT_SCHEME, GradingScheme, grade_column
from gradeflow.sources.tables import TableSource


def filter_coded_sections(sections: DataFrame) -> DataFrame:
    """Keep sections with a non-null course code. An empty string is a valid code."""
    return sections.filter(col("cod_disc").isNotNull())


def aggregate_section_grades(
    assessments: DataFrame,
    labels: Sequence[str],
    by: Sequence[str] = STUDENT_KEY,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Return each section's highest grade per exact label, plus the aggregates in ``also``."""
    label = col("prova")
    grade = col("nota_obtida")
    max_grades = [
        F.max(when(label == name, grade)).alias(grade_column(name)) for name in labels
    ]
    return (
        assessments.filter(label.isin(*labels))
        .groupBy(*by, "id_turma_disc")
        .agg(*max_grades, *also)
    )


def join_assessments(
    sections: DataFrame, grades: DataFrame, by: Sequence[str] = STUDENT_KEY
) -> DataFrame:
    """Left join sections that have a course code to the output of `aggregate_section_grades`.

    Sections with a null id accumulate across loads and never match, so they bypass the join.
    """
    coded_sections = filter_coded_sections(sections)
    has_id = col("id_turma_disc").isNotNull()
    graded_sections = coded_sections.filter(has_id).join(
        grades, [*by, "id_turma_disc"], "left"
    )
    return graded_sections.unionByName(
        coded_sections.filter(~has_id), allowMissingColumns=True
    )


def merge_sections(
    graded_sections: DataFrame,
    labels: Sequence[str],
    by: Sequence[str] = STUDENT_KEY,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate sections by course code and name, taking the highest grade per label."""
    max_grades = [
        F.max(grade_column(label)).alias(grade_column(label)) for label in labels
    ]
    return graded_sections.groupBy(*by, "cod_disc", "disciplina").agg(
        count("*").alias("sections"), *max_grades, *also
    )


def pivot_grades(
    sections: DataFrame,
    assessments: DataFrame,
    labels: Sequence[str] = DEFAULT_SCHEME.labels,
    by: Sequence[str] = STUDENT_KEY,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Pivot to one row per course code and name, with a column for each label's highest grade.

    Courses without grades are kept; grades without a section are dropped. ``also`` adds aggregates
    over the course's sections.
    """
    grades = aggregate_section_grades(
        assessments.filter(col("nota_obtida").isNotNull()), labels, by
    )
    return merge_sections(join_assessments(sections, grades, by), labels, by, also)


def join_weights(courses: DataFrame, weights: DataFrame) -> DataFrame:
    """Left join courses to weights on course code, giving one row per matching weights row.

    The weights are broadcast if they are within the size threshold. Otherwise they are shuffled,
    and the skewed partitions of popular courses are split.
    """
    return lookup(courses, weights, ["cod_disc"], "left")


def score_courses(
    courses: DataFrame, weights: DataFrame, scheme: GradingScheme = DEFAULT_SCHEME
) -> DataFrame:
    """Add the weights, the exact ``raw_score`` and the rounded ``score`` to pivoted grades."""
    weighted_df = join_weights(courses, weights).withColumn(
        "raw_score", weighted_score(scheme)
    )
    return weighted_df.withColumn("score", round_score(col("raw_score")))


def get_best_scores(scores: DataFrame, group: Sequence[str]) -> DataFrame:
    """Return the highest ``score`` per group, as duplicate weights give a course several scores."""
    return scores.groupBy(*group).agg(F.max("score").alias("score"))


@dataclass(frozen=True)
class Gradebook:
    """The input tables and grading scheme that every report is computed from."""

    sections: DataFrame
    assessments: DataFrame
    weights: DataFrame
    scheme: GradingScheme = DEFAULT_SCHEME

    @classmethod
    def read(
        cls, source: TableSource, scheme: GradingScheme = DEFAULT_SCHEME
    ) -> Gradebook:
        """Read a gradebook from a store snapshot or a directory of tables."""
        return cls(
            source.read("materias"),
            source.read("avaliacoes"),
            source.read("pesos"),
            scheme,
        )

    def courses(self, by: Sequence[str] = STUDENT_KEY) -> DataFrame:
        """Return the pivoted grades for each course; see `pivot_grades`."""
        return pivot_grades(self.sections, self.assessments, self.scheme.labels, by)

    def scores(self, by: Sequence[str] = STUDENT_KEY) -> DataFrame:
        """Return the scored courses that make up the performance report; see `score_courses`."""
        return score_courses(self.courses(by), self.weights, self.scheme)

    def of_students(self, students: DataFrame) -> Gradebook:
        """Return a gradebook filtered to the students in ``students``."""
        return replace(
            self,
            sections=semi_join(self.sections, students, STUDENT_KEY),
            assessments=semi_join(self.assessments, students, STUDENT_KEY),
        )
