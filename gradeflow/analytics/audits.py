"""Data quality checks for unenforced store constraints and issues the reports do not surface."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)

from gradeflow.analytics.courses import students_per_course
from gradeflow.functions.grading import is_passing, zero_if_null
from gradeflow.functions.numbers import total
from gradeflow.functions.text import bare_label
from gradeflow.operators.joins import lookup, semi_join
from gradeflow.operators.scoring import Gradebook, pivot_grades, score_courses
from gradeflow.operators.upsert import has_complete_key, latest
from gradeflow.schemas import (
    ASSESSMENT_KEY,
    COURSE_KEY,
    FAILED,
    PASSED,
    SECTION_KEY,
    WEIGHT,
    WEIGHT_COLUMNS,
)
from gradeflow.scheme import DEFAULT_SCHEME, grade_column


def store_integrity(
    sections: DataFrame, assessments: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Count checked and failing rows for nine key, referential integrity and range checks."""
    section_lookup = sections.select(
        *SECTION_KEY, col("disciplina").alias("section_name"), lit(True).alias("found")
    )
    assessed_sections = (
        assessments.select(*SECTION_KEY).distinct().withColumn("found", lit(True))
    )
    key_counts = assessments.groupBy(*ASSESSMENT_KEY).agg(count("*").alias("copies"))
    alert_counts = alerts.groupBy(*SECTION_KEY).agg(count("*").alias("copies"))
    grade = col("nota_obtida")
    row_count = col("copies")
    not_found = isnull("found")
    check_results = [
        _count_check_failures(
            sections.join(assessed_sections, list(SECTION_KEY), "left"),
            {"no_code": isnull("cod_disc"), "no_assessments": not_found},
        ),
        _count_check_failures(
            lookup(assessments, section_lookup, SECTION_KEY, "left"),
            {
                "null_key": ~has_complete_key(ASSESSMENT_KEY),
                "orphan": isnotnull("id_turma_disc") & not_found,
                "negative_grade": grade < 0,
                "above_maximum": grade > col("valor_maximo"),
                "name_differs": col("disciplina") != col("section_name"),
            },
        ),
        _count_check_failures(
            key_counts,
            {"repeated_key": has_complete_key(ASSESSMENT_KEY) & (row_count > 1)},
            row_count,
        ),
        _count_check_failures(
            alert_counts.join(section_lookup, list(SECTION_KEY), "left"),
            {"orphan_alert": not_found},
            row_count,
        ),
    ]
    return reduce(DataFrame.unionByName, check_results)


def weights_audit(sections: DataFrame, weights: DataFrame) -> DataFrame:
    """Return the student count and first failing weight check, or ``ok``, per course code."""
    student_counts = students_per_course(sections)
    row_total = total(zero_if_null(col(name), WEIGHT) for name in WEIGHT_COLUMNS)
    weight_stats = (
        weights.filter(col("cod_disc").isNotNull())
        .groupBy("cod_disc")
        .agg(
            count("*").alias("weight_rows"),
            F.min(row_total).alias("lowest_total"),
            F.max(row_total).alias("highest_total"),
            F.min(least(*WEIGHT_COLUMNS)).alias("lowest_weight"),
        )
    )
    status = (
        when(col("weight_rows") == 0, "missing")
        .when(col("students") == 0, "unused")
        .when(col("weight_rows") > 1, "repeated")
        .when(col("lowest_weight") < 0, "negative")
        .when(col("lowest_total") != 1, "bad_total")
        .otherwise("ok")
    )
    course_stats = student_counts.join(weight_stats, "cod_disc", "full").fillna(
        0, ["students", "weight_rows"]
    )
    return course_stats.select(
        "cod_disc",
        "students",
        "weight_rows",
        col("lowest_total").cast("double"),
        col("highest_total").cast("double"),
        status.alias("verdict"),
    )


def override_audit(
    overrides: DataFrame, sections: DataFrame, assessments: DataFrame
) -> DataFrame:
    """Report how each override would change the stored grade, or why it would have no effect."""
    line_no = col("line_no")
    grade = col("nota_obtida")
    combined = overrides.select(*ASSESSMENT_KEY, "line_no").unionByName(
        semi_join(assessments, overrides, ASSESSMENT_KEY).select(
            *ASSESSMENT_KEY, "nota_obtida"
        ),
        allowMissingColumns=True,
    )
    key_summary = combined.groupBy(*ASSESSMENT_KEY).agg(
        F.max(line_no).alias("last_line"),
        bool_or(line_no.isNull()).alias("is_stored"),
        F.max(grade).alias("old_grade"),
    )
    enrolments = semi_join(sections, overrides, SECTION_KEY).select(
        *SECTION_KEY, lit(True).alias("is_enrolled")
    )
    old_grade = col("old_grade")
    effect = (
        when(~has_complete_key(ASSESSMENT_KEY), "keyless")
        .when(line_no < col("last_line"), "superseded")
        .when(isnull("is_enrolled"), "unknown_section")
        .when(~col("is_stored"), "inserts")
        .when(grade.eqNullSafe(old_grade), "same")
        .when(old_grade.isNull(), "fills")
        .when(grade.isNull(), "erases")
        .when(grade > old_grade, "raises")
        .otherwise("lowers")
    )
    enriched_overrides = lookup(overrides, key_summary, ASSESSMENT_KEY, "left")
    return lookup(enriched_overrides, enrolments, SECTION_KEY, "left").select(
        "line_no",
        *ASSESSMENT_KEY,
        "old_grade",
        grade.alias("new_grade"),
        effect.alias("effect"),
    )


def ignored_labels(
    assessments: DataFrame, scored_labels: Sequence[str] = DEFAULT_SCHEME.labels
) -> DataFrame:
    """Find labels excluded from scoring and suggest the intended label for likely typos."""
    normalized_label = bare_label(col("prova"))
    return (
        assessments.filter(~col("prova").isin(*scored_labels))
        .groupBy("prova")
        .agg(
            count("*").alias("assessments"),
            count("nota_obtida").alias("graded"),
            count_distinct("id_aluno").alias("students"),
        )
        .withColumn(
            "likely_label",
            when(normalized_label.isin(*scored_labels), normalized_label),
        )
    )


def missing_grades(
    sections: DataFrame,
    assessments: DataFrame,
    labels: Sequence[str] = DEFAULT_SCHEME.components,
) -> DataFrame:
    """Find students missing a grade that more than half of their section has received.

    ``listed`` is true if the assessment exists but is ungraded, and false if it is absent.
    """
    # Per student, section and label: true if graded, false if listed but ungraded, null if absent.
    grade_states = (
        assessments.filter(col("prova").isin(*labels))
        .groupBy(*SECTION_KEY)
        .agg(
            *(
                bool_or(when(col("prova") == label, isnotnull("nota_obtida"))).alias(
                    grade_column(label)
                )
                for label in labels
            )
        )
    )
    enrolments = (
        sections.select(*SECTION_KEY)
        .dropna()
        .join(grade_states, list(SECTION_KEY), "left")
    )
    section_counts = enrolments.groupBy("id_turma_disc").agg(
        count("*").alias("enrolled"),
        *(count_if(grade_column(label)).alias(f"graded_{label}") for label in labels),
    )
    label_structs = [
        struct(
            lit(label).alias("prova"),
            col(f"graded_{label}").alias("graded"),
            col(grade_column(label)).alias("state"),
        )
        for label in labels
    ]
    return (
        lookup(enrolments, section_counts, ["id_turma_disc"])
        .select(*SECTION_KEY, "enrolled", inline(array(*label_structs)))
        .filter((col("graded") * 2 > col("enrolled")) & ~col("state").eqNullSafe(True))
        .select(
            *SECTION_KEY,
            "prova",
            "enrolled",
            "graded",
            isnotnull("state").alias("listed"),
        )
    )


def outcome_mismatches(gradebook: Gradebook) -> DataFrame:
    """Find courses whose computed score contradicts the registrar's official outcome.

    A course is officially passed if any of its sections is passed, and failed if all are failed on
    grades. Courses with any other status are excluded.
    """
    status = col("situacao")
    official_outcome = when(bool_or(status == PASSED), PASSED).when(
        bool_and(status.eqNullSafe(FAILED)), FAILED
    )
    courses = pivot_grades(
        gradebook.sections,
        gradebook.assessments,
        gradebook.scheme.labels,
        also=[official_outcome.alias("official")],
    )
    weights = gradebook.weights.withColumn("weighted", lit(True))
    return (
        score_courses(courses.filter(isnotnull("official")), weights, gradebook.scheme)
        .groupBy(*COURSE_KEY, "official")
        .agg(
            F.max("score").alias("score"), (count("weighted") > 0).alias("has_weights")
        )
        .filter(
            is_passing(col("score"), gradebook.scheme) != (col("official") == PASSED)
        )
        .withColumn("score", col("score").cast("double"))
    )


def alert_reconciliation(alerts: DataFrame, assessments: DataFrame) -> DataFrame:
    """Return each assessment's latest alert if its grade no longer matches a stored grade."""
    join_key = [*SECTION_KEY, "cod_prova"]
    latest_alerts = latest(
        alerts.filter(has_complete_key([*join_key, "nota_nova"])),
        join_key,
        ["id_alerta"],
    )
    stored_grades = assessments.select(
        *join_key, "nota_obtida", lit(True).alias("found")
    )
    finding = (
        when(count("found") == 0, "no_assessment")
        .when(count("nota_obtida") == 0, "withdrawn")
        .when(count_if(col("nota_obtida") == col("nota_nova")) == 0, "changed")
    )
    return (
        lookup(stored_grades, latest_alerts, join_key)
        .unionByName(latest_alerts, allowMissingColumns=True)
        .groupBy("id_alerta", *join_key, "nota_nova")
        .agg(F.max("nota_obtida").alias("stored_grade"), finding.alias("finding"))
        .filter(isnotnull("finding"))
    )


def _count_check_failures(
    df: DataFrame, checks: Mapping[str, Column], size: Column | None = None
) -> DataFrame:
    """Count checked and failing rows per check, weighting each row by ``size`` (default 1)."""

    def weighted_count(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, 1 if size is None else size)), lit(0))

    results = [
        struct(
            lit(name).alias("check_name"),
            weighted_count(lit(True)).alias("checked"),
            weighted_count(failure_condition).alias("failing"),
        )
        for name, failure_condition in checks.items()
    ]
    return df.agg(array(*results).alias("results")).select(inline("results"))
