"""Per-student performance summaries and the grades required to pass."""

from collections.abc import Iterator, Sequence
from datetime import date
from decimal import ROUND_CEILING, Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnull,
    least,
    lit,
    rint,
    struct,
    try_divide,
    when,
)

from gradeflow.functions.dates import parse_date
from gradeflow.functions.grading import (
    effective_grade,
    grade_literal,
    is_passing,
    points_missing,
    round_score,
    weight_of,
)
from gradeflow.functions.numbers import exact_mean, total
from gradeflow.operators.scoring import (
    Gradebook,
    join_assessments,
    merge_sections,
    score_courses,
    aggregate_section_grades,
)
from gradeflow.operators.sequences import number_rows
from gradeflow.schemas import COURSE_KEY, GRADE, STUDENT_KEY, WEIGHT
from gradeflow.scheme import GradingScheme, grade_column, weight_column


def student_summary(gradebook: Gradebook) -> DataFrame:
    """Summarize each student's passed and at-risk courses, mean score and gap to the pass mark."""
    score = col("score")
    passes = is_passing(score, gradebook.scheme)
    gap = when(passes, 0).otherwise(points_missing(score, gradebook.scheme))
    return (
        gradebook.scores()
        .groupBy(*STUDENT_KEY)
        .agg(
            count("*").alias("courses"),
            count_if(passes).alias("passed"),
            count_if(~passes).alias("at_risk"),
            exact_mean(score).alias("mean_score"),
            F.sum(gap).cast("double").alias("total_gap"),
            F.max(gap).cast("double").alias("largest_gap"),
        )
    )


def rank_deficits(gradebook: Gradebook, k: int | None = None) -> DataFrame:
    """Rank each student's failing courses, largest gap first, keeping the top ``k`` if given."""
    failing_df = _get_failing_courses(gradebook).select(
        *COURSE_KEY, "score", isnull("disciplina").alias("unnamed")
    )
    sort_cols = ["score", "cod_disc", "unnamed", "disciplina"]
    ranked_df = number_rows(
        failing_df, STUDENT_KEY, sort_cols, sized_by=gradebook.sections
    )
    if k is not None:
        ranked_df = ranked_df.filter(col("position") <= k)
    return ranked_df.select(
        *STUDENT_KEY,
        col("position").cast("int").alias("priority"),
        "cod_disc",
        "disciplina",
        col("score").cast("double").alias("nota_final_ponderada"),
        points_missing(col("score"), gradebook.scheme).cast("double").alias("gap"),
    )


def required_grade(gradebook: Gradebook) -> DataFrame:
    """Compute the average grade required on pending components to pass each failing course."""
    return with_outlook(_get_failing_courses(gradebook), gradebook.scheme).select(
        *COURSE_KEY,
        col("score").cast("double").alias("nota_final_ponderada"),
        col("pending_weight").cast("double"),
        "needed",
        "outlook",
    )


def with_outlook(scores_df: DataFrame, scheme: GradingScheme) -> DataFrame:
    """Add ``pending_weight``, the average grade ``needed`` and, for failing courses, ``outlook``.

    A component is pending if it has a positive weight and neither it nor its make-up is graded.
    The outlook is ``closed`` if nothing is pending, otherwise ``reachable`` or ``out_of_reach``.
    """

    def weight_if_pending(label: str) -> Column:
        grade = coalesce(
            grade_column(label), grade_column(scheme.makeups.get(label, label))
        )
        weight = col(weight_column(label))
        return when(grade.isNull() & (weight > 0), weight).otherwise(
            lit(0).cast(WEIGHT)
        )

    pending_weight = col("pending_weight")
    gap = grade_literal(scheme.pass_mark) - col("raw_score")
    required_avg = try_divide(gap.cast("double"), pending_weight.cast("double"))
    outlook = (
        when(pending_weight == 0, "closed")
        .when(gap <= pending_weight * grade_literal(scheme.top_grade), "reachable")
        .otherwise("out_of_reach")
    )
    with_pending_df = scores_df.withColumn(
        "pending_weight", total(map(weight_if_pending, scheme.components))
    )
    return with_pending_df.withColumns({"needed": required_avg, "outlook": outlook})


def required_makeup_grade(
    gradebook: Gradebook, step: Decimal = Decimal("0.1")
) -> DataFrame:
    """Compute the minimum grade on each untaken make-up exam required to pass a failing course.

    Candidate grades are multiples of ``step``; ``needed`` is null if none within the scale passes.
    """
    scheme = gradebook.scheme
    if not scheme.makeups:
        raise ValueError("the scheme has no make-up exams")
    num_slots = max(len(scheme.exams_of(makeup)) for makeup in scheme.makeup_labels)
    exams = [(col(f"grade_{slot}"), col(f"weight_{slot}")) for slot in range(num_slots)]
    makeup_options = array(
        *(_makeup_option(makeup, scheme, num_slots) for makeup in scheme.makeup_labels)
    )
    makeups_df = _get_failing_courses(gradebook).select(
        *COURSE_KEY, "score", "raw_score", inline(makeup_options)
    )

    def score_with_makeup(grade: Column) -> Column:
        score_gain = total(
            weight * (greatest(grade, exam_grade) - exam_grade)
            for exam_grade, weight in exams
        )
        return round_score(col("raw_score") + score_gain)

    candidates = {
        f"try_{n}": grade
        for n, grade in enumerate(_generate_candidate_grades(exams, scheme, step))
    }
    passing_grades = [
        when(is_passing(score_with_makeup(col(name)), scheme), col(name))
        for name in candidates
    ]
    return (
        makeups_df.filter("is_open")
        .withColumns(candidates)
        .select(
            *COURSE_KEY,
            col("score").cast("double").alias("nota_final_ponderada"),
            "makeup",
            least(*passing_grades).cast("double").alias("needed"),
            score_with_makeup(grade_literal(scheme.top_grade))
            .cast("double")
            .alias("score_with_ten"),
        )
    )


def recovery_plan(gradebook: Gradebook, start_date: date) -> DataFrame:
    """List each student's ungraded assessments in failing courses, due on or after ``start_date``.

    Steps are numbered by due date and then by descending ``points``, the amount that the maximum
    grade would add to the score.
    """
    scheme = gradebook.scheme
    due_date_cols = [f"due_{label}" for label in scheme.components]
    max_weights = [
        F.max(name).alias(name) for name in map(weight_column, scheme.components)
    ]
    open_courses_df = _with_due_dates(gradebook, start_date).filter(
        coalesce(*due_date_cols).isNotNull()
    )
    failing_df = (
        score_courses(open_courses_df, gradebook.weights, scheme)
        .groupBy(*COURSE_KEY, *due_date_cols)
        .agg(F.max("score").alias("score"), *max_weights)
        .filter(~is_passing(col("score"), scheme))
    )
    assessments = [
        struct(
            lit(label).alias("prova"),
            col(f"due_{label}").alias("due"),
            (weight_of(label) * grade_literal(scheme.top_grade))
            .cast("double")
            .alias("points"),
        )
        for label in scheme.components
    ]
    steps_df = (
        failing_df.select(*COURSE_KEY, inline(array(*assessments)))
        .filter(col("due").isNotNull())
        .withColumns({"fewer_points": -col("points"), "unnamed": isnull("disciplina")})
    )
    sort_cols = ["due", "fewer_points", "cod_disc", "unnamed", "disciplina", "prova"]
    step_no = col("position").cast("int").alias("step_no")
    return number_rows(
        steps_df, STUDENT_KEY, sort_cols, sized_by=gradebook.sections
    ).select(*STUDENT_KEY, step_no, "cod_disc", "disciplina", "prova", "due", "points")


def _get_failing_courses(gradebook: Gradebook) -> DataFrame:
    return gradebook.scores().filter(~is_passing(col("score"), gradebook.scheme))


def _makeup_option(makeup: str, scheme: GradingScheme, num_slots: int) -> Column:
    """Build a struct of a make-up's exam grades and weights, zero-padded to ``num_slots``."""
    exams = [
        (effective_grade(exam, scheme), weight_of(exam))
        for exam in scheme.exams_of(makeup)
    ]
    exams += [(grade_literal(0), lit(0).cast(WEIGHT))] * (num_slots - len(exams))
    has_positive_weight = array_max(array(*(weight for _, weight in exams))) > 0
    return struct(
        lit(makeup).alias("makeup"),
        (isnull(grade_column(makeup)) & has_positive_weight).alias("is_open"),
        *(grade.alias(f"grade_{slot}") for slot, (grade, _) in enumerate(exams)),
        *(weight.alias(f"weight_{slot}") for slot, (_, weight) in enumerate(exams)),
    )


def _generate_candidate_grades(
    exams: Sequence[tuple[Column, Column]], scheme: GradingScheme, step: Decimal
) -> Iterator[Column]:
    """Yield the candidates for the minimum passing make-up grade.

    The score is piecewise linear in the make-up grade, with a breakpoint at each exam grade it
    can replace. The minimum must therefore lie where one of the segments crosses the pass mark.
    Two candidates are generated per crossing to allow for floating-point error.
    """
    min_passing_score = scheme.pass_mark.quantize(
        Decimal("0.01"), ROUND_CEILING
    ) - Decimal("0.005")
    gap = (grade_literal(min_passing_score) - col("raw_score")).cast("double")
    for breakpoint_grade, _ in exams:
        segment_terms = [
            (grade, when(grade <= breakpoint_grade, w.cast("double")).otherwise(0))
            for grade, w in exams
        ]
        slope = total(weight for _, weight in segment_terms)
        crossing = try_divide(
            gap + total(weight * grade for grade, weight in segment_terms), slope
        )
        for offset in (0, 1):
            num_steps = rint(crossing / float(step)) + offset
            valid_steps = when(
                num_steps.between(0, int(scheme.top_grade / step)),
                num_steps.cast("int"),
            )
            yield (valid_steps * lit(step)).cast(GRADE)


def _with_due_dates(gradebook: Gradebook, start_date: date) -> DataFrame:
    """Return pivoted courses with ``due_<label>``, the next due date of each ungraded component."""
    labels = gradebook.scheme.labels
    components = gradebook.scheme.components
    day = col("day")
    dated_df = gradebook.assessments.withColumn("day", parse_date(col("data_prova")))
    section_aggs = [
        F.min(when((col("prova") == label) & (day >= start_date), day)).alias(
            f"due_{label}"
        )
        for label in components
    ]
    course_aggs = [
        when(F.max(grade_column(label)).isNull(), F.min(f"due_{label}")).alias(
            f"due_{label}"
        )
        for label in components
    ]
    section_grades_df = join_assessments(
        gradebook.sections,
        aggregate_section_grades(dated_df, labels, also=section_aggs),
    )
    return merge_sections(section_grades_df, labels, also=course_aggs)
