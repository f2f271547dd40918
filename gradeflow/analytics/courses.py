"""Course-level analytics across students.

The data can be heavily skewed towards one course, so these functions never sort a course's students
in a single task. Medians and ranks are derived from counts per distinct score, which have low
cardinality because scores are rounded to two decimal places.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    grouping_id,
    inline,
    lit,
    percentile_approx,
    row_number,
    sha2,
    struct,
    when,
)

from gradeflow.functions.grading import (
    grade_literal,
    is_passing,
    round_score,
    weighted_score,
)
from gradeflow.functions.numbers import exact_mean
from gradeflow.functions.text import loose_text
from gradeflow.operators.components import connected_components
from gradeflow.operators.joins import estimate_size_bytes, lookup
from gradeflow.operators.scoring import (
    Gradebook,
    get_best_scores,
    filter_coded_sections,
)
from gradeflow.schemas import SECTION_KEY
from gradeflow.scheme import DEFAULT_SCHEME, grade_column
from gradeflow.session import settings
from gradeflow.sources.workspace import (
    TASK_BYTES_CONF,
    materialize,
    materialize_with_scan_limit,
    get_task_bytes,
)

_MAX_PARTITIONS = 1 << 13


def course_results(gradebook: Gradebook) -> DataFrame:
    """Compute the student count, pass rate and min, mean, median and max score per course code."""
    score = col("score")
    frequency = col("copies")
    rank = col("rank")
    size = col("size")

    def score_at_rank(target_rank: Column) -> Column:
        return F.min(when(rank >= target_rank, score))

    median = (score_at_rank(size / 2) + score_at_rank((size + 1) / 2)) / 2
    pass_count = F.sum(
        when(is_passing(score, gradebook.scheme), frequency).otherwise(0)
    )
    score_counts = _score_counts(gradebook.scores())
    results = score_counts.groupBy("cod_disc").agg(
        F.sum(frequency).alias("report_rows"),
        pass_count.alias("passed"),
        (pass_count / F.sum(frequency)).alias("pass_rate"),
        F.min(score).cast("double").alias("lowest"),
        (F.sum(score * frequency).cast("double") / F.sum(frequency)).alias(
            "mean_score"
        ),
        median.cast("double").alias("median_score"),
        F.max(score).cast("double").alias("highest"),
    )
    return students_per_course(gradebook.sections).join(results, "cod_disc")


def students_per_course(sections: DataFrame) -> DataFrame:
    """Return the exact number of distinct ``students`` per course code."""
    student_count = count_distinct("id_aluno").alias("students")
    return filter_coded_sections(sections).groupBy("cod_disc").agg(student_count)


def course_standing(gradebook: Gradebook) -> DataFrame:
    """Rank students by their best score within each course; ties share a rank."""
    best_scores = get_best_scores(gradebook.scores(), ["cod_disc", "id_aluno"])
    rank, size = col("rank"), col("size")
    return lookup(
        best_scores, _score_counts(best_scores), ["cod_disc", "score"]
    ).select(
        "cod_disc",
        "id_aluno",
        col("score").cast("double"),
        size.alias("students"),
        (size - rank + 1).alias("place"),
        (rank / size).alias("share_at_or_below"),
    )


def pass_mark_sweep(gradebook: Gradebook, pass_marks: Sequence[Decimal]) -> DataFrame:
    """Compute each course's pass rate for every given pass mark in a single scan of the scores."""
    outcomes = [
        struct(
            lit(mark).alias("pass_mark"), count_if(col("score") >= mark).alias("passed")
        )
        for mark in pass_marks
    ]
    courses = (
        gradebook.scores()
        .groupBy("cod_disc")
        .agg(count("*").alias("report_rows"), array(*outcomes).alias("outcomes"))
    )
    return courses.select("cod_disc", "report_rows", inline("outcomes")).select(
        "cod_disc",
        "pass_mark",
        "report_rows",
        "passed",
        (col("passed") / col("report_rows")).alias("pass_rate"),
    )


def makeup_effect(gradebook: Gradebook) -> DataFrame:
    """Count, per course, the scores make-up exams improved and those they turned into passes."""
    scheme = gradebook.scheme
    zeroed_makeups = dict.fromkeys(scheme.makeup_labels, grade_literal(0))
    scores = gradebook.scores().withColumn(
        "unaided", round_score(weighted_score(scheme, zeroed_makeups))
    )
    score, baseline = col("score"), col("unaided")
    any_makeup = coalesce(*map(grade_column, scheme.makeup_labels), lit(None))
    return scores.groupBy("cod_disc").agg(
        count("*").alias("report_rows"),
        count(any_makeup).alias("sat"),
        count_if(score > baseline).alias("lifted"),
        count_if(is_passing(score, scheme) & ~is_passing(baseline, scheme)).alias(
            "rescued"
        ),
        F.sum(score - baseline).cast("double").alias("points_gained"),
    )


def review_sample(gradebook: Gradebook, size: int) -> DataFrame:
    """Deterministically sample ``size`` passing and ``size`` failing students per course.

    Candidates are ordered by a hash of the course code and student id. Each task emits only its
    first ``size`` rows per stratum.
    """
    strata = ["cod_disc", "passed"]
    candidates = get_best_scores(
        gradebook.scores(), ["cod_disc", "id_aluno"]
    ).withColumn("passed", is_passing(col("score"), gradebook.scheme))
    sort_hash = sha2(concat_ws(":", "cod_disc", col("id_aluno").cast("string")), 256)
    sample_rank = row_number().over(Window.partitionBy(*strata).orderBy(sort_hash))
    sampled = candidates.withColumn("draw_no", sample_rank).filter(
        col("draw_no") <= size
    )
    stratum_counts = candidates.groupBy(*strata).agg(count("*").alias("candidates"))
    return sampled.join(stratum_counts, strata).select(
        "cod_disc",
        "id_aluno",
        "passed",
        col("score").cast("double"),
        "draw_no",
        "candidates",
    )


def grade_rollup(sections: DataFrame, assessments: DataFrame) -> DataFrame:
    """Roll up grading progress and mean grade by course, class and label, with subtotals.

    ``depth`` is the number of columns a row is grouped by, which distinguishes a subtotal from a
    null class or label. Exact distinct student counts need aggregation state for nearly every row,
    so the totals are materialized eagerly, with bounded input per task and without broadcasting
    the sections.
    """
    spark = assessments.sparkSession
    levels = ["cod_disc", "cod_turma", "prova"]
    classes = filter_coded_sections(sections).select(
        *SECTION_KEY, "cod_disc", "cod_turma"
    )
    totals = (
        lookup(assessments, classes, SECTION_KEY)
        .rollup(*levels)
        .agg(
            (len(levels) - bit_count(grouping_id())).alias("depth"),
            count("*").alias("assessments"),
            count("nota_obtida").alias("graded"),
            count_distinct("id_aluno").alias("students"),
            exact_mean("nota_obtida").alias("mean_grade"),
        )
    )
    # Rollup expands each row once per depth, and a shuffled row is about 8x its stored size.
    target_bytes = max(get_task_bytes(spark) // (len(levels) + 1), 1)
    default_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    required_partitions = min(
        8 * estimate_size_bytes(assessments) // target_bytes, _MAX_PARTITIONS
    )
    conf_overrides = {
        TASK_BYTES_CONF: target_bytes,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": target_bytes,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": max(
            default_partitions, required_partitions
        ),
    }
    with settings(spark, conf_overrides):
        totals = materialize_with_scan_limit(totals)
    return totals.select(
        "depth", *levels, "assessments", "graded", "students", "mean_grade"
    )


def grade_quantiles(
    courses: DataFrame,
    labels: Sequence[str] = DEFAULT_SCHEME.labels,
    percentiles: Sequence[int] = (10, 50, 90),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles of pivoted grades per course and label using mergeable sketches."""
    probabilities = [percentile / 100 for percentile in percentiles]
    label_stats = [
        struct(
            lit(label).alias("prova"),
            count(grade_column(label)).alias("grades"),
            percentile_approx(
                col(grade_column(label)).cast("double"),
                probabilities,
                round(1 / rank_error),
            ).alias("quantiles"),
        )
        for label in labels
    ]
    return (
        courses.groupBy("cod_disc")
        .agg(array(*label_stats).alias("spreads"))
        .select("cod_disc", inline("spreads"))
        .filter(col("grades") > 0)
        .withColumns(
            {
                f"q{percentile}": col("quantiles")[i]
                for i, percentile in enumerate(percentiles)
            }
        )
        .drop("quantiles")
    )


def group_related_courses(sections: DataFrame) -> DataFrame:
    """Group course codes transitively linked by shared names, as after name or code changes.

    Each code is linked only to the minimum code for each of its names, so a common name adds
    one edge per code rather than one per pair.
    """
    coded_sections = sections.filter(col("cod_disc") != "")
    raw_names = coded_sections.select("cod_disc", "disciplina").distinct()
    names = materialize(
        raw_names.select("cod_disc", loose_text(col("disciplina")).alias("name"))
    )
    non_null_names = names.filter(col("name").isNotNull())
    min_codes = non_null_names.groupBy("name").agg(F.min("cod_disc").alias("anchor"))
    edges = (
        lookup(non_null_names, min_codes, ["name"])
        .select("cod_disc", "anchor")
        .toDF("a", "b")
    )
    components = connected_components(edges).withColumnRenamed("node", "cod_disc")
    code_components = materialize(
        names.select("cod_disc")
        .distinct()
        .join(components, "cod_disc", "left")
        .withColumn("component", coalesce("component", "cod_disc"))
    )
    component_stats = code_components.groupBy("component").agg(
        F.min("cod_disc").alias("family"), count("*").alias("family_codes")
    )
    student_counts = (
        lookup(coded_sections, code_components, ["cod_disc"])
        .groupBy("component")
        .agg(count_distinct("id_aluno").alias("family_students"))
    )
    return lookup(
        code_components,
        component_stats.join(student_counts, "component"),
        ["component"],
    ).drop("component")


def _score_counts(scores: DataFrame) -> DataFrame:
    """Count ``copies`` per course and score, with cumulative ``rank`` and course ``size``."""
    course_window = Window.partitionBy("cod_disc")
    counts = scores.groupBy("cod_disc", "score").agg(count("*").alias("copies"))
    return counts.withColumns(
        {
            "rank": F.sum("copies").over(course_window.orderBy("score")),
            "size": F.sum("copies").over(course_window),
        }
    )
