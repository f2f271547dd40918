"""Tests comparing sketches and models against exact results and simple baselines."""

from collections import defaultdict
from statistics import fmean

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from gradeflow.analytics.courses import grade_quantiles
from gradeflow.models.difficulty import course_difficulty
from gradeflow.models.forecast import grade_forecast
from gradeflow.models.risk import failure_risk
from gradeflow.models.segments import student_segments
from gradeflow.operators.joins import MAX_BROADCAST_BYTES
from gradeflow.queries import context
from gradeflow.queries.catalog import QUERIES
from gradeflow.queries.sql import load_sql
from gradeflow.schemas import ASSESSMENTS
from gradeflow.scheme import DEFAULT_SCHEME
from gradeflow.session import settings
from tests.awkward import write_tables
from tests.support import make_df, get_fixture_dir, run_sql, values


@pytest.fixture(scope="module")
def school(spark):
    return context.gradebook(spark, get_fixture_dir("sf0.01"))


def read_pivoted_grades(data_dir):
    return run_sql(load_sql("pivot_grades"), data_dir).to_pylist()


def area_under_curve(scores, labels):
    ranks = pd.Series(scores).rank()
    num_positives = labels.sum()
    return (ranks[labels].mean() - (num_positives + 1) / 2) / (
        len(labels) - num_positives
    )


def test_approx_quantiles_are_observed_grades_within_one_percent_rank_error(
    spark, data_dir
):
    groups = defaultdict(list)
    for course in read_pivoted_grades(data_dir):
        for label in DEFAULT_SCHEME.labels:
            if course[label.lower()] is not None:
                groups[course["cod_disc"], label].append(float(course[label.lower()]))
    estimates = QUERIES["approx_grade_quantiles"](spark, data_dir).collect()
    assert sorted(row[:3] for row in estimates) == sorted(
        (*k, len(g)) for k, g in groups.items()
    )
    for code, label, size, *quantiles in estimates:
        grades = np.array(groups[code, label])
        for probability, quantile in zip((0.1, 0.5, 0.9), quantiles, strict=True):
            assert quantile in grades
            assert (grades < quantile).sum() <= (probability + 0.01) * size + 1
            assert (grades <= quantile).sum() >= (probability - 0.01) * size - 1


def test_quantile_sketches_stay_accurate_when_merged(spark):
    courses_df = spark.range(200_000, numPartitions=64).selectExpr(
        "'C' AS cod_disc", "id AS p1"
    )
    ((*_, q10, q50, q90),) = values(grade_quantiles(courses_df, ["P1"]))
    assert [q10, q50, q90] == pytest.approx([20_000, 100_000, 180_000], abs=2_000)


def test_approx_active_students_are_close_to_exact_counts(spark, awkward_dir):
    exact_counts_sql = """
        WITH visits AS (
            SELECT DISTINCT coddisc, date_trunc('week', fetched_at)::DATE AS week, id_aluno
            FROM feed_items WHERE coddisc IS NOT NULL
        )
        SELECT coddisc, week, count(*) AS students, (
            SELECT count(DISTINCT id_aluno) FROM visits WHERE coddisc = v.coddisc AND week <= v.week
        ) AS so_far
        FROM visits v GROUP BY coddisc, week
    """
    for data_dir in (get_fixture_dir("sf0.1"), awkward_dir):
        exact = sorted(
            tuple(row.values())
            for row in run_sql(exact_counts_sql, data_dir).to_pylist()
        )
        estimates = values(QUERIES["approx_active_students"](spark, data_dir))
        assert [row[:2] for row in estimates] == [row[:2] for row in exact]
        for estimate, expected in zip(estimates, exact, strict=True):
            assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


@pytest.mark.parametrize(("sweeps", "max_broadcast_bytes"), [(10, 1 << 20), (3, 0)])
def test_difficulty_matches_iterative_reference(
    spark, data_dir, sweeps, max_broadcast_bytes
):
    grades = defaultdict(list)
    for course in read_pivoted_grades(data_dir):
        for label in DEFAULT_SCHEME.components:
            if (grade := course[label.lower()]) is not None and 0 <= grade <= 10:
                grades[course["id_aluno"], course["cod_disc"]].append(float(grade))
    by_course = defaultdict(dict)
    by_student = defaultdict(dict)
    for (student_id, code), student_grades in grades.items():
        by_course[code][student_id] = by_student[student_id][code] = fmean(
            student_grades
        )
    ability = dict.fromkeys(by_student, 0)
    for _ in range(sweeps):
        level = {
            c: fmean(g - ability[s] for s, g in means.items())
            for c, means in by_course.items()
        }
        for student_id, means in by_student.items():
            ability[student_id] = sum(g - level[c] for c, g in means.items()) / (
                len(means) + 1
            )

    courses_df = context.gradebook(spark, data_dir).courses()
    with settings(spark, {MAX_BROADCAST_BYTES: max_broadcast_bytes}):
        result_df = course_difficulty(courses_df, sweeps)
    assert {code: rest for code, *rest in result_df.collect()} == {
        code: pytest.approx([len(means), fmean(means.values()), level[code]], abs=1e-9)
        for code, means in by_course.items()
    }


def test_risk_meets_baseline_auc_and_is_calibrated(school):
    predictions = failure_risk(school.sections, school.assessments).toPandas()
    assert len(predictions) == school.sections.where("cod_disc IS NOT NULL").count()
    assert predictions.risk.between(0, 1).all()
    labeled = predictions.dropna(subset="failed")
    failed = labeled.failed.astype(bool)
    baseline = -labeled[["p1", "t1"]].astype(float).sum(axis=1)
    assert area_under_curve(labeled.risk, failed) >= area_under_curve(baseline, failed)
    assert labeled.risk.mean() == pytest.approx(failed.mean(), abs=0.02)


def test_risk_has_no_target_leakage_from_own_outcomes(school):
    student_id = (
        school.sections.where("situacao = 'Aprovado'").agg(F.min("id_aluno")).first()[0]
    )
    is_selected_student = col("id_aluno") == student_id
    flipped_outcome = when(is_selected_student, "Reprovado").otherwise(col("situacao"))
    before, after = (
        values(
            failure_risk(df, school.assessments), "id_aluno", "id_turma_disc", "risk"
        )
        for df in (
            school.sections,
            school.sections.withColumn("situacao", flipped_outcome),
        )
    )
    changed_ids = {
        old[0]
        for old, new in zip(before, after, strict=True)
        if abs(old[2] - new[2]) > 1e-12
    }
    assert changed_ids
    assert student_id not in changed_ids


def test_forecast_beats_linear_baseline_on_held_out_students(school):
    predictions = grade_forecast(school.courses()).toPandas()
    assert len(predictions) == school.courses().where("p1 BETWEEN 0 AND 10").count()
    assert predictions.forecast.between(0, 10).all()
    labeled = predictions.dropna(subset="actual")[["p1", "actual", "forecast"]].astype(
        float
    )
    baseline = np.polyval(np.polyfit(labeled.p1, labeled.actual, 1), labeled.p1)
    assert np.linalg.norm(labeled.forecast - labeled.actual) < np.linalg.norm(
        baseline - labeled.actual
    )


def test_forecast_has_no_target_leakage_from_own_second_exams(school):
    courses_df = school.courses()
    student_id = courses_df.where("p1 > 0 AND p2 > 0").agg(F.min("id_aluno")).first()[0]
    zeroed_p2 = when(col("id_aluno") == student_id, 0).otherwise(col("p2"))
    before, after = (
        values(grade_forecast(df), "id_aluno", "cod_disc", "disciplina", "forecast")
        for df in (courses_df, courses_df.withColumn("p2", zeroed_p2))
    )
    changed_ids = {
        old[0]
        for old, new in zip(before, after, strict=True)
        if abs(old[3] - new[3]) > 1e-9
    }
    assert changed_ids
    assert student_id not in changed_ids


def assert_valid_segments(segments_pdf):
    def compute_inertia(points):
        return ((points - points.mean(axis=0)) ** 2).sum()

    segments_pdf = segments_pdf.sort_values(["exam_mean", "id_aluno"])
    points = segments_pdf[["exam_mean", "task_mean"]].to_numpy()
    segments = segments_pdf.segment.to_numpy()
    assert set(segments) == {1, 2, 3, 4}
    clusters = [points[segments == segment_id] for segment_id in (1, 2, 3, 4)]
    centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
    assert (np.diff(centroids[:, 0]) >= 0).all()
    nearest_segments = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(
        axis=1
    ) + 1
    assert (nearest_segments == segments).mean() >= 0.95
    assert sum(map(compute_inertia, clusters)) <= 1.1 * sum(
        map(compute_inertia, np.array_split(points, 4))
    )


def test_segments_are_compact_and_ordered_by_exam_mean(school):
    assert_valid_segments(student_segments(school.assessments).toPandas())


@pytest.mark.parametrize(
    "points",
    [
        [(5, i / 20) for i in range(120)],
        [(7, 7)] * 900 + [(7 + i / 10_000, 7) for i in range(100)],
        [(0, 0), (10, 10)] + [(5.01 + i / 10_000, 5.01) for i in range(100)],
    ],
    ids=["one exam mean", "one crowded point", "a tight cluster between outliers"],
)
def test_clustering_handles_degenerate_distributions(spark, points):
    rows = [
        {"id_aluno": student_id, "prova": label, "nota_obtida": round(grade, 4)}
        for student_id, point in enumerate(points)
        for label, grade in zip(("P1", "T1"), point, strict=True)
    ]
    assert_valid_segments(
        student_segments(make_df(spark, ASSESSMENTS, rows)).toPandas()
    )


@pytest.mark.parametrize(
    ("name", "column", "low", "high"),
    [
        ("failure_risk", "risk", 0, 1),
        ("grade_forecast", "forecast", 0, 10),
        ("student_segments", "segment", 1, 4),
    ],
)
def test_models_handle_edge_case_and_empty_tables(
    spark, awkward_dir, tmp_path, name, column, low, high
):
    estimates = QUERIES[name](spark, awkward_dir).toPandas()[column]
    assert len(estimates) > 0
    assert estimates.between(low, high).all()
    assert QUERIES[name](spark, write_tables(tmp_path, {})).count() == 0
