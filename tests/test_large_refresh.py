"""Tests that refreshing a large report partitions by student. All grades are synthetic."""

import re

import pytest

from gradeflow.operators.joins import MAX_BROADCAST_BYTES, owners_in_place
from gradeflow.plans.reporting import REPORT, refresh_report, store_report
from gradeflow.session import settings
from gradeflow.sources.workspace import TASK_BYTES_CONF
from tests.support import populate_store, final_plan, gradebook, values

NO_BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    MAX_BROADCAST_BYTES: 1,
}
STUDENTS = [*range(1, 100), *[0] * 30, None]


@pytest.fixture
def even_students(spark, store):
    """Return the student IDs to refresh, after raising every third student's grade from 4 to 9."""

    def store_grades(grade_fn):
        sections = [
            {
                "id_aluno": student,
                "disciplina": str(index),
                "grades": {"P1": grade_fn(student)},
            }
            for index, student in enumerate(STUDENTS)
        ]
        populate_store(store, gradebook(spark, sections, [("C", [1])]))

    store_grades(lambda student: 4)
    store_report(store)
    store_grades(lambda student: 4 if (student or 0) % 3 else 9)
    return spark.range(0, 200, 2).selectExpr("nullif(id, 100) % 100 AS id_aluno")


def test_refresh_partitions_student_rows_by_student_id_only(
    spark, store, even_students, written
):
    with settings(spark, NO_BROADCAST_SETTINGS):
        written.clear()
        refresh_report(store, even_students)
        with owners_in_place(spark):
            plans = "".join(map(final_plan, written))
    keys = set(
        re.findall(
            r"Exchange hashpartitioning\((.*), \d+\)", re.sub(r"#\w+", "", plans)
        )
    )
    assert {key for key in keys if "id_aluno" in key} == {"id_aluno"}


def test_refresh_updates_only_selected_students_including_hot_keys(
    spark, store, even_students
):
    with settings(spark, NO_BROADCAST_SETTINGS | {TASK_BYTES_CONF: 640}):
        changes_df = refresh_report(store, even_students)
    updated = sorted(
        student for student in STUDENTS if student is not None and student % 6 == 0
    )
    expected = sorted(
        (student, *change) for student in updated for change in [(4, -1), (9, 1)]
    )
    assert values(changes_df, "id_aluno", "nota_final_ponderada", "delta") == expected
    report_df = store.read(REPORT)
    assert report_df.count() == len(STUDENTS)
    assert values(report_df.filter("nota_final_ponderada = 9"), "id_aluno") == [
        (n,) for n in updated
    ]
