"""Tests that each deterministic query returns the same result as its reference SQL."""

import pytest

from gradeflow.queries.catalog import QUERIES
from gradeflow.queries.sql import load_sql
from gradeflow.session import settings
from tests.support import assert_same_table, run_sql

# These queries produce estimates, free text or files, and are tested separately.
QUERIES_WITHOUT_SQL = {
    "approx_active_students",
    "approx_grade_quantiles",
    "course_difficulty",
    "diagnosis_text",
    "failure_risk",
    "grade_alerts",
    "grade_forecast",
    "rule_based_advice",
    "student_segments",
    "student_workbooks",
}


def assert_matches_sql(spark, query_name, data_dir):
    assert_same_table(
        QUERIES[query_name](spark, data_dir).toArrow(),
        run_sql(load_sql(query_name), data_dir),
    )


def test_alerts_match_sql_and_get_new_unique_ids(spark, data_dir):
    alerts = QUERIES["grade_alerts"](spark, data_dir).toArrow()
    expected = run_sql(load_sql("new_and_changed_grades"), data_dir)
    assert_same_table(alerts.drop_columns("id_alerta"), expected)
    ids = alerts["id_alerta"].to_pylist()
    max_stored_id = run_sql("SELECT max(id_alerta) FROM historico_alertas", data_dir)[
        0
    ][0].as_py()
    assert len(set(ids)) == len(ids)
    assert min(ids) > max_stored_id


@pytest.mark.parametrize("name", ["grade_history", "rank_deficits", "recovery_plan"])
def test_slicing_large_groups_preserves_results(spark, awkward_dir, name):
    with settings(spark, {"spark.gradeflow.maxGroupRows": 8}):
        assert_matches_sql(spark, name, awkward_dir)
