"""Tests that alert ID assignment scales by task count, not task size. All grades are synthetic."""

from datetime import datetime, timezone

import pytest
from pyspark.sql.functions import input_file_name

from gradeflow.operators.alerts import with_alert_ids
from gradeflow.operators.joins import MAX_BROADCAST_BYTES
from gradeflow.plans.load import raise_alerts
from gradeflow.plans.setup import create_tables
from gradeflow.session import settings
from gradeflow.sources.workspace import TASK_BYTES_CONF
from tests.support import values


@pytest.mark.parametrize("count", [9000, 27_000])
def test_alert_ids_are_deterministic_with_bounded_task_size(spark, store, count):
    create_tables(store)
    draft = store.draft()
    timestamp = datetime(2026, 8, 1, tzinfo=timezone.utc)
    key_exprs = ("id AS id_aluno", "1L AS id_turma_disc", "'P1' AS prova")
    grade_expr = "cast(id % 10 AS decimal(9, 4)) AS nota_obtida"
    grades_df = spark.range(count).selectExpr(*key_exprs, "1L AS cod_prova", grade_expr)
    with settings(spark, {MAX_BROADCAST_BYTES: 1, TASK_BYTES_CONF: 16_000}):
        alerts_df = raise_alerts(draft, draft.read("avaliacoes"), grades_df, timestamp)
    rows_per_file = dict(values(alerts_df.groupBy(input_file_name()).count()))
    assert sum(rows_per_file.values()) == count
    assert max(rows_per_file.values()) < 1300
    assert values(alerts_df) == values(with_alert_ids(alerts_df.drop("id_alerta"), 0))
