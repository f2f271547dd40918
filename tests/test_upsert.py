"""Tests for upserts and alerts, checked against row-by-row semantics."""

from datetime import datetime, timezone

from hypothesis import given, settings
from hypothesis import strategies as st

from gradeflow.operators.alerts import detect_grade_changes, with_alert_ids
from gradeflow.operators.upsert import (
    apply_overrides,
    upsert,
    upsert_assessments,
    upsert_sections,
)
from gradeflow.plans.setup import create_tables
from gradeflow.plans.updates import merge_grades
from gradeflow.schemas import (
    ALERTS,
    ASSESSMENTS,
    FEED_ITEMS,
    ID,
    OVERRIDE_LINES,
    SECTIONS,
    build_schema,
)
from gradeflow.sources.feed import cast_items
from gradeflow.sources.sheets import cast_overrides
from tests.support import make_df, item, values

NOON = datetime(2026, 8, 1, 12, tzinfo=timezone.utc)
CELLS = st.sampled_from([None, 1, 2])
ROWS = st.lists(
    st.fixed_dictionaries({"a": CELLS, "b": CELLS, "value": CELLS}), max_size=25
)


@settings(max_examples=12, deadline=None, database=None)
@given(stored=ROWS, incoming=ROWS)
def test_upsert_matches_row_by_row_reference(spark, stored, incoming):
    expected = list(stored)
    for row in incoming:
        key = (row["a"], row["b"])
        expected = [
            old for old in expected if None in key or (old["a"], old["b"]) != key
        ] + [row]

    schema = build_schema(a=ID, b=ID, value=ID)
    numbered_rows = [row | {"n": index} for index, row in enumerate(incoming)]
    updates_df = make_df(
        spark,
        build_schema(n=ID, a=ID, b=ID, value=ID),
        numbered_rows[::-1] + numbered_rows[:5],
    )
    merged_df = upsert(make_df(spark, schema, stored), updates_df, ["a", "b"], ["n"])
    assert values(merged_df) == values(make_df(spark, schema, expected))


def test_only_new_and_changed_grades_trigger_alerts(spark):
    def make_assessments_df(grades):
        section = {"id_aluno": 1, "id_turma_disc": 1}
        rows = [
            section | {"prova": label, "nota_obtida": grade} for label, grade in grades
        ]
        return make_df(spark, ASSESSMENTS, rows)

    existing_df = make_assessments_df(
        [("P1", 4), ("P2", None), ("P3", 5), ("P3", 9), ("P4", 8)]
    )
    updates_df = make_assessments_df(
        [("P1", 6), ("P2", 7), ("P3", 5), ("P4", None), ("T1", 0), (None, 9)]
    )
    alerts_df = detect_grade_changes(existing_df, updates_df, NOON)
    assert values(alerts_df, "prova", "nota_nova") == [("P1", 6), ("P2", 7), ("T1", 0)]


def test_alert_ids_are_unique_increasing_and_independent_of_partitioning(spark):
    alerts_df = spark.range(3000).selectExpr(
        "id AS id_aluno", "1L AS id_turma_disc", "'P1' AS prova"
    )
    rows_with_ids = values(with_alert_ids(alerts_df, 10**12))
    assert len({row[0] for row in rows_with_ids}) == 3000
    assert rows_with_ids[0][0] > 10**12
    assert values(with_alert_ids(alerts_df.repartition(3), 10**12)) == rows_with_ids


def test_duplicate_items_alert_once_and_alert_history_is_preserved(spark, store):
    def merge(grade):
        return merge_grades(store, make_df(spark, FEED_ITEMS, [item(1, grade)]), NOON)

    create_tables(store)
    assert [merge(grade).count() for grade in ("4", "4.0", "6")] == [1, 0, 1]
    history_df = store.read("historico_alertas")
    assert history_df.schema == ALERTS
    assert [grade for _, grade in values(history_df, "id_alerta", "nota_nova")] == [
        4,
        6,
    ]


def test_upserts_dataframes_without_a_store(spark):
    items_df = cast_items(
        make_df(spark, FEED_ITEMS, [item(2, "7", prova="P2"), item(1, "4")])
    )
    override = {
        "line_no": 1,
        "id_aluno": 1,
        "id_turma_disc": 1,
        "prova": "P2",
        "nota_obtida": "5",
    }
    merged_df = upsert_assessments(make_df(spark, ASSESSMENTS), items_df)
    corrected_df = apply_overrides(
        merged_df, cast_overrides(make_df(spark, OVERRIDE_LINES, [override]))
    )
    assert values(corrected_df, "prova", "nota_obtida") == [("P1", 4), ("P2", 5)]
    assert values(upsert_sections(make_df(spark, SECTIONS), items_df), "cod_disc") == [
        ("C",)
    ]
