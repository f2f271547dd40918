"""Tests for score lineage and for schema drift detection in feed documents."""

from decimal import Decimal

from pyspark.sql.functions import col

from gradeflow.analytics.lineage import score_lineage
from gradeflow.analytics.structure import detect_schema_drift
from gradeflow.schemas import (
    FEED_PAYLOADS,
    ID,
    OVERRIDE_LINES,
    TEXT,
    WEIGHT_LINES,
    build_schema,
)
from gradeflow.sources.feed import read_feed
from gradeflow.sources.sheets import cast_overrides
from tests.inbox import make_document, make_graded_item
from tests.support import final_plan, make_df, gradebook, values


def test_lineage_maps_each_score_component_to_its_source_record(spark):
    sections = [
        {"grades": {"P1": 9, "P2": 2, "SUB1": 6, "T1": 5}},
        {"grades": {"T1": 5, "P3": -1}},
    ]
    body = make_document(
        make_graded_item("T2", None),
        make_graded_item("P1", 3),
        make_graded_item("P1", 6),
        make_graded_item("T3", 1),
    )
    items_df = read_feed(
        make_df(spark, FEED_PAYLOADS, [{"payload_id": 7, "id_aluno": 1, "body": body}])
    )
    override = {
        "line_no": 4,
        "id_aluno": 1,
        "id_turma_disc": 1,
        "prova": "T3",
        "nota_obtida": "8.25",
    }
    weights = {
        "line_no": 2,
        "cod_disc": "C",
        "peso_p1": "0.5",
        "peso_p3": "1",
        "peso_t3": "0.125",
    }
    lineage_df = score_lineage(
        gradebook(spark, sections),
        items_df,
        cast_overrides(make_df(spark, OVERRIDE_LINES, [override])),
        make_df(spark, WEIGHT_LINES, [weights]),
    )
    assert values(lineage_df.drop("id_aluno", "cod_disc", "disciplina")) == [
        (2, "P1", 1, "P1", 6, "feed", 7, 2, 3),
        (2, "P2", 1, "SUB1", 6, "store", None, None, 0),
        (2, "P3", 2, "P3", -1, "store", None, None, 0),
        (2, "P4", *[None] * 6, 0),
        (2, "T1", 2, "T1", 5, "store", None, None, 0),
        (2, "T2", 1, "T2", None, "feed", 7, 0, 0),
        (2, "T3", 1, "T3", Decimal("8.25"), "correction", 4, None, 1.03125),
        (2, "T4", *[None] * 6, 0),
    ]


def test_schema_drift_reports_unused_missing_and_mixed_type_fields_in_one_parse(spark):
    bodies = [
        '{"data": [1]}',
        '{"data": [{"NOTA": 1, "NOTA": "1"}, {"N\\u004fTA": 2e999}, {"nota": [[true], null]}]}',
        '{"data": [{"NOTA": 3}], "\\ud800": {}}',
        None,
    ]
    rows = [
        {"document": document_id, "body": body}
        for document_id, body in enumerate(bodies)
    ]
    drift_df = detect_schema_drift(
        {"portal": make_df(spark, build_schema(document=ID, body=TEXT), rows)}
    )
    filtered_df = drift_df.filter(
        (col("json_type") != "absent") | col("path").endswith("NOTA")
    )
    assert values(filtered_df.drop("source_table")) == [
        ("$", "object", 2, 2, 1, True),
        ("$.?", "object", 1, 1, 2, False),
        ("$.data", "list", 2, 2, 1, True),
        ("$.data[]", "object", 4, 2, 1, True),
        ("$.data[].NOTA", "absent", 1, 1, 1, True),
        ("$.data[].NOTA", "number", 2, 2, 1, True),
        ("$.data[].NOTA", "string", 1, 1, 1, True),
        ("$.data[].nota", "list", 1, 1, 1, False),
        ("$.data[].nota[]", "list", 1, 1, 1, False),
        ("$.data[].nota[]", "null", 1, 1, 1, False),
        ("$.data[].nota[][]", "boolean", 1, 1, 1, False),
    ]
    assert final_plan(drift_df).count("ArrowEvalPython") == 1
