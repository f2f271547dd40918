"""Tests for scoring and reports against hand-calculated results."""

from dataclasses import replace
from decimal import Decimal

import pytest

from gradeflow.operators.reports import (
    compute_column_widths,
    detail_report,
    performance_report,
)
from gradeflow.scheme import GradingScheme
from tests.support import gradebook, values

ALL_COMPONENT_WEIGHTS = (0.1, 0.1, 0.2, 0.2, 0.1, 0.1, 0.1, 0.1)
TWO_EXAM_WEIGHTS = (0.5, 0.5)
ALL_GRADED = {"P1": 7, "P2": 8, "P3": 6, "P4": 5, "T1": 9, "T2": 9, "T3": 8, "T4": 10}

# Each case is one course: (weights, grades per section, expected score, expected status).
CASES = {
    "all components count": (ALL_COMPONENT_WEIGHTS, [ALL_GRADED], 7.3, "Aprovado"),
    "one make-up lifts both exams": (
        TWO_EXAM_WEIGHTS,
        [{"P1": 2, "P2": 3, "SUB1": 7}],
        7,
        "Aprovado",
    ),
    "a make-up never lowers": (
        TWO_EXAM_WEIGHTS,
        [{"P1": 8, "P2": 3, "SUB1": 4}],
        6,
        "Aprovado",
    ),
    "a make-up fills missed exams": (
        ALL_COMPONENT_WEIGHTS,
        [{"SUB2": 5}],
        2,
        "Faltam 4.0 pts",
    ),
    "no grades": (ALL_COMPONENT_WEIGHTS, [{}], 0, "Faltam 6.0 pts"),
    "no weights": (None, [{"P1": 10}], 0, "Faltam 6.0 pts"),
    "weights are not rescaled": ((0.5,), [{"P1": 8, "P2": 10}], 4, "Faltam 2.0 pts"),
    "no cap": (TWO_EXAM_WEIGHTS, [{"P1": 50}], 25, "Aprovado"),
    "best of all sections": (
        TWO_EXAM_WEIGHTS,
        [{"P1": 8, "P2": 2}, {"P1": 3, "P2": 7}],
        7.5,
        "Aprovado",
    ),
    "labels match exactly": (
        TWO_EXAM_WEIGHTS,
        [{"p1": 10, "P5": 10, "P2": 9}],
        4.5,
        "Faltam 1.5 pts",
    ),
    "the rounded score passes": (
        TWO_EXAM_WEIGHTS,
        [{"P1": 6, "P2": 5.99}],
        6,
        "Aprovado",
    ),
    "the gap is from the raw score": (
        TWO_EXAM_WEIGHTS,
        [{"P1": 4.25, "P2": 4}],
        4.13,
        "Faltam 1.88 pts",
    ),
    "only exams stop at zero": (
        ALL_COMPONENT_WEIGHTS,
        [{"P1": -2, "T1": -3}],
        -0.3,
        "Faltam 6.3 pts",
    ),
    "no exponent": (
        (0, 0, 0, 0, 999),
        [{"T1": -99999}],
        -99899001,
        "Faltam 99899007.0 pts",
    ),
}


@pytest.fixture(scope="module")
def cases(spark):
    sections = [
        {"cod_disc": name, "grades": g} for name, case in CASES.items() for g in case[1]
    ]
    return gradebook(
        spark, sections, [(name, case[0]) for name, case in CASES.items() if case[0]]
    )


@pytest.fixture(scope="module")
def report(cases):
    return {row.cod_disc: row for row in performance_report(cases).collect()}


@pytest.mark.parametrize("name", CASES)
def test_score_and_status(report, name):
    assert (report[name].nota_final_ponderada, report[name].status) == CASES[name][2:]


def test_detail_report_shows_effective_grades_and_computes_gap_from_rounded_score(
    cases,
):
    detail = {row.codigo: row for row in detail_report(cases).collect()}
    assert detail["the gap is from the raw score"].status == "Faltam 1.87 pts"
    assert detail["a make-up never lowers"][3:7] == (8, 4, 0, 0)
    assert (
        detail["only exams stop at zero"].p1,
        detail["only exams stop at zero"].t1,
    ) == (0, -3)


def test_report_grain_is_student_course_code_course_name_and_weights_row(spark):
    sections = [
        {"cod_disc": None, "grades": {"P1": 10}},
        {"cod_disc": ""},
        {"disciplina": "Named", "grades": {"P1": 2}},
        {"id_turma_disc": 9, "grades": {"P1": 4}},
        {"id_turma_disc": 9, "id_aluno": 2, "grades": {"P1": 6}},
        {"id_turma_disc": None, "id_aluno": 3, "grades": {"P1": 8}},
    ]
    report_df = performance_report(
        gradebook(spark, sections, [("C", [1]), ("C", [0.5]), (None, [1])])
    )
    assert values(
        report_df, "id_aluno", "cod_disc", "disciplina", "nota_final_ponderada"
    ) == [
        (1, "", None, 0),
        (1, "C", "Named", 1),
        (1, "C", "Named", 2),
        (1, "C", None, 2),
        (1, "C", None, 4),
        (2, "C", None, 3),
        (2, "C", None, 6),
        (3, "C", None, 0),
        (3, "C", None, 0),
    ]


def test_single_student_tables_do_not_require_student_column(cases):
    student_book = replace(
        cases,
        sections=cases.sections.drop("id_aluno"),
        assessments=cases.assessments.drop("id_aluno"),
    )
    expected = values(performance_report(cases).drop("id_aluno"))
    assert values(performance_report(student_book, by=())) == expected


def test_custom_scheme_changes_components_pass_mark_and_status_text(spark):
    scheme = GradingScheme(
        ("P1", "P2"), {"P2": "FINAL"}, Decimal("7.5"), 10, "ok", "{gap} to go"
    )
    sections = [{"grades": {"P1": -1, "P2": 2, "FINAL": 9, "SUB1": 10, "P3": 10}}]
    report_df = performance_report(
        gradebook(spark, sections, [("C", [0.5, 0.5, 0.5])], scheme)
    )
    assert values(report_df) == [(1, "C", None, 7.5, 4.0, "3.5 to go")]


@pytest.mark.parametrize(
    "rules",
    [
        {"components": (), "makeups": {}},
        {"components": ("P1",)},
        {"components": ("P1", "p1"), "makeups": {}},
        {"components": ("P 1",), "makeups": {}},
    ],
)
def test_invalid_scheme_raises_value_error(rules):
    with pytest.raises(ValueError):
        GradingScheme(**rules)


def test_column_widths_fit_longest_value_or_header(spark):
    sections = [
        {
            "disciplina": "\N{GRINNING FACE}" * 12,
            "grades": {"P1": 8.25, "T1": -1234.5678},
        }
    ]
    widths_df = compute_column_widths(
        gradebook(spark, sections, [("C", TWO_EXAM_WEIGHTS)])
    )
    expected = {"Disciplina": 15, "T1": 13, "Nota Atual": 13, "Status": 18}
    assert dict(values(widths_df.filter("width <> 10"), "header", "width")) == expected


def test_column_widths_fit_headers_when_sheet_is_empty(spark):
    widths = [
        width for _, _, width in values(compute_column_widths(gradebook(spark, [])))
    ]
    assert widths == [10, 13, *[10] * 9, 13, 10]
