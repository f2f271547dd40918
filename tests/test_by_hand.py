"""Query tests on small synthetic tables with hand-calculated expected results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from hashlib import sha256
from typing import NamedTuple

import pytest

from gradeflow.queries.catalog import QUERIES
from tests.awkward import write_tables
from tests.support import item, values

DAY = datetime(2026, 8, 1, tzinfo=timezone.utc)


class Case(NamedTuple):
    """Input tables, sorted expected rows and the columns to compare (all by default)."""

    tables: dict[str, list[dict]]
    expected: list[tuple]
    columns: tuple[str, ...] = ()


def section(student=1, number=1, code="C", **extra_fields):
    return {
        "id_aluno": student,
        "id_turma_disc": number,
        "cod_disc": code,
    } | extra_fields


def make_grade(value, label="P1", student=1, number=1, **extra_fields):
    key = {"id_aluno": student, "id_turma_disc": number, "prova": label}
    return key | {"nota_obtida": value} | extra_fields


def weights(code, p1_weight, p2_weight=None):
    return {"cod_disc": code, "peso_p1": p1_weight, "peso_p2": p2_weight}


def number_lines(*rows):
    return [row | {"line_no": number} for number, row in enumerate(rows, start=1)]


def make_alert(alert_id, number, new_grade, section=1):
    key = {"id_aluno": 1, "id_turma_disc": section, "cod_prova": number}
    return key | {"id_alerta": alert_id, "nota_nova": new_grade}


def make_single_exam_tables(*grades, **extra_tables):
    """Build tables for students 1, 2, ... in a course whose score equals its only exam grade."""
    return extra_tables | {
        "materias": [section(student) for student in range(1, len(grades) + 1)],
        "avaliacoes": [
            make_grade(value, student=n) for n, value in enumerate(grades, start=1)
        ],
        "pesos": [weights("C", 1)],
    }


SAMPLED_STUDENTS = sorted(
    range(1, 12), key=lambda student: sha256(f"C:{student}".encode()).digest()
)[:10]

CASES = {
    "coerce_feed_items": Case(
        {
            "feed_items": [
                item(1, " 7.50005 "),
                item(1, " 7.50005 "),
                item(2, "7,5"),
                item(3),
            ]
        },
        [(1, Decimal("7.5001"), False), (2, None, True), (3, None, False)],
        ("load_id", "nota_obtida", "rejected"),
    ),
    "repair_suggestions": Case(
        {"feed_items": [item(1, "0,3333333333"), item(2, "150000/200000")]},
        [("decimal_comma", 0.3333333333), ("fraction", 7.5)],
        ("habit", "suggestion"),
    ),
    "student_summary": Case(
        make_single_exam_tables(8, 24)
        | {"pesos": [weights("C", 1), weights("C", 0.25), weights("C", 0.625)]},
        [(1, 3, 1, 2, 5, 5, 4), (2, 3, 3, 0, 15, 0, 0)],
    ),
    "recovery_plan": Case(
        {
            "materias": [section(1), section(2)],
            "avaliacoes": [
                make_grade(None, "P1", data_prova="2026-09-01"),
                make_grade(None, "P2", data_prova="01/09/2026"),
                make_grade(None, "T2", data_prova="2026-08-01"),
                make_grade(None, "T1", data_prova="2026-08-01T10:00"),
                make_grade(None, "T3", data_prova="2026-07-31"),
                make_grade(1, "T4", data_prova="2026-10-01"),
                make_grade(8, "P2", student=2),
                make_grade(None, student=2, data_prova="2026-09-01"),
            ],
            "pesos": [weights("C", 0.25, 0.75)],
        },
        [(1, 1, "T1", 0), (1, 2, "T2", 0), (1, 3, "P2", 7.5), (1, 4, "P1", 2.5)],
        ("id_aluno", "step_no", "prova", "points"),
    ),
    "override_impact": Case(
        make_single_exam_tables(5, 6, 7, 8)
        | {
            "notas_manuais": number_lines(
                *(make_grade(v, student=n) for n, v in enumerate("6598", 1))
            )
        },
        [(1, 5, 6, "now_passes"), (2, 6, 5, "now_fails"), (3, 7, 9, "same_result")],
        ("id_aluno", "score_before", "score_after", "effect"),
    ),
    "weights_change_impact": Case(
        {
            "materias": [section(1), section(2), section(3, code="OMITTED")],
            "avaliacoes": [
                make_grade(4),
                make_grade(0, student=2),
                make_grade(6, student=3),
            ],
            "pesos": [weights("C", 1), weights("OMITTED", 1)],
            "pesos_csv": number_lines(weights("C", "1.5")),
        },
        [("C", 2, 1, 1, 0, 2, 3), ("OMITTED", 1, 1, 0, 1, 6, 0)],
    ),
    "merged_section_gain": Case(
        {
            "materias": [section(number=1), section(number=2), section(2)],
            "avaliacoes": [make_grade(8), make_grade(8, "P2", number=2)],
            "pesos": [weights("C", 0.5, 0.5)],
        },
        [(1, "C", None, 2, 8, 2, 4, True)],
    ),
    "course_standing": Case(
        make_single_exam_tables(9, 7, 7, 2),
        [(1, 4, 1, 1), (2, 4, 2, 0.75), (3, 4, 2, 0.75), (4, 4, 4, 0.25)],
        ("id_aluno", "students", "place", "share_at_or_below"),
    ),
    "pass_mark_sweep": Case(
        make_single_exam_tables(5, 5.995),
        [(5, 2, 1), (5.5, 1, 0.5), (6, 1, 0.5), (6.5, 0, 0), (7, 0, 0)],
        ("pass_mark", "passed", "pass_rate"),
    ),
    "makeup_effect": Case(
        make_single_exam_tables(0, 0, 0, 0)
        | {
            "avaliacoes": [
                make_grade(value, label, student)
                for student, grade_pair in enumerate([(4, 7), (-2, 3), (9, 5)], start=1)
                for label, value in zip(("P1", "SUB1"), grade_pair, strict=True)
            ]
        },
        [("C", 4, 3, 2, 1, 6)],
    ),
    "review_sample": Case(
        make_single_exam_tables(*[6] * 11, 5),
        [
            (False, 1, 12, 1),
            *(
                (True, n, student, 11)
                for n, student in enumerate(SAMPLED_STUDENTS, start=1)
            ),
        ],
        ("passed", "draw_no", "id_aluno", "candidates"),
    ),
    "grade_rollup": Case(
        {
            "materias": [section(1), section(2), section(3, code=None)],
            "avaliacoes": [
                make_grade(4),
                make_grade(5),
                make_grade(None, None, 2),
                make_grade(9, student=3),
            ],
        },
        [
            (0, None, None, None, 3, 2, 2, 4.5),
            (1, "C", None, None, 3, 2, 2, 4.5),
            (2, "C", None, None, 3, 2, 2, 4.5),
            (3, "C", None, "P1", 2, 2, 1, 4.5),
            (3, "C", None, None, 1, 0, 1, None),
        ],
    ),
    "grading_delay": Case(
        {
            "feed_items": [
                item(1, dtprova="03/08/2026"),
                item(
                    2,
                    "7",
                    id_aluno=2,
                    dtprova="2026-08-04",
                    fetched_at=DAY + timedelta(9),
                ),
                item(3, "7", prova="P2", dtprova="2026-07-31"),
            ]
        },
        [
            (1, "P1", 2, date(2026, 8, 3), date(2026, 8, 10), 7),
            (1, "P2", 1, date(2026, 7, 31), date(2026, 8, 1), None),
        ],
    ),
    "enrolment_changes": Case(
        {
            "materias": [section(1, situacao=" Cursando"), section(2, situacao="")],
            "feed_items": [
                item(1, situacao="APROVADO"),
                item(2, id_aluno=3, situacao="Cursando"),
            ],
        },
        [
            ("C", False, "cursando", "aprovado", 1),
            ("C", False, None, None, 1),
            ("C", True, None, "cursando", 1),
        ],
    ),
    "vanished_assessments": Case(
        {
            "avaliacoes": [
                make_grade(3, "T1"),
                make_grade(4, "T1"),
                make_grade(5, number=2),
            ],
            "feed_items": [item(1, "7", prova="P2"), item(2)],
        },
        [(1, 1, "P2", 7, 2, 1), (1, 1, "T1", 4, 2, None)],
    ),
    "stale_overwrites": Case(
        {
            "feed_items": [
                item(1, "9", fetched_at=DAY + timedelta(seconds=61.9)),
                item(2),
                item(3, "7.0", prova="P2", fetched_at=DAY + timedelta(1)),
                item(4, "7", prova="P2"),
            ]
        },
        [(1, 1, "P1", 2, None, 1, 9, 61)],
    ),
    "store_integrity": Case(
        {
            "materias": [section(disciplina="A"), section(number=2, code=None)],
            "avaliacoes": [
                make_grade(-1, disciplina="a"),
                make_grade(11, valor_maximo=10),
                make_grade(11, None),
                make_grade(5, number=9),
            ],
            "historico_alertas": [
                make_alert(1, 1, 5),
                make_alert(2, 1, 5, section=None),
            ],
        },
        [
            ("above_maximum", 4, 1),
            ("name_differs", 4, 1),
            ("negative_grade", 4, 1),
            ("no_assessments", 2, 1),
            ("no_code", 2, 1),
            ("null_key", 4, 1),
            ("orphan", 4, 1),
            ("orphan_alert", 2, 1),
            ("repeated_key", 4, 2),
        ],
    ),
    "weights_audit": Case(
        {
            "materias": [
                section(number=n, code=code) for n, code in enumerate("ACDEF")
            ],
            "pesos": [
                *(weights("B", 1), weights("C", 1), weights("C", 2)),
                *(weights("D", 2, -1), weights("E", 0.5), weights("F", 0.5, 0.5)),
            ],
        },
        [
            ("A", 1, 0, None, None, "missing"),
            ("B", 0, 1, 1, 1, "unused"),
            ("C", 1, 2, 1, 2, "repeated"),
            ("D", 1, 1, 1, 1, "negative"),
            ("E", 1, 1, 0.5, 0.5, "bad_total"),
            ("F", 1, 1, 1, 1, "ok"),
        ],
    ),
    "override_audit": Case(
        {
            "materias": [section()],
            "avaliacoes": [
                make_grade(None, "P2"),
                *(make_grade(5, x) for x in ("P1", "P3", "P4", "T1")),
            ],
            "notas_manuais": number_lines(
                *(
                    make_grade("1", None),
                    make_grade("1"),
                    make_grade("1", number=9),
                    make_grade("1", "T4"),
                ),
                *(
                    make_grade("5.0"),
                    make_grade("1", "P2"),
                    make_grade("NA", "P3"),
                    make_grade("6", "P4"),
                ),
                make_grade("4", "T1"),
            ),
        },
        [
            *(
                (1, "keyless"),
                (2, "superseded"),
                (3, "unknown_section"),
                (4, "inserts"),
            ),
            *((5, "same"), (6, "fills"), (7, "erases"), (8, "raises"), (9, "lowers")),
        ],
        ("line_no", "effect"),
    ),
    "ignored_labels": Case(
        {
            "avaliacoes": [
                make_grade(None, "p-1"),
                *(make_grade(1, x) for x in ("P1", None, "p-1", "")),
            ]
        },
        [("", 1, 1, 1, None), ("p-1", 2, 1, 1, "P1")],
    ),
    "missing_grades": Case(
        make_single_exam_tables(0, 5, 5, None)
        | {"materias": [section(student) for student in range(1, 6)]},
        [(4, 1, "P1", 5, 3, True), (5, 1, "P1", 5, 3, False)],
    ),
    "outcome_mismatches": Case(
        make_single_exam_tables(5, 6, 6, 6)
        | {
            "materias": [
                *(section(1, situacao="Aprovado"), section(2, situacao="Reprovado")),
                *(
                    section(3, situacao="Reprovado"),
                    section(3, 2, situacao="Reprovado por Falta"),
                ),
                section(4, code="UNWEIGHTED", situacao="Aprovado"),
            ]
        },
        [
            (1, "Aprovado", 5, True),
            (2, "Reprovado", 6, True),
            (4, "Aprovado", 0, False),
        ],
        ("id_aluno", "official", "score", "has_weights"),
    ),
    "alert_reconciliation": Case(
        {
            "avaliacoes": [
                make_grade(5, cod_prova=1),
                make_grade(6, cod_prova=2),
                make_grade(None, cod_prova=3),
            ],
            "historico_alertas": [
                *(
                    make_alert(1, 1, 4),
                    make_alert(2, 1, 5),
                    make_alert(3, 2, 5),
                    make_alert(4, 2, None),
                ),
                *(make_alert(5, 3, 5), make_alert(6, 4, 5)),
            ],
        },
        [(3, 6, "changed"), (5, None, "withdrawn"), (6, None, "no_assessment")],
        ("id_alerta", "stored_grade", "finding"),
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run all cases concurrently, since query planning dominates runtime on small tables."""

    def run_case(name: str, data_dir: str) -> list[tuple]:
        return values(QUERIES[name](spark, data_dir), *CASES[name].columns)

    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(
                run_case, name, write_tables(tmp_path_factory.mktemp(name), case.tables)
            )
            for name, case in CASES.items()
        }


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(results, name):
    assert results[name].result() == CASES[name].expected
