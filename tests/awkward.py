"""Small tables of edge cases: nulls, duplicates, ties, boundary values and unusual text.

All values, including the malformed documents, are synthetic test data.
"""

import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq

from gradeflow.schemas import INPUT_TABLES, STORED_TABLES, WEIGHT_COLUMNS
from gradeflow.scheme import DEFAULT_SCHEME
from tests.support import make_arrow_table

STUDENTS = [-(2**63), -1, 0, 1, 1, 1, 2, 3, 4, 5, 6, 7, 2**63 - 1]
SECTIONS = [-5, 0, 1, 1, 2, 3, 4, 5, 6, 7, 8, 2**63 - 1]
CODES = [
    None,
    "",
    " ",
    "C1",
    "C1",
    "C1",
    "c1",
    "C1 ",
    "C2",
    "C2",
    "A/B",
    "..",
    "007",
    "NA",
    "Ç%=:",
]
NAMES = [
    None,
    "",
    "  ",
    "Cálculo",
    "Cálculo",
    "Cálculo",
    " CáLCULO",
    "Ca\N{COMBINING ACUTE ACCENT}lculo",
    'a "b", c\\',
    "two\nlines\r\nor\rmore ",
    "\N{GRINNING FACE}",
    "\N{FULLWIDTH TILDE}",
    "null",
    "#" + "long " * 300,
]
STATUSES = [
    None,
    "",
    "Aprovado",
    "Reprovado",
    "Reprovado",
    "Reprovado por Falta",
    " CURSANDO",
    "É",
]
LABELS = [
    *DEFAULT_SCHEME.labels,
    *("P1", "P1", "P2", "T1", None, "", "p1", "P-1", "T10", "ſub1", "NA"),
]
GRADES = [
    None,
    None,
    None,
    0,
    2,
    4,
    4.25,
    5.99,
    5.992,
    6,
    6.6667,
    8,
    10,
    10,
    -2,
    85,
    99999.9999,
]
GRADE_TEXTS = [
    *(
        None,
        None,
        "4",
        "4.0",
        "7.5",
        "7.5",
        "10",
        " 7.5 ",
        "+7.",
        ".5",
        "-0",
        "-1.25",
        "7.5E+00",
    ),
    *("7.50005", "-0.00005", "99999.99995", "1e-9", "7,5", "", "NaN", "NA"),
    *(
        "7\n",
        "\t7",
        "15/20",
        "1/0",
        "7,5 pts",
        "80 %",
        "\N{ARABIC-INDIC DIGIT SEVEN}",
        "7d",
    ),
]
WEIGHT_VALUES = [None, 0, 0, 0.1, 0.125, 0.25, 0.25, 0.333333, 0.5, -0.2, -0.5]
WEIGHT_TEXTS = [
    None,
    "0",
    "0.1",
    "0.25",
    " 0.5",
    "-0.1",
    "0.3333335",
    "0,25",
    "25%",
    "N/A",
    "2500",
]
DATES = [
    *(
        None,
        "",
        "2026-07-31",
        "2026-08-01",
        "2026-09-15T08:00",
        "15/09/2026",
        "29/02/2028",
    ),
    *("2026-09-31", "29/02/2027", "2026-9-1", " 2026-09-15", "0000-01-01", "soon"),
]
INVALID_BODIES = [
    *(None, "", "{}", "[]", "null", '{"data": null}', '{"data": []}', '{"Data": [{}]}'),
    *('{"data": [{}, null]}', '{"data": {}}', '{"data": "[{}]"}', '{"data": [{}]} {}'),
    '{"data": [{',
]
START = datetime(2026, 8, 1, tzinfo=timezone.utc)


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write all nine tables to ``folder``; any missing from ``tables`` are written empty."""
    for name, schema in (STORED_TABLES | INPUT_TABLES).items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all nine tables from low-cardinality values, so collisions are common."""
    rng = random.Random(seed)

    def sample_fields(**choices: list) -> dict:
        return {column: rng.choice(values) for column, values in choices.items()}

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 5)
        return rng.sample(rows, len(rows))

    def make_assessment(grade_values: list) -> dict:
        return sample_fields(
            id_aluno=STUDENTS,
            id_turma_disc=[*SECTIONS, None, 99],
            cod_prova=[None, 1, 2, 3],
            disciplina=NAMES,
            prova=LABELS,
            etapa=NAMES,
            valor_maximo=grade_values,
            nota_obtida=grade_values,
            data_prova=DATES,
        )

    def make_weights(weight_values: list) -> dict:
        return sample_fields(
            cod_disc=CODES, **dict.fromkeys(WEIGHT_COLUMNS, weight_values)
        )

    def make_item() -> dict:
        return sample_fields(
            idturmadisc=[*SECTIONS[:6], None, 50],
            coddisc=CODES,
            disciplina=NAMES,
            codturma=[None, "", "A"],
            situacao=STATUSES,
            codprova=[None, 1, 2],
            prova=LABELS,
            etapa=[None, "Exames"],
            valor=GRADE_TEXTS,
            nota=GRADE_TEXTS,
            dtprova=DATES,
        )

    def make_document() -> str:
        items = [
            make_item() | sample_fields(codprova=[1, 2.0, "3", " 4 ", "5.5", "#6"])
            for _ in range(6)
        ]
        records = [
            {name.upper(): value for name, value in item.items()} for item in items
        ]
        return json.dumps(
            {"data": [*records, {}]},
            **sample_fields(indent=[None, 1], ensure_ascii=[0, 1]),
        )

    items = []
    for load_id in range(-3, 120):
        load = sample_fields(id_aluno=[*STUDENTS[:8], 100]) | {
            "load_id": load_id * 1000
        }
        fetched_at = START + timedelta(
            **sample_fields(days=[0, 31, 40, 61, 100, 153], microseconds=[-1, 0])
        )
        for pos in rng.sample([-(2**31), -1, *range(10), 63, 64, 65, 2**31 - 1], 12):
            items.append(load | make_item() | {"pos": pos, "fetched_at": fetched_at})

    return {
        "materias": [
            {"id_aluno": student, "id_turma_disc": section}
            | sample_fields(
                cod_disc=CODES,
                disciplina=NAMES,
                cod_turma=[None, "", "A"],
                situacao=STATUSES,
            )
            for student in sorted(set(STUDENTS))
            for section in sorted(set(SECTIONS))
            if rng.random() < 0.9
        ],
        "avaliacoes": add_duplicates([make_assessment(GRADES) for _ in range(1600)]),
        "pesos": add_duplicates([make_weights(WEIGHT_VALUES) for _ in range(14)]),
        "historico_alertas": [
            {"id_alerta": i * 7}
            | sample_fields(id_aluno=STUDENTS, id_turma_disc=[*SECTIONS, None, 77])
            | sample_fields(cod_prova=[None, 1, 2, 9], nota_nova=GRADES)
            | {"data_alerta": None if i % 17 == 0 else START + timedelta(**offset)}
            for i in range(-20, 300)
            for offset in [
                sample_fields(minutes=range(0, 900, 15), microseconds=[0, 0, 1])
            ]
        ],
        "feed_items": add_duplicates(items),
        "feed_payloads": [
            {"payload_id": i - 5, "fetched_at": START, "body": body}
            | sample_fields(id_aluno=STUDENTS)
            for i, body in enumerate(
                [*INVALID_BODIES, *(make_document() for _ in range(40))]
            )
        ],
        "notas_manuais": [
            make_assessment(GRADE_TEXTS) | {"line_no": n * 3} for n in range(-2, 300)
        ],
        "pesos_csv": [
            {"line_no": line_no} | make_weights(WEIGHT_TEXTS) for line_no in range(12)
        ],
        "feed_arrivals": [
            {"arrival_no": arrival_no, "fetched_at": START}
            | sample_fields(payload_id=range(-3, 25), id_aluno=STUDENTS[:6])
            | {
                "body": (
                    make_document() if arrival_no % 3 else rng.choice(INVALID_BODIES)
                )
            }
            for arrival_no in range(60)
        ],
    }
