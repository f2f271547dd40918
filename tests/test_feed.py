"""Tests for feed validation and parsing. All payloads, including malformed ones, are synthetic."""

import json
from decimal import Decimal

from gradeflow.operators.coercion import find_rejected_cells
from gradeflow.plans.load import QUARANTINED_PAYLOADS
from gradeflow.plans.updates import validate_payloads
from gradeflow.schemas import FEED_PAYLOADS
from gradeflow.sources import feed
from tests.support import make_df, values


def payloads(spark, *bodies):
    rows = [
        {"payload_id": n, "id_aluno": 1, "body": body} for n, body in enumerate(bodies)
    ]
    return make_df(spark, FEED_PAYLOADS, rows).coalesce(1)


def get_payload_verdicts(spark, bodies):
    return dict(
        values(feed.parse_payloads(payloads(spark, *bodies)), "body", "verdict")
    )


def test_invalid_json_or_unexpected_structure_is_malformed(spark):
    bodies = [
        *(
            None,
            "",
            " ",
            "<html>",
            "null",
            "7",
            '"text"',
            '[{"data": [{}]}]',
            "[" * 100_000,
        ),
        *('{"data": [{}]', '{"data": [{}]} {}', '{"data": [{}]},', '{"data": [{}]}]'),
        *(
            "{'data': [{}]}",
            '{"data": [{},]}',
            '{"data": [{"NOTA": NaN}]}',
            '{"a": 01}',
        ),
        *(
            '{"a": "line\nbreak"}',
            '{"data": [{}]} // note',
            '\N{BYTE ORDER MARK}{"data": []}',
        ),
        *(
            '{"data": {}}',
            '{"data": ""}',
            '{"data": "[{}]"}',
            '{"data": 0}',
            '{"data": false}',
        ),
        *(
            '{"data": [1]}',
            '{"data": [{}, null]}',
            '{"data": [[]]}',
            '{"data": [], "data": 1}',
        ),
    ]
    assert get_payload_verdicts(spark, bodies) == dict.fromkeys(bodies, "malformed")


def test_missing_null_or_empty_data_array_is_classified_as_empty(spark):
    bodies = ["{}", '{"data": null}', ' {"data": []}\n', '{"Data": [{}]}']
    bodies.append('{"data": 1, "data": []}')
    assert get_payload_verdicts(spark, bodies) == dict.fromkeys(bodies, "empty")


def test_read_feed_preserves_item_positions_and_skips_malformed_payloads(spark):
    bodies = [
        '{"data": [{"PROVA": "a"}, {}, {"PROVA": "b"}]}',
        "{",
        '{"d\\u0061ta": [{}]}',
    ]
    items_df = feed.read_feed(payloads(spark, *bodies * 100))
    assert items_df.count() == 400
    assert values(items_df.filter("payload_id < 3"), "payload_id", "pos", "prova") == [
        (0, 0, "a"),
        (0, 1, None),
        (0, 2, "b"),
        (2, 0, None),
    ]


def test_json_keys_are_case_sensitive_and_last_duplicate_wins(spark):
    body = '{"data": [{"nota": 1, "OBS": {"NOTA": 2}}, {"NOTA": 3, "NOTA": 4}]}'
    items_df = feed.read_feed(payloads(spark, body))
    assert values(items_df, "pos", "nota_obtida") == [(0, None), (1, 4)]


def test_non_string_values_preserve_raw_json_text(spark):
    literals = [
        "7.50",
        "1e2",
        "-0",
        "12345678901234567890.0",
        "true",
        '{"a": [1.50, "}"] }',
        "[ ]",
    ]
    bodies = [
        f'{{"data": [{{"ETAPA": "\\u00e9", "CODTURMA": {text}}}]}}' for text in literals
    ]
    items_df = feed.read_feed(
        payloads(spark, *bodies, '{"data": [{"ETAPA": "\\ud800"}]}')
    )
    assert values(items_df, "payload_id", "cod_turma", "etapa") == [
        *((payload_id, text, "é") for payload_id, text in enumerate(literals)),
        (len(literals), None, "?"),
    ]


def test_unparseable_numbers_are_flagged_and_reported(spark):
    body = """{"data": [
        {"IDTURMADISC": 6199990017.0, "CODPROVA": "3", "VALOR": null, "NOTA": "7.5"},
        {"IDTURMADISC": 6.1e9, "NOTA": 7.50005},
        {"IDTURMADISC": 5, "NOTA": "7,5"}
    ]}"""
    exploded_df = feed.explode_payloads(payloads(spark, body))
    items_df = feed.extract_payload_items(exploded_df)
    assert values(items_df, "pos", "id_turma_disc", "nota_obtida", "rejected") == [
        (0, 6199990017, Decimal("7.5"), False),
        (1, None, Decimal("7.5001"), True),
        (2, 5, None, True),
    ]
    assert values(find_rejected_cells(exploded_df, feed.PAYLOAD_LAYOUT)) == [
        ("feed_payloads", 0, 1, "IDTURMADISC", "6.1e9"),
        ("feed_payloads", 0, 2, "NOTA", "7,5"),
    ]


def test_scan_documents_derives_student_id_and_order_from_paths(spark, tmp_path):
    (tmp_path / "id_aluno=7").mkdir()
    for name in (
        "id_aluno=7/read 10.json",
        "id_aluno=7/read 9.json",
        "2026-08-01.json",
    ):
        (tmp_path / name).write_text('{\n"data": [{}]\n}')
    documents_df = feed.scan_documents(spark.read, str(tmp_path), student=3)
    sorted_rows = feed.parse_payloads(documents_df).orderBy("sent").collect()
    assert [
        (row.file.rpartition("/")[2], row.id_aluno, row.verdict) for row in sorted_rows
    ] == [
        ("2026-08-01.json", 3, "ok"),
        ("read%209.json", 7, "ok"),
        ("read%2010.json", 7, "ok"),
    ]


def test_validation_quarantines_malformed_bodies_unchanged(spark, store):
    verdicts_df = validate_payloads(
        store, payloads(spark, '{"data": [{}, {}]}', "{}", ' {"da\n', None)
    )
    assert values(verdicts_df) == [
        (0, 1, "ok", 2),
        (1, 1, "empty", 0),
        (2, 1, "malformed", 0),
        (3, 1, "malformed", 0),
    ]
    quarantined_df = store.read(QUARANTINED_PAYLOADS)
    assert values(quarantined_df, "payload_id", "body") == [(2, ' {"da\n'), (3, None)]


def test_non_utf8_document_is_malformed(spark, tmp_path):
    (tmp_path / "feed.json").write_bytes('{"data": [{"ETAPA": "é"}]}'.encode("latin-1"))
    parsed_df = feed.parse_payloads(feed.scan_documents(spark.read, str(tmp_path)))
    assert values(parsed_df, "verdict") == [("malformed",)]


def test_malformed_delivery_lines_are_quarantined(spark, tmp_path):
    valid_record = {"payload_id": 1, "id_aluno": 1, "body": '{"data": [{}]}'}
    lines = [
        json.dumps(valid_record),
        '{"payload_id": 2, "id_al',
        json.dumps(valid_record | {"id_aluno": None}),
    ]
    (tmp_path / "feed.jsonl").write_text("\n".join(lines))
    parsed_df = feed.parse_payloads(feed.scan_deliveries(spark.read, str(tmp_path)))
    assert values(feed.filter_malformed_payloads(parsed_df), "body") == [
        (valid_record["body"],),
        (lines[1],),
    ]
