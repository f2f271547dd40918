"""Tests that parse the generated XLSX workbooks with the standard library."""

import io
import posixpath
import zipfile
from collections import Counter
from xml.etree import ElementTree

from gradeflow.operators.reports import (
    compute_column_widths,
    detail_report,
    display_headers,
)
from gradeflow.operators.workbooks import SHEET_PART, student_workbooks
from gradeflow.queries import context
from gradeflow.queries.catalog import QUERIES
from tests.support import gradebook, values


def read_workbook_parts(workbook):
    with zipfile.ZipFile(io.BytesIO(workbook)) as archive:
        return {
            name: ElementTree.fromstring(archive.read(name))
            for name in archive.namelist()
        }


def read_workbook_rows(workbook):
    def parse_cell(cell):
        text = "".join(cell.itertext())
        if cell.get("t") == "inlineStr":
            return text
        return float(text) if text else None

    return [
        tuple(map(parse_cell, row))
        for row in read_workbook_parts(workbook)[SHEET_PART].findall(".//{*}row")
    ]


def test_workbook_rows_match_detail_report(spark, data_dir):
    actual_rows = Counter()
    for student_id, course_count, workbook in QUERIES["student_workbooks"](
        spark, data_dir
    ).collect():
        header, *rows = read_workbook_rows(workbook)
        assert header == tuple(display_headers().values())
        assert len(rows) == course_count
        assert [row[0] for row in rows] == sorted(row[0] for row in rows)
        actual_rows.update((student_id, *row) for row in rows)
    assert actual_rows == Counter(
        values(detail_report(context.gradebook(spark, data_dir)))
    )


def test_workbook_has_column_widths_escaped_text_and_valid_relationships(spark):
    sample_gradebook = gradebook(
        spark, [{"disciplina": "=1+1 <b>&amp;</b> %s\x00", "grades": {"T1": -1234.5}}]
    )
    workbook = student_workbooks(sample_gradebook).first().workbook
    assert (
        read_workbook_rows(workbook)[1][1]
        == "=1+1 <b>&amp;</b> %s\N{REPLACEMENT CHARACTER}"
    )

    parts = read_workbook_parts(workbook)
    widths = [
        int(column.get("width")) for column in parts[SHEET_PART].findall(".//{*}col")
    ]
    assert widths == [
        width for _, _, width in values(compute_column_widths(sample_gradebook))
    ]
    referenced_parts = {
        posixpath.join(name.split("_rels/")[0], relationship.get("Target"))
        for name, relationships in parts.items()
        if name.endswith(".rels")
        for relationship in relationships
    }
    overrides = parts["[Content_Types].xml"].findall("{*}Override")
    declared_parts = {part.get("PartName")[1:] for part in overrides}
    assert (
        referenced_parts
        == declared_parts
        == {"xl/workbook.xml", "xl/styles.xml", SHEET_PART}
    )
    assert referenced_parts <= parts.keys()
