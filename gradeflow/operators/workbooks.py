"""Render each student's grade sheet as a formatted Excel workbook.

An ``.xlsx`` file is a ZIP archive of XML parts. Only the worksheet differs between students, and
Spark builds it with string functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    format_string,
    least,
    lit,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
)

from gradeflow.functions.archives import build_zip_archive
from gradeflow.operators.reports import column_width, display_headers, build_sheet_rows
from gradeflow.operators.scoring import Gradebook
from gradeflow.schemas import STUDENT_KEY, TEXT

SHEET_PART = "xl/worksheets/sheet1.xml"

# XML namespaces and static parts of a single-sheet workbook (ECMA-376).
_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_FIXED_PARTS = {
    "[Content_Types].xml": f"""<Types xmlns="{_PACKAGE_NS}/content-types">
        <Default Extension="rels"
                 ContentType="application/vnd.openxmlformats-package.relationships+xml"/>
        <Override PartName="/xl/workbook.xml" ContentType="{_CONTENT_TYPE_PREFIX}.sheet.main+xml"/>
        <Override PartName="/xl/styles.xml" ContentType="{_CONTENT_TYPE_PREFIX}.styles+xml"/>
        <Override PartName="/{SHEET_PART}" ContentType="{_CONTENT_TYPE_PREFIX}.worksheet+xml"/>
    </Types>""",
    "_rels/.rels": f"""<Relationships xmlns="{_PACKAGE_NS}/relationships">
        <Relationship Id="book" Type="{_RELATIONSHIPS_NS}/officeDocument" Target="xl/workbook.xml"/>
    </Relationships>""",
    "xl/_rels/workbook.xml.rels": f"""<Relationships xmlns="{_PACKAGE_NS}/relationships">
        <Relationship Id="sheet" Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/>
        <Relationship Id="styles" Type="{_RELATIONSHIPS_NS}/styles" Target="styles.xml"/>
    </Relationships>""",
    "xl/workbook.xml": f"""<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}">
        <sheets><sheet name="Notas" sheetId="1" r:id="sheet"/></sheets>
    </workbook>""",
    "xl/styles.xml": f"""<styleSheet xmlns="{_MAIN_NS}">
        <fonts>
            <font><sz val="11"/><name val="Calibri"/></font>
            <font><b/><sz val="11"/><color rgb="FFFFFFFF"/><name val="Calibri"/></font>
        </fonts>
        <fills>
            <fill><patternFill patternType="none"/></fill>
            <fill><patternFill patternType="gray125"/></fill>
            <fill><patternFill patternType="solid"><fgColor rgb="FF2F4F4F"/></patternFill></fill>
        </fills>
        <borders><border/><border><bottom style="hair"/></border></borders>
        <cellStyleXfs><xf numFmtId="0" fontId="0" fillId="0" borderId="0"/></cellStyleXfs>
        <cellXfs>
            <xf fontId="0" fillId="0" borderId="0"/>
            <xf fontId="1" fillId="2" borderId="0"><alignment horizontal="center"/></xf>
            <xf fontId="0" fillId="0" borderId="1"><alignment horizontal="left"/></xf>
            <xf fontId="0" fillId="0" borderId="1"><alignment horizontal="center"/></xf>
        </cellXfs>
    </styleSheet>""",
}
_SHEET_TEMPLATE = f'<worksheet xmlns="{_MAIN_NS}"><cols>%s</cols><sheetData>%s%s</sheetData></worksheet>'

# Indexes into the <cellXfs> list of cell formats above.
_HEADER_STYLE = 1
_TEXT_STYLE = 2
_NUMBER_STYLE = 3
_MAX_COLUMN_WIDTH = 255
_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}
_INVALID_XML_CHARS = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"


def student_workbooks(book: Gradebook) -> DataFrame:
    """Return each student's course count (``courses``) and ``.xlsx`` bytes (``workbook``).

    The header row is highlighted, courses are ordered by code, and columns are sized to fit.
    """
    sheet = build_sheet_rows(book.scores(), book.scheme)
    headers = display_headers(book.scheme)
    text_cols = {field.name for field in sheet.schema if field.dataType == TEXT}
    cells = [
        (_text_cell if name in text_cols else _number_cell)(col(name))
        for name in headers
    ]
    widths = [
        format_string(
            f'<col min="{column_no}" max="{column_no}" width="%d" customWidth="1"/>',
            least(column_width(sheet, name, header), lit(_MAX_COLUMN_WIDTH)),
        )
        for column_no, (name, header) in enumerate(headers.items(), start=1)
    ]
    formatted_df = sheet.withColumn("xml", _row(cells))
    students = formatted_df.groupBy(*STUDENT_KEY).agg(
        concat(*widths).alias("columns"),
        sort_array(collect_list(struct("codigo", "xml"))).alias("rows"),
    )
    header_row = _row(
        [_text_cell(lit(header), _HEADER_STYLE) for header in headers.values()]
    )
    sheet_xml = format_string(
        _SHEET_TEMPLATE, "columns", header_row, array_join("rows.xml", "")
    )
    return students.select(
        *STUDENT_KEY,
        size("rows").alias("courses"),
        build_zip_archive(sheet_xml, SHEET_PART, _FIXED_PARTS).alias("workbook"),
    )


def _row(cells: list[Column]) -> Column:
    return concat(lit("<row>"), *cells, lit("</row>"))


def _number_cell(number: Column) -> Column:
    return concat(
        lit(f'<c s="{_NUMBER_STYLE}"><v>'), number.cast("string"), lit("</v></c>")
    )


def _text_cell(text: Column, style: int = _TEXT_STYLE) -> Column:
    """Build an inline string cell, never parsed as a number or formula; empty for null."""
    text = regexp_replace(text, _INVALID_XML_CHARS, "\N{REPLACEMENT CHARACTER}")
    for character, entity in _ESCAPES.items():
        text = replace(text, lit(character), lit(entity))
    opening_tags = lit(f'<c s="{style}" t="inlineStr"><is><t xml:space="preserve">')
    return coalesce(
        concat(opening_tags, text, lit("</t></is></c>")), lit(f'<c s="{style}"/>')
    )
