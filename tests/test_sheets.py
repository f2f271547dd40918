"""Tests for reading manually maintained CSV files. The malformed files are synthetic."""

from unittest import mock

import pytest

from gradeflow.schemas import ID, TEXT, build_schema
from gradeflow.sources import sheets
from gradeflow.sources.sheets import UnreadableSheetError, read_sheet, write_sheet
from tests.awkward import NAMES
from tests.support import make_df, values


def read(spark, tmp_path, content):
    file = tmp_path / "sheet [1].csv"
    file.write_bytes(content if isinstance(content, bytes) else content.encode())
    return values(read_sheet(spark, str(file), ["a", "b"]))


def test_selects_columns_by_name_and_preserves_line_order(spark, tmp_path):
    content = 'b,extra,a\n1,x,"two\nlines, ""quoted"""\n\n#2,y, 5" disk \n3'
    assert read(spark, tmp_path, content) == [
        (1, 'two\nlines, "quoted"', "1"),
        (2, ' 5" disk ', "#2"),
        (3, None, "3"),
    ]


@pytest.mark.parametrize("header", ['"a","b",c', "line_no,b,a"])
def test_reads_spreadsheet_export_with_byte_order_mark(spark, tmp_path, header):
    content = f"\N{BYTE ORDER MARK}{header}\r\n1,é,1\r\n"
    assert read(spark, tmp_path, content) == [(1, "1", "é")]


def test_accepts_mixed_line_endings_and_preserves_quoted_newlines(spark, tmp_path):
    content = 'a,b\r\n1,2\r\n3,4\n"x\r\ny","z\r"\r\n\r\n  \n5\r\n'
    assert [line[1:] for line in read(spark, tmp_path, content)] == [
        ("1", "2"),
        ("3", "4"),
        ("x\r\ny", "z\r"),
        ("5", None),
    ]


def test_accepts_bare_carriage_return_line_endings(spark, tmp_path):
    assert read(spark, tmp_path, "a,b\r1,2\r3,4\r") == [(1, "1", "2"), (2, "3", "4")]


def test_reads_directory_in_filename_order_with_per_file_headers(spark, tmp_path):
    (tmp_path / "2.csv").write_text("b,a\n,third\n")
    (tmp_path / "1.csv").write_text("a,b\nfirst,\nsecond,\n")
    lines = values(read_sheet(spark, str(tmp_path), ["a"]))
    assert [text for _, text in lines] == ["first", "second", "third"]


def test_reads_unnumbered_files_in_one_scan_with_per_file_line_numbers(spark, tmp_path):
    names = sorted(
        f"{stem}{n}.csv" for stem in ("a b", "a+b", "a%20b", "é [x]") for n in range(10)
    )
    expected = []
    for file_no, name in enumerate(names):
        lines = {file_no * 10**10 + n: f"{name}:{n}" for n in range(1, file_no % 4 + 1)}
        (tmp_path / name).write_text(
            "\n".join(["a", *lines.values()]), encoding="utf-8"
        )
        expected += lines.items()
    with mock.patch.object(
        sheets, "_split_lines", wraps=sheets._split_lines
    ) as scan_spy:
        assert values(read_sheet(spark, str(tmp_path), ["a"])) == expected
    assert scan_spy.call_count == 1


def test_rejects_sheet_when_one_file_in_shared_scan_is_malformed(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text("a,b\n1,2\n7,5,3\n")
    with pytest.raises(UnreadableSheetError, match="line 10000000002"):
        read_sheet(spark, str(tmp_path), ["a"])


def test_sheet_round_trips_through_write_and_read(spark, tmp_path):
    texts = [name for name in NAMES if name != ""] + [
        "line_no",
        "\N{REPLACEMENT CHARACTER}",
        '"',
    ]
    rows = [{"line_no": 10 * index, "a": text} for index, text in enumerate(texts)]
    source_df = make_df(spark, build_schema(a=TEXT, line_no=ID), rows).repartition(3)
    write_sheet(source_df, str(tmp_path / "sheet"))
    result_df = read_sheet(spark, str(tmp_path / "sheet"), ["a"])
    assert values(result_df) == values(source_df, "line_no", "a")


@pytest.mark.parametrize(
    "content",
    [
        "",
        "a,B\n1,2\n",
        "a;b\n1;2\n",
        "a,b\n1,2\n7,5,3\n",
        "a,b\n1,2\n1,2,3,4,5\n",
        'a,b\n1,"never closed\n3,4\n',
        "line_no,a,b\nten,1,2\n",
        "a,b\n1,é\n".encode("latin-1"),
        bytes(range(256)),
        pytest.param("a,b" + ",c" * 40_000 + "\n1,2\n", id="endless header"),
    ],
)
def test_rejects_entire_malformed_sheet(spark, tmp_path, content):
    with pytest.raises(UnreadableSheetError):
        read(spark, tmp_path, content)


def test_missing_sheet_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_sheet(spark, str(tmp_path / "absent.csv"), ["a"])


def test_single_student_overrides_do_not_require_student_column(spark, tmp_path):
    file = tmp_path / "corrections.csv"
    file.write_text(
        "prova,nota_obtida,id_turma_disc,cod_prova,disciplina,etapa,valor_maximo,data_prova\n"
        "T1, 7.5 ,12.0,NA,None,na,N/A,\n"
        'T2,"7,5",12,1,x,x,10,x'
    )
    overrides_df = sheets.cast_overrides(
        sheets.read_override_lines(spark, str(file), student=5)
    )
    assert values(overrides_df) == [
        (1, 5, 12, None, None, "T1", "na", None, 7.5, None, False),
        (2, 5, 12, 1, "x", "T2", "x", 10, None, "x", True),
    ]
