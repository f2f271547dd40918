"""I/O for the two manually maintained CSV sheets: course weights and grade overrides.

A sheet is a UTF-8 file with a header line, or a folder of such files. Columns are resolved by
name, so their order does not matter and extra columns are ignored.
"""

import csv
from collections import defaultdict
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    is_valid_utf8,
    lit,
    monotonically_increasing_id,
    replace,
    rtrim,
    trim,
    url_decode,
    when,
)
from pyspark.sql.types import StructField, StructType

from gradeflow.functions.numbers import parse_id
from gradeflow.operators.coercion import InputLayout, coerce
from gradeflow.operators.joins import lookup
from gradeflow.schemas import (
    ASSESSMENTS,
    DEFAULT_STUDENT,
    ID,
    TEXT,
    WEIGHTS,
    build_schema,
)
from gradeflow.sources.files import StoragePath, literal_path
from gradeflow.sources.workspace import materialize

# Strings that users and spreadsheet programs write for a missing value.
MISSING_MARKERS = ("", "NA", "N/A", "NaN", "NULL", "null", "None")

# Standard CSV: quotes are doubled, quoted cells may span lines and whitespace is preserved.
CSV_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

OVERRIDE_LAYOUT = InputLayout(
    name="notas_manuais",
    schema=StructType([StructField("line_no", ID), *ASSESSMENTS]),
    record_id="line_no",
    missing=MISSING_MARKERS,
)

WEIGHT_LAYOUT = InputLayout(
    name="pesos_csv", schema=WEIGHTS, record_id="line_no", missing=MISSING_MARKERS
)

# Each file's line numbers are offset by this value times its zero-based index in the folder.
_LINES_PER_FILE = 10**10
_MAX_HEADER_BYTES = 1 << 16
_MAX_CONCURRENT_HEADER_READS = 16
_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+"[^,]*+|[^",][^,]*+|)'


class UnreadableSheetError(ValueError):
    """Raised when a sheet is missing a column, is not UTF-8, or has a malformed line."""


class _CsvFormat(NamedTuple):
    """A file's header and line separator. Files with the same format are read in one scan."""

    header: tuple[str, ...]
    line_end: str


def read_weight_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a weights sheet as strings."""
    return read_sheet(spark, path, WEIGHTS.names)


def read_override_lines(
    spark: SparkSession, path: str, student: int = DEFAULT_STUDENT
) -> DataFrame:
    """Read an overrides sheet as strings. A missing ``id_aluno`` column defaults to ``student``."""
    return read_sheet(
        spark, path, ASSESSMENTS.names, defaults={"id_aluno": str(student)}
    )


def cast_weights(lines: DataFrame) -> DataFrame:
    """Cast weights sheet lines to the weights schema. Sums and duplicates are not validated."""
    return coerce(lines, WEIGHT_LAYOUT).drop("rejected")


def cast_overrides(lines: DataFrame) -> DataFrame:
    """Cast overrides sheet lines to the assessments schema, plus ``line_no`` and ``rejected``."""
    return coerce(lines, OVERRIDE_LAYOUT)


def read_sheet(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    defaults: dict[str, str] | None = None,
) -> DataFrame:
    """Read the given columns of a sheet as strings, plus a ``line_no`` ordering column.

    A sheet may supply its own ``line_no`` column, which is useful when a job writes it as many
    part files. Otherwise lines are numbered from 1 after the header, with files in name order.
    Columns listed in ``defaults`` are optional. The sheet is materialized and fully validated
    before it is returned, so it is never partially applied, even if the source is overwritten.

    Raises:
        FileNotFoundError: if the sheet does not exist.
        UnreadableSheetError: if any of its files is unreadable.
    """
    defaults = defaults or {}
    files = StoragePath(spark, path).entries()
    if not files:
        raise FileNotFoundError(f"there is no sheet at {path}")
    with ThreadPoolExecutor(_MAX_CONCURRENT_HEADER_READS) as pool:
        formats = list(pool.map(partial(_detect_csv_format, spark), files))
    offsets_by_format = defaultdict(dict)
    for file_index, (file, fmt) in enumerate(zip(files, formats, strict=True)):
        if missing_cols := [
            name for name in columns if name not in (*fmt.header, *defaults)
        ]:
            raise UnreadableSheetError(f"{file} lacks the columns {missing_cols}")
        offsets_by_format[fmt][file] = file_index * _LINES_PER_FILE

    def resolve_column(name: str, header: Sequence[str]) -> Column:
        column = (
            col(f"cell_{header.index(name)}") if name in header else lit(defaults[name])
        )
        return column.alias(name)

    scans = [
        _scan(spark, offsets, fmt).select(
            "line_no",
            "well_formed",
            "source_text",
            *(resolve_column(c, fmt.header) for c in columns),
        )
        for fmt, offsets in offsets_by_format.items()
    ]
    lines = reduce(DataFrame.unionByName, scans)
    has_replacement_char = concat_ws("", *lines.columns).contains(
        "\N{REPLACEMENT CHARACTER}"
    )
    lines = materialize(
        lines.withColumn("garbled", has_replacement_char).drop("source_text")
    )
    _validate_lines(lines, path, files)
    return lines.drop("well_formed", "garbled")


def write_sheet(rows: DataFrame, path: str) -> None:
    """Write rows to a new folder of CSV files that `read_sheet` can read."""
    rows.write.options(header=True, **CSV_DIALECT).csv(path)


def _detect_csv_format(spark: SparkSession, file: str) -> _CsvFormat:
    first_line, _, rest = (
        StoragePath(spark, file).first_line(2 * _MAX_HEADER_BYTES).partition("\r")
    )
    if len(first_line.encode()) > _MAX_HEADER_BYTES:
        raise UnreadableSheetError(
            f"the header of {file} is longer than {_MAX_HEADER_BYTES} bytes"
        )
    return _CsvFormat(tuple(next(csv.reader([first_line]))), "\r" if rest else "\n")


def _scan(
    spark: SparkSession, offsets: Mapping[str, int], form: _CsvFormat
) -> DataFrame:
    """Read the data lines of files that share a format, adding ``line_no`` and ``well_formed``.

    ``offsets`` maps each file to the offset used when its line numbers have to be generated.
    """
    lines = _split_lines(spark, list(offsets), form)
    if "line_no" in form.header:
        line_no = col(f"cell_{form.header.index('line_no')}")
        lines = lines.filter(~line_no.eqNullSafe("line_no")).withColumn(
            "line_no", parse_id(line_no)
        )
    else:
        lines = _add_line_numbers(lines, offsets)
    is_valid = col("source_text").rlike(
        rf"\A{_CELL_PATTERN}(?:,{_CELL_PATTERN}){{0,{len(form.header) - 1}}}+\z"
    )
    return lines.withColumn(
        "well_formed", is_valid.eqNullSafe(True) & col("line_no").isNotNull()
    )


def _add_line_numbers(lines: DataFrame, offsets: Mapping[str, int]) -> DataFrame:
    """Drop each file's header and add a ``line_no`` that counts from the file's offset."""
    # In multiLine mode, each file is read sequentially by a single task.
    indexed_df = lines.withColumn("place", monotonically_increasing_id())
    if len(offsets) == 1:
        indexed_df = indexed_df.withColumns(
            {"top": lit(0), "offset": lit(*offsets.values())}
        )
    else:
        # Spark URI-encodes the name; escape literal plus signs so they are not decoded as spaces.
        file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
        indexed_df = materialize(indexed_df.withColumn("file", file_name))
        file_names = [file.rpartition("/")[2] for file in offsets]
        offsets_table = pa.table({"file": file_names, "offset": list(offsets.values())})
        headers_df = indexed_df.groupBy("file").agg(F.min("place").alias("top"))
        headers_df = headers_df.join(
            lines.sparkSession.createDataFrame(offsets_table), "file"
        )
        indexed_df = lookup(indexed_df, headers_df, ["file"])
    position = col("place") - col("top")
    return indexed_df.filter(position > 0).withColumn(
        "line_no", position + col("offset")
    )


def _split_lines(
    spark: SparkSession, files: Sequence[str], form: _CsvFormat
) -> DataFrame:
    """Parse each non-blank line into positional cell columns and its raw ``source_text``.

    Spark silently lets an unclosed quote consume the rest of a file, and exposes a line's raw text
    only on a schema mismatch. An extra schema column forces that mismatch for every line.
    Files edited by several people can mix LF and CRLF, so the CR is trimmed line by line.
    """
    cell_cols = [f"cell_{index}" for index in range(len(form.header) + 1)]
    lines = (
        spark.read.schema(
            build_schema(**dict.fromkeys([*cell_cols, "source_text"], TEXT))
        )
        .options(
            columnNameOfCorruptRecord="source_text",
            lineSep=form.line_end,
            **CSV_DIALECT,
        )
        .csv(list(map(literal_path, files)))
    )
    source_text = col("source_text")
    trim_chars = when(source_text.contains('\r"'), "").otherwise("\r")
    non_blank_df = lines.filter(~trim(source_text).eqNullSafe(""))
    return non_blank_df.withColumns(
        {name: rtrim(name, trim_chars) for name in cell_cols}
    )


def _validate_lines(lines: DataFrame, path: str, files: Sequence[str]) -> None:
    is_malformed = ~col("well_formed")
    stats = lines.agg(
        count_if(is_malformed).alias("broken"),
        F.min(when(is_malformed, col("line_no"))).alias("first_broken"),
        count_if("garbled").alias("garbled"),
    ).first()
    if stats.broken:
        raise UnreadableSheetError(
            f"{path} has {stats.broken} lines with an unclosed quote, too many cells or no number;"
            f" see line {stats.first_broken}"
        )
    if stats.garbled:
        text_df = lines.sparkSession.read.text(list(map(literal_path, files)))
        if not text_df.filter(~is_valid_utf8("value")).isEmpty():
            raise UnreadableSheetError(f"{path} is not UTF-8 text")
