"""Build the performance report and the detailed grade sheet, including the sheet's layout."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    inline,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DecimalType

from gradeflow.functions.grading import (
    effective_grade,
    grade_literal,
    points_missing,
    status_text,
)
from gradeflow.functions.numbers import short_text
from gradeflow.operators.joins import run_partitioned_by
from gradeflow.operators.scoring import Gradebook
from gradeflow.schemas import STUDENT_KEY, TEXT
from gradeflow.scheme import DEFAULT_SCHEME, GradingScheme, grade_column

# Column width is the longest text length plus padding, and at least the minimum width.
WIDTH_PADDING = 3
MINIMUM_WIDTH = 10


def performance_report(book: Gradebook, by: Sequence[str] = STUDENT_KEY) -> DataFrame:
    """Return each course's weighted score after make-up exams and the points needed to pass."""
    return build_report_rows(book.scores(by), book.scheme, by)


def report_per_student(book: Gradebook) -> DataFrame:
    """Build `performance_report`, shuffling sections and grades once; see `run_partitioned_by`."""

    def build_report(sections: DataFrame, assessments: DataFrame) -> DataFrame:
        return performance_report(
            replace(book, sections=sections, assessments=assessments)
        )

    return run_partitioned_by(
        "id_aluno", [book.sections, book.assessments], build_report
    )


def detail_report(book: Gradebook, by: Sequence[str] = STUDENT_KEY) -> DataFrame:
    """Return the grade sheet: effective component grades, pass mark, score and status."""
    return cast_decimals_to_double(build_sheet_rows(book.scores(by), book.scheme, by))


def build_report_rows(
    scores: DataFrame, scheme: GradingScheme, by: Sequence[str] = STUDENT_KEY
) -> DataFrame:
    """Convert scored courses to performance report rows.

    The pass check uses the rounded score; missing points are computed from the raw score.
    """
    score = col("score")
    return scores.select(
        *by,
        "cod_disc",
        "disciplina",
        grade_literal(scheme.pass_mark).cast("double").alias("meta_aprovacao"),
        score.cast("double").alias("nota_final_ponderada"),
        status_text(score, points_missing(col("raw_score"), scheme), scheme).alias(
            "status"
        ),
    )


def build_sheet_rows(
    scores: DataFrame, scheme: GradingScheme, by: Sequence[str] = STUDENT_KEY
) -> DataFrame:
    """Convert scored courses to grade sheet rows, keeping numeric columns as decimals.

    Missing points are computed from the rounded score here, so the displayed values add up.
    """
    score = col("score")
    return scores.select(
        *by,
        col("cod_disc").alias("codigo"),
        "disciplina",
        *(
            effective_grade(label, scheme).alias(grade_column(label))
            for label in scheme.components
        ),
        grade_literal(scheme.pass_mark).alias("meta"),
        score.alias("nota_atual"),
        status_text(score, points_missing(score, scheme), scheme).alias("status"),
    )


def cast_decimals_to_double(sheet: DataFrame) -> DataFrame:
    """Cast decimal columns to double, as downstream consumers expect."""
    decimal_cols = [
        field.name for field in sheet.schema if isinstance(field.dataType, DecimalType)
    ]
    return sheet.withColumns({name: col(name).cast("double") for name in decimal_cols})


def display_headers(scheme: GradingScheme = DEFAULT_SCHEME) -> dict[str, str]:
    """Map grade sheet column names to their headers, in display order."""
    return {
        "codigo": "Código",
        "disciplina": "Disciplina",
        **{grade_column(label): label for label in scheme.components},
        "meta": "Meta",
        "nota_atual": "Nota Atual",
        "status": "Status",
    }


def label_columns(
    sheet: DataFrame, scheme: GradingScheme = DEFAULT_SCHEME
) -> DataFrame:
    """Rename grade sheet columns to their display headers."""
    headers = display_headers(scheme)
    return sheet.toDF(*(headers.get(name, name) for name in sheet.columns))


def unlabel_columns(
    sheet: DataFrame, scheme: GradingScheme = DEFAULT_SCHEME
) -> DataFrame:
    """Restore the original column names, reversing `label_columns`."""
    names_by_header = {header: name for name, header in display_headers(scheme).items()}
    return sheet.toDF(
        *(names_by_header.get(header, header) for header in sheet.columns)
    )


def compute_column_widths(
    book: Gradebook, by: Sequence[str] = STUDENT_KEY
) -> DataFrame:
    """Compute the display width of each grade sheet column across all students."""
    sheet = build_sheet_rows(book.scores(by), book.scheme, by)
    widths = [
        struct(
            lit(column_no).alias("column_no"),
            lit(header).alias("header"),
            column_width(sheet, name, header).alias("width"),
        )
        for column_no, (name, header) in enumerate(
            display_headers(book.scheme).items(), start=1
        )
    ]
    return sheet.agg(array(*widths).alias("widths")).select(inline("widths"))


def column_width(sheet: DataFrame, col_name: str, header: str) -> Column:
    """Return an aggregate for a `build_sheet_rows` column's width, ignoring nulls and zeros."""
    text = col(col_name)
    if sheet.schema[col_name].dataType != TEXT:
        text = when(text != 0, short_text(text))
    max_length = greatest(F.max(length(text)), lit(len(header)))
    return greatest(max_length + WIDTH_PADDING, lit(MINIMUM_WIDTH))
