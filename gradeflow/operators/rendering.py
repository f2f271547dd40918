"""Render each student's report as text and embed it in an LLM prompt."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    greatest,
    length,
    lit,
    lpad,
    sort_array,
    struct,
    transform,
)

from gradeflow.schemas import SCORE, STUDENT_KEY
from gradeflow.scheme import DEFAULT_SCHEME, GradingScheme

DEFAULT_PROMPT = (
    "You are a study adviser. Review these results:\n"
    "{table}\n"
    "Write an overview, a risk analysis against the pass mark {pass_mark}, and an action plan."
)


def render_tables(report: DataFrame) -> DataFrame:
    """Render the performance report as one right-aligned table per student, in ``table_text``.

    Lines are ordered by code, name (nulls last), score and status. A student's lines are collected
    into a single value, but there is only one per course and weights row, regardless of the
    number of underlying assessments or feed items.
    """
    course_name = col("disciplina")
    score = col("nota_final_ponderada")
    cells = {
        "cod_disc": col("cod_disc"),
        "disciplina": coalesce(course_name, lit("")),
        "meta_aprovacao": col("meta_aprovacao").cast(SCORE).cast("string"),
        "nota_final_ponderada": score.cast(SCORE).cast("string"),
        "status": col("status"),
    }
    formatted_df = report.select(
        *STUDENT_KEY,
        course_name.isNull().alias("unnamed"),
        score.alias("score"),
        *(text.alias(header) for header, text in cells.items()),
    )
    sortable_row = struct(
        "cod_disc", "unnamed", "disciplina", "score", *list(cells)[2:]
    )
    students = formatted_df.groupBy(*STUDENT_KEY).agg(
        sort_array(collect_list(sortable_row)).alias("rows"),
        *(
            greatest(F.max(length(header)), lit(len(header))).alias(f"width_{header}")
            for header in cells
        ),
    )

    def format_row(row: Column) -> Column:
        padded = (lpad(row[header], col(f"width_{header}"), " ") for header in cells)
        return concat_ws(" ", *padded)

    headers = struct(*(lit(header).alias(header) for header in cells))
    table = concat_ws("\n", format_row(headers), transform("rows", format_row))
    return students.select(*STUDENT_KEY, table.alias("table_text"))


def build_prompts(
    report: DataFrame,
    scheme: GradingScheme = DEFAULT_SCHEME,
    template: str = DEFAULT_PROMPT,
) -> DataFrame:
    """Build one ``prompt`` per student in the performance report.

    ``template`` must contain ``{table}`` exactly once and may contain ``{pass_mark}``.
    """
    if template.count("{table}") != 1:
        raise ValueError("the prompt template must hold {table} exactly once")
    prefix, suffix = template.replace("{pass_mark}", str(scheme.pass_mark)).split(
        "{table}"
    )
    prompt = concat(lit(prefix), col("table_text"), lit(suffix))
    return render_tables(report).select(*STUDENT_KEY, prompt.alias("prompt"))
