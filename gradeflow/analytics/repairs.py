"""Suggest corrections for unparseable numeric values, for manual review."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    regexp_extract,
    translate,
    trim,
    try_divide,
    when,
)

from gradeflow.scheme import DEFAULT_SCHEME, GradingScheme

_NUMBER_PATTERN = r"[+-]?[0-9]++(?:[.,][0-9]++)?"


def repair_suggestions(
    rejected_cells: DataFrame, scheme: GradingScheme = DEFAULT_SCHEME
) -> DataFrame:
    """Group rejected cells by raw text, with the detected format (``habit``) and a ``suggestion``.

    Recognized formats are a decimal comma (``7,5``), a percentage (``25%``), a fraction (``15/20``)
    and a unit suffix (``7 pts``). Percentages and fractions are scaled to 1 in weight columns and
    to the maximum grade elsewhere. Suggestions are never applied during a load.
    """
    text = trim("raw_text")

    def matches_format(suffix_pattern: str) -> Column:
        return text.rlike(rf"\A{_NUMBER_PATTERN}{suffix_pattern}\z")

    def extract_number(pattern: str) -> Column:
        return translate(regexp_extract(text, pattern, 1), ",", ".").try_cast("double")

    number_format = (
        when(matches_format("") & text.contains(","), "decimal_comma")
        .when(matches_format(" *%"), "percentage")
        .when(matches_format(f" */ *{_NUMBER_PATTERN}"), "fraction")
        .when(matches_format(" +[A-Za-z]+"), "unit")
    )
    value = extract_number(f"({_NUMBER_PATTERN})")
    scale = when(col("column_name").startswith("peso_"), 1).otherwise(
        float(scheme.top_grade)
    )
    suggestion = (
        when(col("habit") == "percentage", value * scale / 100)
        .when(
            col("habit") == "fraction",
            try_divide(value * scale, extract_number(f"/ *({_NUMBER_PATTERN})")),
        )
        .when(col("habit").isNotNull(), value)
    )
    return (
        rejected_cells.groupBy("source_table", "column_name", "raw_text")
        .agg(count("*").alias("cells"))
        .withColumn("habit", number_format)
        .withColumn("suggestion", suggestion)
    )
