"""Coerce raw text into typed rows and report every cell that fails to parse."""

from __future__ import annotations

import operator
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import DataType, DecimalType, StructType

from gradeflow.functions.numbers import parse_decimal, parse_id
from gradeflow.schemas import TEXT


@dataclass(frozen=True)
class InputLayout:
    """Mapping from the columns of an input source to a target schema.

    Attributes:
        name: source name reported with rejected cells.
        schema: target schema.
        record_id: input column that identifies a payload or a line.
        position: optional input column that distinguishes rows within one payload.
        renamed: mapping from target to input column names, where they differ.
        missing: sentinel strings that represent a missing value in any cell.
    """

    name: str
    schema: StructType
    record_id: str
    position: str | None = None
    renamed: Mapping[str, str] = field(default_factory=dict)
    missing: tuple[str, ...] = ()

    def input_name(self, column: str) -> str:
        """Return the input column name for a target column."""
        return self.renamed.get(column, column)

    def only(self, columns: Collection[str]) -> InputLayout:
        """Return a copy of the layout restricted to the given target columns."""
        return replace(
            self, schema=StructType([c for c in self.schema if c.name in columns])
        )


def coerce(df: DataFrame, layout: InputLayout, *extra_cols: Column) -> DataFrame:
    """Return the typed columns of ``layout``, a ``rejected`` flag, and ``extra_cols``.

    A number that fails to parse becomes null, and its row is kept but flagged as rejected.
    Text is never trimmed or normalized.
    """
    numeric_types = _get_numeric_string_columns(df, layout)
    columns, rejected = [], lit(False)
    for column in layout.schema:
        name = layout.input_name(column.name)
        value = raw_value = col(name)
        if name in numeric_types:
            value = _parse(raw_value, column.dataType)
            rejected |= _is_present(raw_value, layout) & value.isNull()
        elif column.dataType == TEXT and layout.missing:
            value = when(_is_present(raw_value, layout), raw_value)
        columns.append(value.alias(column.name))
    return df.select(*columns, rejected.alias("rejected"), *extra_cols)


def find_rejected_cells(df: DataFrame, layout: InputLayout) -> DataFrame:
    """Return one row for each cell that `coerce` rejects, with its location in the input."""
    numeric_types = _get_numeric_string_columns(df, layout)
    location_cols = [
        lit(layout.name).alias("source_table"),
        col(layout.record_id).alias("record_id"),
        (col(layout.position) if layout.position else lit(0)).alias("pos"),
    ]
    text = col("raw_text")
    parse_failures = (
        col("column_name").isin(
            [name for name in numeric_types if numeric_types[name] == dtype]
        )
        & _parse(text, dtype).isNull()
        for dtype in dict.fromkeys(numeric_types.values())
    )
    cells = df.unpivot(location_cols, list(numeric_types), "column_name", "raw_text")
    return cells.filter(
        _is_present(text, layout) & reduce(operator.or_, parse_failures)
    )


def _get_numeric_string_columns(
    df: DataFrame, layout: InputLayout
) -> dict[str, DataType]:
    """Map each input column that stores numbers as strings to its target type."""
    target_types = {
        layout.input_name(column.name): column.dataType for column in layout.schema
    }
    return {
        name: dtype
        for name, dtype in target_types.items()
        if dtype != TEXT and df.schema[name].dataType == TEXT
    }


def _is_present(text: Column, layout: InputLayout) -> Column:
    return text.isNotNull() & ~text.isin(list(layout.missing))


def _parse(text: Column, dtype: DataType) -> Column:
    return (
        parse_decimal(text, dtype) if isinstance(dtype, DecimalType) else parse_id(text)
    )
