"""Numeric parsing, formatting and aggregation helpers."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    lit,
    regexp_extract,
    regexp_replace,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType

_MANTISSA_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
_DECIMAL_PATTERN = rf"\A *+{_MANTISSA_PATTERN} *+\z"
_SCIENTIFIC_PATTERN = rf"\A *+{_MANTISSA_PATTERN}[eE][+-]?+[0-9]++ *+\z"
_INTEGER_PATTERN = r"\A *+([+-]?+[0-9]++)(?:\.0)? *+\z"


def parse_decimal(text: Column, dtype: DecimalType) -> Column:
    """Parse decimals like ``7``, `` .5 ``, ``+7.`` or ``7.5E+00``, rounding ties away from zero.

    Returns null for other formats, such as ``7,5`` or ``NaN``, and values that overflow ``dtype``.
    Scientific notation is range-checked as a double first, so ``1e-999999999`` is never expanded.
    """
    magnitude = F.abs(text.try_cast("double"))
    scientific = when(magnitude < 10.0 ** -(dtype.scale + 1), lit(0).cast(dtype)).when(
        magnitude < 10.0**dtype.precision, text.try_cast(dtype)
    )
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast(dtype)).when(
        text.rlike(_SCIENTIFIC_PATTERN), scientific
    )


def parse_id(text: Column) -> Column:
    """Parse a 64-bit id written as ``12`` or ``12.0``; ``12.5`` and ``#12`` return null."""
    return regexp_extract(text, _INTEGER_PATTERN, 1).try_cast("bigint")


def short_text(number: Column) -> Column:
    """Format a decimal of scale 1 or more as ``6.0``, ``1.5`` or ``1.88``, with no exponent."""
    return regexp_replace(number.cast("string"), r"(\.[0-9]+?)0+\z", "$1")


def total(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of one or more columns."""
    return reduce(operator.add, columns)


def exact_mean(number: Column | str) -> Column:
    """Aggregate the mean as the exact decimal sum over the count; ``avg`` would lose precision."""
    return try_divide(F.sum(number).cast("double"), count(number))
