"""Normalize user-entered text for comparison."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_replace, translate, trim, upper


def loose_text(text: Column) -> Column:
    """Trim spaces and lowercase A-Z, preserving accented letters. Blank text becomes null."""
    return nullif(translate(trim(text), ascii_uppercase, ascii_lowercase), lit(""))


def bare_label(label: Column) -> Column:
    """Keep only ASCII letters and digits, uppercased: ``p1`` and ``P-1`` both become ``P1``."""
    return upper(regexp_replace(label, "[^A-Za-z0-9]", ""))
