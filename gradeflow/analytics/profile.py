"""Column-level profiling of stored tables."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, inline, lit, struct

from gradeflow.sources.tables import TableSource


def describe_tables(source: TableSource, table_names: Iterable[str]) -> DataFrame:
    """Return one row per column with its data type, table row count and non-null count."""
    return reduce(
        DataFrame.unionByName,
        (_describe_table(name, source.read(name)) for name in table_names),
    )


def _describe_table(table_name: str, df: DataFrame) -> DataFrame:
    column_stats = [
        struct(
            lit(table_name).alias("table_name"),
            lit(column).alias("column_name"),
            lit(data_type).alias("data_type"),
            count("*").alias("table_rows"),
            count(column).alias("filled"),
        )
        for column, data_type in df.dtypes
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))
