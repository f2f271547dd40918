"""Helpers for building small tables and comparing results."""

import io
import math
import os
import re
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from gradeflow.operators.scoring import Gradebook
from gradeflow.schemas import (
    ASSESSMENTS,
    INPUT_TABLES,
    SECTION_KEY,
    SECTIONS,
    STORED_TABLES,
    WEIGHTS,
)
from gradeflow.scheme import DEFAULT_SCHEME, GradingScheme
from gradeflow.sources.store import Store


def get_fixture_dir(name: str) -> str:
    """Return the path of the named fixture directory under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def make_arrow_table(schema: StructType, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from dicts. Missing columns are null; decimals may be plain numbers."""
    decimal_cols = {
        field.name for field in schema if isinstance(field.dataType, DecimalType)
    }

    def coerce_value(name: str, value: object) -> object:
        return (
            Decimal(str(value)) if name in decimal_cols and value is not None else value
        )

    rows = [
        {name: coerce_value(name, value) for name, value in row.items()} for row in rows
    ]
    assert all(set(row) <= set(schema.names) for row in rows)
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping] = ()
) -> DataFrame:
    """Build a DataFrame from dicts. See `make_arrow_table` for the row format."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def values(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(map(tuple, rows.select(*columns or ["*"]).collect()), key=_sort_key)


def gradebook(
    spark: SparkSession,
    sections: Sequence[Mapping],
    weights: Sequence[tuple[str | None, Sequence]] = (),
    scheme: GradingScheme = DEFAULT_SCHEME,
) -> Gradebook:
    """Build a gradebook from sections with ``grades`` keyed by label, and weights by course code.

    Each section defaults to student 1 and course ``C``, with its 1-based list position as its ID.
    """
    section_rows, assessment_rows = [], []
    for section_id, section in enumerate(sections, start=1):
        row = {"id_aluno": 1, "id_turma_disc": section_id, "cod_disc": "C", **section}
        key = {name: row[name] for name in SECTION_KEY}
        for label, grade in row.pop("grades", {}).items():
            assessment_rows.append(key | {"prova": label, "nota_obtida": grade})
        section_rows.append(row)
    weight_rows = [
        dict(zip(WEIGHTS.names, [code, *row], strict=False)) for code, row in weights
    ]
    return Gradebook(
        make_df(spark, SECTIONS, section_rows),
        make_df(spark, ASSESSMENTS, assessment_rows),
        make_df(spark, WEIGHTS, weight_rows),
        scheme,
    )


def populate_store(store: Store, book: Gradebook) -> None:
    """Publish a gradebook's sections, assessments and weights to the store."""
    draft = store.draft()
    draft.replace("materias", book.sections)
    draft.replace("avaliacoes", book.assessments)
    draft.replace("pesos", book.weights)
    draft.publish()


def item(load_id: int, nota: str | None = None, **changes: object) -> dict:
    """Build a feed item, defaulting to the first exam of student 1 in section 1 of course C."""
    return {
        "load_id": load_id,
        "pos": 0,
        "id_aluno": 1,
        "fetched_at": datetime(2026, 8, 1, tzinfo=timezone.utc),
        "idturmadisc": 1,
        "coddisc": "C",
        "prova": "P1",
        "nota": nota,
    } | changes


def final_plan(rows: DataFrame) -> str:
    """Execute ``rows`` and return its final physical plan."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(dfs: Iterable[DataFrame]) -> int:
    """Execute the DataFrames and return the total number of shuffled rows."""
    with redirect_stdout(io.StringIO()) as plans:
        for rows in dfs:
            rows.collect()
            rows.explain("formatted")
    counts = re.findall(r"ShuffleQueryStage.*rowCount=([0-9.E+]+)", plans.getvalue())
    return round(sum(map(float, counts)))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in STORED_TABLES | INPUT_TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return pa.table(connection.sql(sql))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding error."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected), strict=True):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"{got} is not {wanted}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(zip(*table.to_pydict().values(), strict=True), key=_sort_key)


def _sort_key(row: tuple) -> list:
    return [
        (cell is None, round(cell, 7) if isinstance(cell, float) else cell)
        for cell in row
    ]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-11)
    return got == wanted
