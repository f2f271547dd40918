"""Synthetic text and tables for the corpus tests."""

import random
from collections.abc import Iterable
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import get_fixture_dir

VOCABULARY = [
    "".join(parts) for parts in product("bdfgklmnprst", "aeiöú", "cjlnrsvz", "aeiou")
]
# Column names that the operators use internally.
COLLIDING_COLUMNS = "doc version row size start end score rank bin node class words copy parts place".split()


def generate_text(seed: object, num_words: int) -> str:
    """Generate synthetic text that is deterministic for a given seed."""
    return " ".join(random.Random(str(seed)).choices(VOCABULARY, k=num_words))


def replace_words(text: str, positions: Iterable[int], tag: object = "") -> str:
    """Replace the words at the given positions with placeholder tokens."""
    words = text.split()
    for pos in positions:
        words[pos] = f"edit{tag}x{pos}"
    return " ".join(words)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple] = ()) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])`` tuples, adding `COLLIDING_COLUMNS`."""
    schema = pa.schema(
        {"doc_id": pa.int64()}
        | dict.fromkeys(["text", "source", *COLLIDING_COLUMNS], pa.string())
    )
    extras = dict.fromkeys(COLLIDING_COLUMNS, "extra")
    records = [extras | dict(zip(schema.names, row, strict=False)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(3)


def read_fixture_rows(name: str, *columns: str, folder: str = "sf0.001") -> list[tuple]:
    """Read the given columns of a realistic fixture table as tuples."""
    table = pq.read_table(
        f"{get_fixture_dir(folder)}/{name}.parquet", columns=list(columns)
    )
    return list(zip(*table.to_pydict().values(), strict=True))


def find_consecutive_runs(positions: set[int]) -> tuple[tuple[int, int], ...]:
    """Return the maximal runs of consecutive positions as half-open ``(start, end)`` ranges."""
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    ends = sorted(pos + 1 for pos in positions if pos + 1 not in positions)
    return tuple(zip(starts, ends, strict=True))
