"""Readers for tables stored in a single folder as ``<name>.parquet``."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from gradeflow.schemas import INPUT_TABLES, STORED_TABLES
from gradeflow.sources.files import StoragePath
from gradeflow.sources.store import Store

_SCHEMAS = STORED_TABLES | INPUT_TABLES


class TableSource(Protocol):
    """Interface for reading tables by name from a folder of Parquet files or a store snapshot."""

    def read(self, name: str) -> DataFrame:
        """Read the named table."""


@dataclass(frozen=True)
class TableFolder:
    """A read-only folder of stored and input tables."""

    spark: SparkSession
    folder: str

    def __contains__(self, name: str) -> bool:
        return StoragePath(self.spark, self.path(name)).exists()

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read the named table with its declared schema."""
        if name not in self:
            raise LookupError(f"there is no table {name} in {self.folder}")
        return self.spark.read.schema(_SCHEMAS[name]).parquet(self.path(name))


def open_tables(spark: SparkSession, path: str) -> TableSource:
    """Return the current snapshot if ``path`` is a store, otherwise a `TableFolder`."""
    snapshot = Store(spark, path).snapshot()
    return snapshot if snapshot.version else TableFolder(spark, path)
