"""Shared helpers for reading query inputs and creating temporary outputs."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gradeflow.operators.scoring import Gradebook
from gradeflow.schemas import STORED_TABLES
from gradeflow.scheme import DEFAULT_SCHEME, GradingScheme
from gradeflow.session import run_concurrently
from gradeflow.sources.exports import Export
from gradeflow.sources.feed import cast_items
from gradeflow.sources.sheets import cast_overrides
from gradeflow.sources.store import Store
from gradeflow.sources.tables import TableFolder, open_tables
from gradeflow.sources.workspace import create_scratch_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table from ``data_dir``."""
    return open_tables(spark, data_dir).read(name)


def gradebook(
    spark: SparkSession, data_dir: str, scheme: GradingScheme = DEFAULT_SCHEME
) -> Gradebook:
    """Read the sections, assessments and weights from ``data_dir``."""
    return Gradebook.read(open_tables(spark, data_dir), scheme)


def feed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed items from ``data_dir`` and cast them to their target types."""
    return cast_items(table(spark, data_dir, "feed_items"))


def overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manual overrides from ``data_dir`` and cast them to their target types."""
    return cast_overrides(table(spark, data_dir, "notas_manuais"))


def create_temp_export(spark: SparkSession) -> Export:
    """Create a temporary export scoped to the lifetime of the Spark application."""
    return Export(spark, f"{create_scratch_dir(spark, 'export')}/sheet")


def create_temp_store(
    spark: SparkSession,
    data_dir: str,
    table_names: Iterable[str] = tuple(STORED_TABLES),
    copy: bool = False,
) -> Store:
    """Create a temporary store initialized from the named tables.

    Plain Parquet tables are referenced in place unless ``copy`` is set.
    """
    source = open_tables(spark, data_dir)
    store = Store(spark, create_scratch_dir(spark, "store"))
    draft = store.draft()

    def init_table(name: str) -> None:
        if isinstance(source, TableFolder) and not copy:
            draft.adopt(name, source.path(name), STORED_TABLES[name])
        else:
            draft.replace(name, source.read(name))

    run_concurrently(spark, *(partial(init_table, name) for name in table_names))
    draft.publish()
    return store
