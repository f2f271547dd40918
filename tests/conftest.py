"""Fixtures shared by all tests."""

import pytest
from pyspark.sql import DataFrameWriter

from gradeflow.session import build_session
from gradeflow.sources.store import Store
from tests.awkward import generate_edge_case_tables, write_tables
from tests.inbox import Inbox
from tests.support import get_fixture_dir

FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark():
    """A local session whose JVM skips the slow optimizing compiler, since tables are tiny."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """A directory of small edge-case tables."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session", params=["sf0.001", "awkward"])
def data_dir(request, awkward_dir):
    """A data directory, parametrized over the realistic and edge-case datasets."""
    return awkward_dir if request.param == "awkward" else get_fixture_dir(request.param)


@pytest.fixture
def store(spark, tmp_path):
    """An empty store."""
    return Store(spark, str(tmp_path / "the store [1]"))


@pytest.fixture
def inbox(tmp_path):
    """Paths for input files that do not exist yet."""
    return Inbox(tmp_path)


@pytest.fixture
def written(monkeypatch):
    """The DataFrames written as Parquet since the list was last cleared."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, path):
        written_dfs.append(writer._df)
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return written_dfs
