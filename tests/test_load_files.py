"""Tests for the compression of files written by a load. All documents are synthetic."""

import pytest

from gradeflow.plans.load import load
from gradeflow.plans.setup import create_tables
from gradeflow.session import settings
from tests.inbox import make_graded_item
from tests.support import values


@pytest.mark.parametrize("codec", [None, "snappy"])
def test_load_uses_zstd_unless_session_sets_codec(spark, store, inbox, codec):
    create_tables(store)
    inbox.deliver(make_graded_item("P1", 6))
    with settings(
        spark, {"spark.sql.parquet.compression.codec": codec} if codec else {}
    ):
        snapshot = load(store, inbox.inputs)
    assert values(snapshot.read("avaliacoes"), "prova", "nota_obtida") == [("P1", 6)]
    for table in ("avaliacoes", "materias", "historico_alertas"):
        files = snapshot.read(table).inputFiles()
        assert {path.split(".")[-2] for path in files} == {codec or "zstd"}
