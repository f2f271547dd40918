"""Tests for resident (unshuffled) blocks and the delta-encoded lists shuffled to them."""

from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gradeflow.llm.kernels.arrays import from_lists, to_lists
from gradeflow.llm.kernels.gaps import delta_encode, delta_decode
from gradeflow.llm.neighbour_blocks import ResidentBlocks, serve_block
from gradeflow.session import settings
from tests.support import final_plan, values


def pack_lists(lists):
    return delta_encode(*from_lists(pa.array(lists, pa.list_(pa.int64()))))


def row_sums(matrix, requests):
    totals = matrix[requests["wanted"].to_numpy() % 4].sum(axis=1)
    return pa.record_batch({"wanted": requests["wanted"], "total": totals})


@pytest.fixture(scope="module")
def ask(spark):
    """Return a callable that looks up each of ten nodes 50 times. Node n holds n + 1 ones."""
    columns = "id div 4 AS block", "id AS node", "array_repeat(1L, int(id) + 1) AS ones"
    blocks = ResidentBlocks(spark.range(10).selectExpr(*columns), "ones", 0, 10, 4)
    requests_df = spark.range(500).selectExpr(
        "id % 10 AS wanted", "id % 10 div 4 AS block"
    )
    return lambda: blocks.serve(requests_df, row_sums, "wanted long, total long")


REPLIES = sorted([(node, node + 1) for node in range(10)] * 50)


def test_encodes_small_deltas_in_one_byte_and_rejects_decreasing_values():
    assert pack_lists([[300, 301, 428], []]).to_pylist() == [b"\x2c\x82\x81\xff", b""]
    with pytest.raises(ValueError):
        pack_lists([[2, 1]])


@given(st.lists(st.lists(st.integers(0, 2**63 - 1)).map(sorted)))
def test_delta_encoding_round_trips(lists):
    assert to_lists(*delta_decode(pack_lists(lists))).to_pylist() == lists


def test_only_requests_are_shuffled(ask):
    assert values(ask()) == REPLIES
    assert final_plan(ask()).count("Exchange") == 1


def test_buffers_requests_until_block_is_loaded_and_raises_if_incomplete():
    schema = pa.schema(dict.fromkeys(["block", "node", "wanted"], pa.int64()))
    schema = schema.append(pa.field("entries", pa.list_(pa.int64())))
    rows = [{"node": 4, "entries": [1, 2]}, {"node": 5, "entries": [7]}, {"wanted": 5}]
    batches = [pa.RecordBatch.from_pylist([row | {"block": 1}], schema) for row in rows]
    for permuted_batches in permutations(batches):
        (response,) = serve_block(
            permuted_batches, row_sums, filler=0, size=6, block_size=4
        )
        assert response.to_pylist() == [{"wanted": 5, "total": 7}]
    with pytest.raises(LookupError):
        list(serve_block(batches[1:], row_sums, filler=0, size=6, block_size=4))
