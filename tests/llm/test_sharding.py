"""Tests that shuffling is an invertible permutation and shards are balanced and contiguous."""

import re
import zlib
from collections import Counter
from itertools import chain, pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from gradeflow.llm import queries
from gradeflow.llm.sharding import (
    Permutation,
    assign_shards,
    row_index_at,
    slice_shards,
    write_shards,
)
from tests.llm.support import make_documents_df, read_fixture_rows, generate_text
from tests.support import final_plan, get_fixture_dir, values


def round_robin_slots(num_rows, num_shards):
    return sorted(
        (position % num_shards, position // num_shards) for position in range(num_rows)
    )


@pytest.mark.parametrize("size", [1, 2, 3, 10, 17, 64, 1025])
def test_permutation_is_bijective_and_round_trips(spark, size):
    permutation = Permutation(size, seed=size)
    permuted_df = spark.range(size).withColumn("place", permutation.forward(col("id")))
    actual = values(permuted_df.withColumn("back", permutation.backward(col("place"))))
    indices, positions, restored = map(list, zip(*actual, strict=True))
    assert indices == sorted(positions) == restored


def test_permutation_round_trips_beyond_double_precision(spark):
    size = 10**18 + 7
    permutation = Permutation(size)
    permuted_df = spark.range(size - 50, size).withColumn(
        "place", permutation.forward(col("id"))
    )
    actual = values(permuted_df.withColumn("back", permutation.backward(col("place"))))
    assert all(
        0 <= position < size and restored == index
        for index, position, restored in actual
    )


def test_positions_are_uncorrelated_with_input_order_neighbours_and_other_seeds(spark):
    position_cols = (Permutation(5000, seed).forward(col("id")) for seed in (0, 1))
    indices, first, second = np.array(
        values(spark.range(5000).select("id", *position_cols))
    ).T
    correlations = np.corrcoef([first, indices, second, np.roll(first, 1)])[0, 1:]
    assert np.abs(correlations).max() < 0.05


def test_edge_case_rows_get_unique_slots_regardless_of_partitioning(spark):
    rows = [
        (None, None),
        (None, ""),
        (1, generate_text(1, 50_000)),
        (1, "other"),
        *[(2, "copy")] * 9,
    ]
    docs_df = make_documents_df(spark, rows).withColumn("shard", lit("earlier"))
    sharded_df = assign_shards(docs_df, 4)
    assert values(sharded_df, "shard", "slot") == round_robin_slots(len(rows), 4)
    assert values(sharded_df.drop("shard", "slot")) == values(docs_df.drop("shard"))
    assert values(assign_shards(docs_df.repartition(5), 4)) == values(sharded_df)
    assert assign_shards(make_documents_df(spark), 4).count() == 0


def test_writes_each_document_to_the_partition_for_its_slot(spark, tmp_path):
    rows = [(doc_id, generate_text(doc_id, 5)) for doc_id in range(50)]
    write_shards(
        make_documents_df(spark, rows), str(tmp_path / "shards"), shards=3, file_rows=10
    )
    written = Counter()
    for file in tmp_path.glob("shards/shard=*/part=*/*.parquet"):
        table = pq.read_table(file).to_pydict()
        first_slot = int(file.parent.name[5:]) * 10
        assert table["slot"] == list(range(first_slot, first_slot + len(table["slot"])))
        written.update(zip(table["doc_id"], table["text"], strict=True))
    assert written == Counter(rows)


def test_resumed_run_reads_each_row_once_and_prunes_partitions(spark, tmp_path):
    rows = [(doc_id, None) for doc_id in range(50)]
    path = str(tmp_path / "shards")
    write_shards(make_documents_df(spark, rows), path, shards=3, file_rows=4)
    sharded_df = spark.read.parquet(path)
    slices = [
        slice_shards(sharded_df, *bounds, 3, 4)
        for bounds in pairwise([0, 13, 13, 24, 99])
    ]
    rows_by_slice = [values(slice_df, "doc_id", "text") for slice_df in slices]
    assert list(map(len, rows_by_slice)) == [13, 0, 11, 26]
    assert sorted(chain.from_iterable(rows_by_slice)) == rows
    assert re.search(
        r"PartitionFilters: [^\]]*>= 1\)[^\]]*<= 1\)", final_plan(slices[2])
    )


def test_recovers_row_index_from_shard_and_slot(spark):
    rows = sorted(read_fixture_rows("documents", "doc_id", "text"))
    sharded_df = queries.shuffled_shards(spark, get_fixture_dir("sf0.001"))
    assert values(sharded_df, "shard", "slot") == round_robin_slots(len(rows), 40)
    row_index = row_index_at(col("shard"), col("slot"), len(rows), 40)
    assert values(sharded_df.select(row_index, "doc_id", "size", "text_crc32")) == [
        (index, doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for index, (doc_id, text) in enumerate(rows)
    ]
    assert not any(name in final_plan(sharded_df) for name in ("Python", "Arrow"))
