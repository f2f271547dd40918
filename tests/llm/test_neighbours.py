"""Tests for graph-based approximate nearest-neighbour search, compared with exact search."""

import math
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from gradeflow.llm import queries
from gradeflow.llm.neighbour_graph import best_neighbours, build_index
from gradeflow.llm.neighbour_recall import (
    exact_search,
    measure_recall,
    search_with_recall,
)
from gradeflow.llm.neighbour_search import search
from gradeflow.sources.workspace import materialize
from tests.llm.support import read_fixture_rows
from tests.support import get_fixture_dir, values


def make_embeddings_df(spark, rows):
    """Build embeddings with extra ``node`` and ``score`` columns that collide with internal names."""
    ids = pa.array([r[0] for r in rows], pa.int64())
    vectors = [r[1] for r in rows]
    vectors = pa.array(vectors, pa.list_(pa.float64()))
    table = pa.table({"vec_id": ids, "embedding": vectors, "node": ids, "score": ids})
    return spark.createDataFrame(table).coalesce(3)


def recall(results: list[tuple], vectors: np.ndarray, k: int) -> float:
    """Return recall@k, asserting the length, order and scores of each query's results."""
    hits = 0
    for query_id in range(0, len(vectors), 20):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        scores[query_id] = -math.inf
        _, ranks, ids, actual_scores = zip(
            *(row for row in results if row[0] == query_id), strict=True
        )
        assert ranks == tuple(range(1, k + 1))
        assert actual_scores == pytest.approx(
            sorted(scores[list(ids)], reverse=True), abs=1e-12
        )
        hits += len(set(ids) & set(np.argsort(-scores, kind="stable")[:k]))
    return hits / len(results)


def test_query_has_high_recall_on_fixture_embeddings(spark):
    rows = sorted(
        read_fixture_rows("embeddings", "vec_id", "embedding", folder="sf0.1")
    )
    results = values(queries.nearest_neighbours(spark, get_fixture_dir("sf0.1")))
    assert recall(results, np.array([vector for _, vector in rows]), 20) >= 0.99


def test_sparse_graph_handles_clusters_unequal_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = 3 * rng.normal(size=(8, 12))[np.arange(3000) % 8] + rng.normal(
        size=(3000, 12)
    )
    vectors[::3] = vectors[0]
    embeddings_df = make_embeddings_df(spark, list(enumerate(vectors.tolist())))
    index = build_index(embeddings_df, degree=12)
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    result_df = materialize(search(index, queries_df, k=5, beam=48))
    recall_at_k = recall(values(result_df), vectors, 5)
    assert recall_at_k >= 0.95
    assert measure_recall(index, queries_df, result_df, k=5) == pytest.approx(
        recall_at_k
    )
    assert measure_recall(index, queries_df, result_df.filter("rank > 1"), k=5) <= 0.8


def test_low_recall_widens_beam_or_falls_back_to_exact_search(spark):
    vectors = np.random.default_rng(1).normal(size=(3000, 32))
    embeddings_df = make_embeddings_df(spark, list(enumerate(vectors.tolist())))
    index = build_index(embeddings_df, degree=8)
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    exact_result = search_with_recall(
        index, queries_df, k=10, min_recall=0.9, beam=22, max_beam=22
    )
    assert (
        exact_result.beam,
        exact_result.recall,
        recall(values(exact_result.found), vectors, 10),
    ) == (None, 1, 1)
    widened_result = search_with_recall(
        index, queries_df, k=10, min_recall=0.9, beam=22
    )
    assert widened_result.recall >= 0.9
    assert widened_result.beam > 22
    assert recall(values(widened_result.found), vectors, 10) == pytest.approx(
        widened_result.recall
    )


def test_merging_neighbour_candidates_is_order_independent():
    def make_batch(nodes, neighbours, scores, is_new):
        columns = {"nodes": [nodes], "neighbours": [neighbours], "scores": [scores]}
        return pa.record_batch(columns | {"is_new": [is_new]})

    existing_batch = make_batch([8, 8, 9], [1, 2, 1], [5.0, 1.0, 2.0], is_new=False)
    overlapping_batch = make_batch([8, 8], [1, 4], [5.0, 3.0], is_new=True)
    tied_batch = make_batch([8, 9], [3, 8], [3.0, 7.0], is_new=True)
    for batches in permutations([existing_batch, overlapping_batch, tied_batch]):
        assert best_neighbours(batches, degree=2, block_size=4).to_pylist() == [
            {"node": 8, "neighbours": [1, 3], "scores": [5.0, 3.0], "replaced": 1},
            {"node": 9, "neighbours": [8, 1], "scores": [7.0, 2.0], "replaced": 1},
        ]


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (4, [2.0, 5.0]),
        (3, [2.0]),
        (2, [-1.0, 0.0]),
    ]
    embeddings_df = make_embeddings_df(
        spark, [*rows, (5, [1.0, 0.0]), (None, [9.0]), *enumerate(invalid_vectors, 10)]
    )
    result_df = search(
        build_index(embeddings_df),
        embeddings_df.filter("vec_id NOT BETWEEN 2 AND 5"),
        k=20,
    )
    assert result_df.columns == ["query_id", "rank", "vec_id", "score"]
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert values(result_df) == [
        (1, 1, 3, 2),
        (1, 2, 4, 2),
        (1, 3, 5, 1),
        (1, 4, 2, -1),
    ]


def test_blocked_exact_search_matches_graph_search_on_ties_duplicate_ids_and_long_vector(
    spark,
):
    rows = [
        (1, [1.0]),
        (1, [0.0, 3.0]),
        (2, [1.0, 1.0]),
        (3, [1.0, 1.0]),
        (4, [0.5] * 20_000),
    ]
    embeddings_df = make_embeddings_df(spark, [*rows, (5, None)])
    index = build_index(embeddings_df)
    result_df = exact_search(index, embeddings_df, k=2, block_bytes=400_000)
    assert values(result_df) == values(search(index, embeddings_df, k=2))


def test_empty_index_or_queries_return_no_rows(spark):
    empty_df = make_embeddings_df(spark, [])
    single_row_df = make_embeddings_df(spark, [(1, [1.0])])
    assert values(search(build_index(empty_df), single_row_df, k=3)) == []
    assert values(search(build_index(single_row_df), empty_df, k=3)) == []
    result_df, recall_at_k, _ = search_with_recall(build_index(empty_df), empty_df, k=3)
    assert (values(result_df), recall_at_k) == ([], 1.0)
