"""Tests for BM25 search, compared with brute-force scoring of every document for every query."""

import math
import re
from collections import Counter

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gradeflow import session
from gradeflow.llm import queries
from gradeflow.llm.kernels.arrays import lengths_to_offsets
from gradeflow.llm.kernels.interval_search import ImpactLists, find_top_k_documents
from gradeflow.llm.lexical_search import (
    TERM_PATTERN,
    LexicalIndex,
    build_lexical_index,
    rank_documents,
)
from gradeflow.llm.sql import BM25_TOP_10_SQL
from gradeflow.llm.stored_index import (
    POSTING_LISTS,
    load_index_for_items,
    index_batch,
    remove_documents,
    search_index,
)
from gradeflow.sources.buckets import BUCKET_BYTES_CONF
from tests.llm.support import make_documents_df, read_fixture_rows, generate_text
from tests.support import get_fixture_dir, values


def extract_terms(text):
    return re.findall(TERM_PATTERN, (text or "").encode().lower().decode())


def brute_force_search(rows, items, k=10):
    bags = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in rows
        if extract_terms(text)
    ]
    doc_freqs = Counter(term for _, bag in bags for term in bag)
    total_terms = sum(bag.total() for _, bag in bags)

    def bm25_score(bag, terms):
        length_norm = 25 + 75 * bag.total() * len(bags) // total_terms
        return sum(
            math.floor(1000 * math.log((2 * len(bags) + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * bag[term] // (1000 * bag[term] + 8 * length_norm))
            for term in terms
            if term in bag
        )

    hits = []
    for item_id, text in set(items):
        terms = extract_terms(text)
        ranked = sorted(
            (-bm25_score(bag, terms), doc_id is None, doc_id) for doc_id, bag in bags
        )
        top_k = enumerate(ranked[:k], start=1)
        hits += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, _, doc_id) in top_k
            if neg_score
        ]
    return Counter(hits)


def make_items_df(spark, rows):
    return make_documents_df(spark, rows).withColumnRenamed("doc_id", "item_id")


def build_posting_lists(impacts):
    """Build posting lists from an impact matrix with one row per term and one column per document."""
    terms, doc_indices = np.nonzero(impacts)
    return ImpactLists(
        doc_indices,
        impacts[terms, doc_indices],
        lengths_to_offsets((impacts > 0).sum(axis=1)),
    )


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.integers(0, 10**6),
    st.integers(1, 700),
    st.sampled_from([2, 5, 10**6]),
    st.booleans(),
)
def test_interval_search_matches_brute_force(seed, num_docs, top, has_min_score):
    rng = np.random.default_rng(seed)
    has_term = rng.random((7, num_docs)) < rng.random((7, 1))
    impacts = rng.integers(1, top, (7, num_docs)) * has_term
    impacts[0, 0] = 1
    term_indices = np.array([0, 2, 3, 6])
    weights = rng.integers(1, 4, 4)
    scores = weights @ impacts[term_indices]
    min_score = max(rng.choice(scores), 1) if has_min_score else 1
    expected = [
        i for i in np.argsort(-scores, kind="stable") if scores[i] >= min_score
    ][:5]
    doc_indices, actual_scores = find_top_k_documents(
        build_posting_lists(impacts), term_indices, weights, 5, min_score
    )
    assert (doc_indices.tolist(), actual_scores.tolist()) == (
        expected,
        scores[expected].tolist(),
    )


@pytest.mark.parametrize("top", [2, 10**6], ids=["copies", "varied"])
def test_score_bounds_prune_most_documents(monkeypatch, top):
    index = build_posting_lists(np.random.default_rng(0).integers(1, top, (2, 20_000)))
    scored_docs = []
    impacts_at = index.impacts_at

    def impacts_at_spy(lists, doc_indices, found):
        scored_docs.extend(doc_indices)
        return impacts_at(lists, doc_indices, found)

    monkeypatch.setattr(index, "impacts_at", impacts_at_spy)
    doc_indices, _ = find_top_k_documents(index, np.array([0, 1]), np.array([9, 1]), 10)
    assert len(doc_indices) == 10
    assert len(scored_docs) < 2000


def test_ranks_edge_case_inputs_across_segments_and_blocks(spark, tmp_path):
    rows = [
        (1, None),
        (2, ""),
        (3, "... _ ---"),
        (4, "ÉCOLE École école Straße_42 中文\x00tie"),
        (5, generate_text(5, 100_000)),
        *[(6, "twice the same row")] * 2,
        (None, "tie breaks"),
        *((doc_id, "Tie, BREAKS!") for doc_id in (9, 8)),
        *((doc_id, generate_text(doc_id % 20, 40)) for doc_id in range(100, 160)),
    ]
    items = [
        (1, None),
        (2, "unheard of"),
        (3, "école École 42 中文"),
        *[(4, "tie tie breaks")] * 2,
        (4, "same row"),
        (None, generate_text(3, 40)),
        (7, generate_text(7, 5000)),
    ]
    built_index = build_lexical_index(
        make_documents_df(spark, rows).repartition(12), segment_bytes=1000
    )
    built_index.rows.write.parquet(str(tmp_path / "index"))
    index = LexicalIndex(spark.read.parquet(str(tmp_path / "index")))
    result_df = rank_documents(
        index, make_items_df(spark, items), k=3, terms_at_once=1500
    )
    assert Counter(values(result_df)) == brute_force_search(rows, items, k=3)


def test_incremental_index_ranks_like_full_build(spark, store):
    batches = {
        "first": [(doc_id, generate_text(doc_id % 20, 60)) for doc_id in range(40)],
        "empty": [],
        "odd": [
            (None, generate_text(3, 9)),
            (3, generate_text(3, 60)),
            (50, None),
            (51, ""),
            (52, generate_text(4, 9000)),
        ],
    }
    items = [(1, generate_text(3, 2)), (2, None)]
    with session.settings(spark, {BUCKET_BYTES_CONF: 5000}):
        index_batch(store, make_documents_df(spark, batches["first"]), "first")
    for name, rows in batches.items():
        snapshot = index_batch(store, make_documents_df(spark, rows), name)
    expected = brute_force_search(
        [row for rows in batches.values() for row in rows], items
    )
    assert (
        Counter(values(search_index(store, make_items_df(spark, items))))
        == expected
        != Counter()
    )
    loaded_lists_df = load_index_for_items(
        snapshot, make_items_df(spark, [(1, generate_text(3, 1))])
    ).lists
    assert 0 < loaded_lists_df.count() < snapshot.read(POSTING_LISTS).count() / 3


def test_removed_documents_do_not_affect_ranking(spark, store):
    initial_rows = [
        (doc_id, generate_text(doc_id % 20, 30 + doc_id)) for doc_id in range(40)
    ]
    edge_case_rows = [
        (None, generate_text(3, 9)),
        (3, "unique " + generate_text(3, 60)),
        (50, None),
        (52, generate_text(4, 9000)),
    ]
    items = [(1, generate_text(3, 4)), (2, "unique"), (3, generate_text(4, 50))]
    deletes_df = make_documents_df(
        spark, [(doc_id, None) for doc_id in (3, 3, 4, 50, 52, 999, None)]
    )
    with session.settings(spark, {BUCKET_BYTES_CONF: 20_000}):
        for name, rows in {
            "first": initial_rows,
            "odd": edge_case_rows,
            "blank": [(4, "")],
        }.items():
            index_batch(store, make_documents_df(spark, rows), name)
        snapshot = remove_documents(store, deletes_df)
    assert remove_documents(store, deletes_df).version == snapshot.version
    assert snapshot.read(POSTING_LISTS).filter("term = 'unique'").isEmpty()

    reinserted_rows = [(3, generate_text(3, 5))]
    index_batch(store, make_documents_df(spark, reinserted_rows), "rewritten")
    remaining_rows = [
        row for row in initial_rows + edge_case_rows if row[0] not in (3, 4, 50, 52)
    ] + reinserted_rows
    assert Counter(
        values(search_index(store, make_items_df(spark, items)))
    ) == brute_force_search(remaining_rows, items)


def test_indexes_more_documents_than_segment_capacity(spark):
    docs_df = spark.range(70_000, numPartitions=1).selectExpr(
        "id AS doc_id", "'w' || id AS text"
    )
    result_df = rank_documents(
        build_lexical_index(docs_df), make_items_df(spark, [(1, "w3 w69999 w69999")])
    )
    assert values(result_df, "rank", "doc_id") == [(1, 69_999), (2, 3)]


@pytest.mark.parametrize(("rows", "items"), [([], [(1, "word")]), ([(1, "word")], [])])
def test_empty_documents_or_items_return_no_rows(spark, rows, items):
    result_df = rank_documents(
        build_lexical_index(make_documents_df(spark, rows)), make_items_df(spark, items)
    )
    assert (result_df.columns, result_df.count()) == (
        ["item_id", "rank", "doc_id", "score"],
        0,
    )


def test_query_top_10_matches_brute_force_and_duckdb(spark):
    rows = read_fixture_rows("documents", "doc_id", "text")
    items = read_fixture_rows("benchmark", "item_id", "text")
    result_df = queries.lexical_search(spark, get_fixture_dir("sf0.001"))
    assert Counter(values(result_df)) == brute_force_search(rows, items)
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(
                f"{get_fixture_dir('sf0.001')}/{name}.parquet"
            ).create_view(name)
        assert sorted(conn.sql(BM25_TOP_10_SQL).fetchall()) == values(result_df)
