"""Tests for near-duplicate clustering, compared with a brute-force all-pairs reference."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from gradeflow.llm import near_dedup, queries
from gradeflow.llm.kernels.arrays import mix64
from gradeflow.llm.kernels.bags import Bags, bag_min_hash, build_shingle_bags
from gradeflow.llm.linking import find_linked_components
from gradeflow.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_clusters,
)
from tests.llm.support import (
    make_documents_df,
    replace_words,
    read_fixture_rows,
    generate_text,
)
from tests.support import get_fixture_dir, values


def brute_force_clusters(rows: list[tuple]) -> Counter:
    """Pair each ID with the lowest ID in its connected component (weighted Jaccard >= 0.8)."""
    bags = []
    for _, text in rows:
        words = (text or "").lower().encode().split()
        bags.append(
            Counter(tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1)))
        )
    labels, sizes = list(range(len(rows))), [bag.total() for bag in bags]
    for a, b in combinations(range(len(rows)), 2):
        overlap = sum(
            min(bags[a][key], bags[b][key]) for key in bags[a].keys() & bags[b].keys()
        )
        if 5 * overlap >= 4 * (sizes[a] + sizes[b] - overlap):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    doc_labels = [(row[0], label) for row, label in zip(rows, labels, strict=True)]
    return Counter(
        (
            doc_id,
            min(
                (i for i, other in doc_labels if other == label and i is not None),
                default=None,
            ),
        )
        for doc_id, label in doc_labels
    )


@pytest.fixture(scope="module")
def rows():
    """Return a loose cluster, a chain, boilerplate, repeats differing only in shingle counts, and edge cases."""
    base = generate_text("base", 200)
    chain = generate_text("chain", 200)
    rng = random.Random(3)
    texts = [
        replace_words(base, rng.sample(range(200), rng.randrange(2, 5)), n)
        for n in range(50)
    ]
    texts += [replace_words(chain, range(0, 20 * step, 7)) for step in range(8)]
    texts += [
        f"{generate_text('boilerplate', 70)} {generate_text(n // 2, 25)}"
        + " x" * (n % 2)
        for n in range(20)
    ]
    phrase = generate_text("verse", 12) + " "
    long_text = generate_text("long", 120_000)
    texts += [phrase * 3, phrase * 10, phrase * 11]
    texts += [long_text, replace_words(long_text, range(0, 120_000, 99))]
    texts += [
        generate_text("edge", 104),
        generate_text("edge", 84),
        generate_text("under", 104),
        generate_text("under", 83),
    ]
    texts += [
        "Two words",
        "two\tWORDS ",
        "two other",
        "",
        " \n",
        None,
        *[generate_text("copy", 30)] * 9,
    ]
    edge_case_rows = [
        (None, chain),
        (None, generate_text("alone", 20)),
        (500, "same row"),
        (500, "same row"),
    ]
    return [*enumerate(texts), *edge_case_rows, (500, generate_text("copy", 30))]


@pytest.mark.parametrize("tile_nodes", [512, 4])
def test_clusters_match_connected_components_of_similar_pairs(spark, rows, tile_nodes):
    clusters_df = find_duplicate_clusters(
        make_documents_df(spark, rows), SimilarityConfig(tile_nodes=tile_nodes)
    )
    assert Counter(values(clusters_df)) == brute_force_clusters(rows)


def test_comparisons_scale_linearly_for_pool_just_below_threshold(spark, monkeypatch):
    verify, comparison_counts = near_dedup._verify, []

    def verify_spy(tiled_df, *args):
        tile_sizes = values(tiled_df.groupBy("pool", "tile").count(), "count")
        comparison_counts[-1] += sum(
            num_nodes * num_nodes for (num_nodes,) in tile_sizes
        )
        return verify(tiled_df, *args)

    monkeypatch.setattr(near_dedup, "_verify", verify_spy)
    for size in (100, 400):
        # Every pair has a similarity of 0.7 or slightly above, but almost no shingle is unique.
        texts = [
            " ".join(
                [
                    generate_text("shared", 200),
                    *(
                        generate_text((n + offset) % size, 10)
                        for offset in (0, 1, 4, 6)
                    ),
                ]
            )
            for n in range(size)
        ]
        texts += [f"{text} more" for text in texts[:5]]
        comparison_counts.append(0)
        clusters_df = find_duplicate_clusters(
            make_documents_df(spark, enumerate(texts)), SimilarityConfig(tile_nodes=8)
        )
        assert values(clusters_df) == [
            (doc_id, doc_id % size) for doc_id in range(len(texts))
        ]
    assert comparison_counts[1] < 5 * comparison_counts[0]


def test_query_matches_brute_force_on_fixture_documents(spark):
    clusters_df = queries.near_duplicates(spark, get_fixture_dir("sf0.001"))
    rows = read_fixture_rows("documents", "doc_id", "text")
    assert Counter(values(clusters_df)) == brute_force_clusters(rows)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text("kept", 100)
    rows = [
        (7, text),
        (3, replace_words(text, [50])),
        (None, text),
        *[(9, "twice")] * 2,
        (None, "x"),
    ]
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert values(deduplicated_df) == values(
        make_documents_df(spark, [rows[1], rows[3], rows[5]])
    )


def test_empty_input_has_no_clusters(spark):
    assert find_duplicate_clusters(make_documents_df(spark)).collect() == []


def test_merges_components_spanning_multiple_tasks(spark):
    edges_df = spark.range(12).selectExpr("id AS a", "id + 2 AS b")
    labels = values(find_linked_components(edges_df, links_per_task=5))
    assert [node for node, _ in labels] == list(range(14))
    assert (
        len({(node % 2, label) for node, label in labels})
        == len({x for _, x in labels})
        == 2
    )


@pytest.mark.parametrize(
    "left, right", [([1, 1, 1], [1, 2, 3]), ([5, 100, 37], [7, 61, 37])]
)
def test_minhash_collision_rate_matches_weighted_jaccard_similarity(left, right):
    shingles = (
        mix64(np.arange(300, dtype=np.uint64)).reshape(100, 3).repeat(2, axis=0).ravel()
    )
    bags = Bags(shingles, np.array((left + right) * 100), np.arange(0, 601, 3))
    signatures = bag_min_hash(bags, 128)
    expected = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(
        expected, abs=0.015
    )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = [generate_text(n, 3**n) for n in range(8)]
    batch_signatures = bag_min_hash(build_shingle_bags(pa.array(texts), 5), 125)
    for text, signature in zip(texts, batch_signatures, strict=True):
        assert (
            bag_min_hash(build_shingle_bags(pa.array([text]), 5), 125) == signature
        ).all()
