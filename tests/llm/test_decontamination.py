"""Tests for detecting exact and edited copies of synthetic benchmark items."""

import re
from collections import defaultdict
from itertools import count

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gradeflow.llm import queries
from gradeflow.llm.decontamination import drop_contaminated, find_leaks
from gradeflow.llm.kernels.alignment import best_alignments
from tests.llm.support import (
    make_documents_df,
    replace_words,
    read_fixture_rows,
    generate_text,
)
from tests.support import get_fixture_dir, values

ITEM = generate_text("item", 40)
LONG_ITEM = generate_text("long item", 500)
SHORT_ITEM = generate_text("short item", 4)
WORDS = st.lists(st.integers(0, 2), min_size=1, max_size=12)


@pytest.fixture(scope="module")
def benchmark(spark):
    rows = [(1, ITEM), (1, ITEM), (2, LONG_ITEM), (3, SHORT_ITEM), (4, SHORT_ITEM)]
    rows += [
        (5, None),
        (6, ""),
        (7, "two words"),
        (None, generate_text("nameless", 20)),
    ]
    return make_documents_df(spark, rows).withColumnRenamed("doc_id", "item_id")


def embed_in_text(passage: str, num_prefix_words: int = 100) -> str:
    return f"{generate_text(passage, num_prefix_words)} {passage} {generate_text(num_prefix_words, 50)}"


def test_scores_exact_and_edited_copies_and_ignores_incidental_overlap(
    spark, benchmark
):
    words = ITEM.split()
    cases = [
        (embed_in_text(ITEM), [(1, 1.0, 140)]),
        (embed_in_text(ITEM, 150_000), [(1, 1.0, 150_040)]),
        ("“" + ITEM.upper().replace(" ", ",\n") + "”", [(1, 1.0, 40)]),
        (embed_in_text(replace_words(ITEM, range(2, 40, 4))), [(1, 50 / 80, 140)]),
        (
            " ".join(words[:10] + ["added", "words"] + words[10:20] + words[23:]),
            [(1, 69 / 80, 39)],
        ),
        (embed_in_text(" ".join(words[5:18])), [(1, 13 / 40, 113)]),
        (embed_in_text(" ".join(LONG_ITEM.split()[-30:])), [(2, 30 / 64, 130)]),
        (
            f"{SHORT_ITEM} {replace_words(ITEM, [20])}",
            [(3, 1.0, 4), (4, 1.0, 4), (1, 77 / 80, 44)],
        ),
        (generate_text("nameless", 20), [(None, 1.0, 20)]),
        (embed_in_text(" ".join(words[:8])), []),
        (" ".join(reversed(words)), []),
        *((text, []) for text in (generate_text("clean", 3000), "words two", "", None)),
        ("Two words!", [(7, 1.0, 2)]),
        *((embed_in_text(ITEM, n), [(1, 1.0, n + 40)]) for n in range(300)),
    ]
    edge_case_rows = [(None, ITEM), (-1, ITEM), (-1, ITEM), (-1, "clean")]
    docs = make_documents_df(
        spark, [*enumerate(text for text, _ in cases), *edge_case_rows]
    )
    actual = [
        (doc_id, list(map(tuple, leaks)))
        for doc_id, leaks in values(find_leaks(docs, benchmark))
    ]
    full_match = [(1, 1.0, 40)]
    assert actual[3:-1] == list(enumerate(leaks for _, leaks in cases))
    assert actual[:3] + actual[-1:] == [
        (-1, []),
        (-1, full_match),
        (-1, full_match),
        (None, full_match),
    ]


def test_preserves_clean_documents_and_all_columns(spark, benchmark):
    clean_rows = [(1, "clean"), (1, "clean"), (None, None)]
    actual = drop_contaminated(
        make_documents_df(spark, [*clean_rows, (1, ITEM), (None, ITEM)]), benchmark
    )
    assert values(actual) == values(make_documents_df(spark, clean_rows))


def test_handles_empty_corpus_or_benchmark(spark, benchmark):
    assert values(find_leaks(make_documents_df(spark), benchmark)) == []
    assert values(
        find_leaks(make_documents_df(spark, [(1, ITEM)]), benchmark.limit(0))
    ) == [(1, [])]


def test_query_flags_only_fixture_documents_containing_benchmark_items(spark):
    def normalize(text: str) -> str:
        return "".join(filter(str.isalnum, text.lower()))

    items = [
        normalize(text)
        for (text,) in read_fixture_rows("benchmark", "text", folder="sf0.01")
    ]
    texts = read_fixture_rows("documents", "doc_id", "text", folder="sf0.01")
    expected = [
        (doc_id, any(map(normalize(text).__contains__, items)))
        for doc_id, text in texts
    ]
    actual = queries.decontamination(spark, get_fixture_dir("sf0.01"))
    assert values(actual, "doc_id", "contaminated") == sorted(expected)
    assert any(is_leak for _, is_leak in expected)


def find_leaked_items(spark, texts: list[str], items: list[str]) -> list[set[int]]:
    benchmark = make_documents_df(spark, enumerate(items)).withColumnRenamed(
        "doc_id", "item_id"
    )
    rows = values(find_leaks(make_documents_df(spark, enumerate(texts)), benchmark))
    return [{leak.item_id for leak in leaks} for _, leaks in rows]


def test_seeded_search_matches_brute_force_alignment_on_heavily_edited_copies(spark):
    token_ids = defaultdict(count().__next__)

    def encode(text: str, length: int, pad_id: int) -> list[int]:
        return [*map(token_ids.__getitem__, text.split()), *[pad_id] * length][:length]

    rows = read_fixture_rows("benchmark", "text", folder="sf0.01")
    items, texts = [
        " ".join(re.findall(r"\w+", text.lower())[:64]) for (text,) in rows
    ], []
    for item_id, item in enumerate(items):
        words = item.split()
        edit_positions = range(item_id % 3, len(words), 3)
        copies = [
            replace_words(item, edit_positions),
            replace_words(item, range(1, len(words), 2)),
            " ".join(
                word for pos, word in enumerate(words) if pos not in edit_positions
            ),
            " ".join(
                f"{word} new{pos}" if pos % 2 else word
                for pos, word in enumerate(words)
            ),
        ]
        texts += [embed_in_text(copy, 20) for copy in copies]
    passages = np.array([encode(text, 200, -2) for text in texts])
    expected = [set() for _ in texts]
    for item_id, item in enumerate(items):
        scores, _ = best_alignments(
            np.array([encode(item, 64, -1)] * len(texts)), passages
        )
        for doc_id in np.flatnonzero(
            scores / 2 >= min(max(len(item.split()) / 2, 7), 13)
        ):
            expected[doc_id].add(item_id)
    assert sum(map(len, expected)) > 2 * len(items)
    assert find_leaked_items(spark, texts, items) == expected


def test_detects_items_without_spaces_and_rare_short_items(spark):
    # Synthetic sentences written for this test.
    chinese = (
        "小明有十二个苹果，分给三位同学之后还剩下三个，请问每位同学平均分到几个苹果？"
    )
    thai = "แมวสามตัวนอนอยู่บนหลังคาบ้านของคุณยายทุกเช้า"
    cases = {
        chinese: {0},
        f"练习题{chinese.replace('小明', '小红').replace('十二', '九')}答案略": {0},
        "小明有十二本书，请问苹果在哪里？": set(),
        f"วันนี้{thai}เลย": {1},
        "นกบินอยู่บนหลังคาบ้าน": set(),
        embed_in_text("Wumpus, frobnicated"): {2},
        embed_in_text("xyzzy"): {3},
        "The": {4},
        "the " * 100: set(),
    }
    items = [chinese, thai, "wumpus frobnicated", "xyzzy", "the"]
    assert find_leaked_items(spark, list(cases), items) == list(cases.values())


def test_shared_instruction_prefix_alone_is_not_flagged(spark):
    short_prefix = generate_text("instruction", 16)
    long_prefix = generate_text("examples", 150)
    items = [f"{short_prefix} {generate_text(item_id, 12)}" for item_id in range(30)]
    items += [f"{long_prefix} {generate_text(item_id, 3)}" for item_id in range(30, 40)]
    cases = {
        embed_in_text(short_prefix): set(),
        embed_in_text(long_prefix): set(),
        embed_in_text(items[7]): {7},
        embed_in_text(replace_words(generate_text(8, 12), [5])): {8},
        embed_in_text(items[33]): {33},
        embed_in_text(generate_text(34, 3)): set(),
    }
    assert find_leaked_items(spark, list(cases), items) == list(cases.values())


@settings(deadline=None)
@given(WORDS, WORDS)
def test_alignment_scores_match_smith_waterman_reference(item, passage):
    score_matrix = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, j in np.ndindex(len(item), len(passage)):
        diagonal = score_matrix[i, j] + (2 if item[i] == passage[j] else -1)
        score_matrix[i + 1, j + 1] = max(
            0, diagonal, score_matrix[i, j + 1] - 1, score_matrix[i + 1, j] - 1
        )
    scores, _ = best_alignments(np.array([item + [-1]]), np.array([passage + [-2]]))
    assert scores[0] == score_matrix.max()
