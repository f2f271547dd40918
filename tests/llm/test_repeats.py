"""Tests for word- and byte-level deduplication against brute-force sliding-window references."""

import hashlib
import math
import random
from collections import Counter
from os.path import commonprefix

import duckdb
import numpy as np
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from gradeflow.llm import queries
from gradeflow.llm.anchors import with_shared_segments
from gradeflow.llm.corpus import keyed_texts
from gradeflow.llm.kernels import suffix_runs
from gradeflow.llm.kernels.arrays import mix64
from gradeflow.llm.kernels.minimizers import Segmenter
from gradeflow.llm.kernels.suffix_automaton import build_automaton, find_duplicate_spans
from gradeflow.llm.sql import SUBSTRING_DEDUP_SQL
from gradeflow.llm.substring_dedup import remove_repeated_passages
from gradeflow.llm.suffix_dedup import _byte_hashes, remove_repeated_bytes
from tests.llm.support import (
    make_documents_df,
    replace_words,
    read_fixture_rows,
    generate_text,
    find_consecutive_runs,
)
from tests.support import get_fixture_dir, values

SHORT_WORDS = st.lists(st.sampled_from([b"a", b"b"]), max_size=20)
SHORT_STRINGS = st.text("ab\0", min_size=1, max_size=8).map(str.encode)


def brute_force_word_removals(rows: list[tuple], window: int) -> list[tuple]:
    """Return each row's ID, words and word positions in windows shared with a lower ID."""
    texts = [
        (math.inf if id is None else id, (text or "").encode().split())
        for id, text in rows
    ]
    windows = [
        [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for _, words in texts
    ]
    min_doc_ids: dict[tuple, float] = {}
    for (id, _), ngrams in zip(texts, windows, strict=True):
        min_doc_ids |= {ngram: min(id, min_doc_ids.get(ngram, id)) for ngram in ngrams}
    results = []
    for row, (id, words), ngrams in zip(rows, texts, windows, strict=True):
        starts = [
            start for start, ngram in enumerate(ngrams) if min_doc_ids[ngram] < id
        ]
        results.append(
            (row[0], words, {start + n for start in starts for n in range(window)})
        )
    return results


def brute_force_byte_removals(rows: list[tuple], window: int) -> list[tuple]:
    """Return each row's ID, retained bytes, original byte length and removed spans."""
    texts = [(id, (text or "").encode()) for id, text in rows]
    counts = Counter(
        t[s : s + window] for _, t in texts for s in range(len(t) - window + 1)
    )
    results = []
    for id, text in texts:
        covered = np.zeros(len(text), bool)
        for start in range(len(text) - window + 1):
            if counts[text[start : start + window]] > 1:
                covered[start : start + window] = True
        retained = np.frombuffer(text, np.uint8)[~covered].tobytes()
        results.append(
            (
                id,
                retained,
                len(text),
                find_consecutive_runs(set(np.flatnonzero(covered).tolist())),
            )
        )
    return results


@pytest.fixture(scope="module")
def rows():
    """Return duplicates, embedded boilerplate, periodic and two-letter texts, and edge cases."""
    base = generate_text("base", 120)
    boilerplate = generate_text("boilerplate", 14)
    rng = random.Random(5)
    long_text = generate_text("long", 100_000)
    texts = [
        base,
        base,
        replace_words(base, [30, 37, 90]),
        "\t " + base.replace(" ", " \r\n", 9) + "\x0b",
    ]
    texts += [
        f"{generate_text(n, n % 9)} {boilerplate} {generate_text(-n, n % 7)}"
        for n in range(40)
    ]
    texts += [generate_text("copy", 30)] * 25 + [
        "ha " * 200,
        "ha ho " * 90,
        "ha " * 9,
        "z" * 5000,
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(90))) for _ in range(30)]
    texts += [
        long_text + " " + base,
        long_text[400_000:],
        base.replace(" ", "\xa0"),
        "",
        " ",
        None,
    ]
    texts += [
        f"{generate_text(n, 2)} {'tra la la ' * (3 + n % 7)}{generate_text(-n, 2)}"
        for n in range(50, 70)
    ]
    texts += [
        f"{generate_text(n % 5, 3)} {boilerplate} {generate_text(n % 3, 2)} " * 2
        for n in range(20)
    ]
    duplicate = generate_text("twice", 40)
    edge_cases = [
        (None, base),
        (None, generate_text("a", 30)),
        (None, generate_text("a", 31)),
        (-3, base[200:]),
    ]
    return [
        *enumerate(texts),
        *edge_cases,
        (900, duplicate),
        (900, duplicate),
        (900, duplicate + " " + boilerplate),
    ]


@pytest.mark.parametrize("limits", [{}, {"max_broadcast_words": 0, "max_group": 3}])
def test_removes_passages_seen_in_earlier_documents(spark, rows, limits):
    actual = remove_repeated_passages(
        make_documents_df(spark, rows), min_words=8, **limits
    ).collect()
    assert Counter(
        (id, tuple(text.encode().split()), count, tuple(map(tuple, spans)))
        for id, text, count, spans in actual
    ) == Counter(
        (
            id,
            tuple(w for n, w in enumerate(words) if n not in removed),
            len(words),
            find_consecutive_runs(removed),
        )
        for id, words, removed in brute_force_word_removals(rows, 8)
    )
    assert {row.text for row in actual if not row.removed} <= {
        text or "" for _, text in rows
    }


@pytest.mark.parametrize("window, max_group", [(24, 256), (24, 3), (64, 2)])
def test_removes_all_occurrences_of_repeated_bytes(spark, rows, window, max_group):
    actual = remove_repeated_bytes(
        make_documents_df(spark, rows), window, max_group
    ).collect()
    assert Counter(
        (id, bytes(retained), count, tuple(map(tuple, spans)))
        for id, retained, count, spans in actual
    ) == Counter(brute_force_byte_removals(rows, window))


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_bytes])
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(make_documents_df(spark)).collect() == []


def test_substring_dedup_query_hashes_retained_words(spark):
    expected = []
    for id, words, removed in brute_force_word_removals(
        read_fixture_rows("documents", "doc_id", "text"), 50
    ):
        retained = b" ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        expected.append(
            (id, len(words), len(removed), hashlib.sha256(retained).hexdigest())
        )
    assert values(queries.substring_dedup(spark, get_fixture_dir("sf0.001"))) == sorted(
        expected
    )
    table = duckdb.read_parquet(f"{get_fixture_dir('sf0.001')}/documents.parquet")
    sql_rows = table.query("documents", SUBSTRING_DEDUP_SQL).fetchall()
    assert sorted(sql_rows) == sorted(expected)


def test_suffix_dedup_query_hashes_retained_bytes(spark):
    assert values(queries.suffix_dedup(spark, get_fixture_dir("sf0.001"))) == sorted(
        (
            id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for id, retained, size, spans in brute_force_byte_removals(
            read_fixture_rows("documents", "doc_id", "text"), 400
        )
    )


@settings(deadline=None)
@given(
    st.lists(SHORT_WORDS, max_size=4), SHORT_WORDS, st.integers(0, 4), st.integers(1, 5)
)
def test_matching_statistics_only_use_lower_doc_ids(passages, words, doc_id, window):
    rows = [
        (id, b" ".join(text).decode())
        for id, text in [*enumerate(passages), (doc_id, words)]
    ]
    spans = find_duplicate_spans(
        build_automaton(enumerate(passages)), doc_id, words, window
    )
    assert tuple(spans) == find_consecutive_runs(
        brute_force_word_removals(rows, window)[-1][2]
    )


@settings(deadline=None)
@given(st.lists(st.lists(SHORT_STRINGS, max_size=8), min_size=1, max_size=7))
def test_loser_tree_merges_in_order_without_rematching_bytes(runs):
    compressor = zstandard.ZstdCompressor()
    compare = suffix_runs.common_prefix
    match_lengths = []
    encoded = [
        suffix_runs.encode_run([(text, b"") for text in run], compressor)
        for run in runs
    ]
    decoded = [
        list(suffix_runs.decode_run(zstandard.decompress(run))) for run in encoded
    ]

    def common_prefix_spy(left: bytes, right: bytes, known_length: int) -> int:
        match_lengths.append(compare(left, right, known_length) - known_length)
        return known_length + match_lengths[-1]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_runs, "common_prefix", common_prefix_spy)
        merged = list(suffix_runs.merge_runs(decoded))
    ordered = sorted(text for run in runs for text in run)
    lcp_lengths = [
        len(commonprefix(pair)) for pair in zip([b"", *ordered], ordered, strict=False)
    ]
    assert [entry[:2] for entry in merged] == list(
        zip(lcp_lengths, ordered, strict=True)
    )
    assert sum(match_lengths) == sum(lcp_lengths) - sum(
        entry[0] for run in decoded for entry in run
    )


def test_periodic_text_with_skewed_anchor_is_not_expanded(spark):
    rows = [
        (n, f"{generate_text(n, 3)} {'ha ho ' * 500}{generate_text(-n, 3)}")
        for n in range(1, 21)
    ]
    texts_df = keyed_texts(make_documents_df(spark, rows))
    actual = with_shared_segments(
        texts_df, _byte_hashes, 24, 2, within_documents=True
    ).collect()
    assert len(actual) == len(rows)
    assert any(part["count"] == 1 for row in actual for part in row.parts)
    assert max(len(row.parts) for row in actual) < 60


def test_periodic_text_produces_few_segments():
    hashes = mix64(np.arange(300_000, dtype=np.uint64) % 3 + 1)
    (segments,) = Segmenter(400, 200).segments(hashes, np.ones(len(hashes), bool))
    assert len(segments["first"]) <= 3
    assert (segments["count"] * segments["repeats"]).sum() == len(hashes) - 399
