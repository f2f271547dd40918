"""Tests for source mixing: per-source targets, copy counts and inclusion probabilities."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from gradeflow.llm import queries
from gradeflow.llm.corpus import key_columns
from gradeflow.llm.mixing import mix_sources, plan_mix
from tests.llm.support import make_documents_df, read_fixture_rows
from tests.support import final_plan, get_fixture_dir, values


def make_text(num_words: int) -> str:
    return "w\t" * num_words


@pytest.fixture(scope="module")
def rows():
    """Return rows for a tiny high-weight source, a hot source, a null source and edge cases."""
    rng = random.Random(1)
    sources = ["A"] * 3 + ["B"] * 900 + ["a"] * 200 + ["é"] * 300 + [None] * 200
    rows = [
        (doc_id, make_text(rng.randrange(1, 80)), name)
        for doc_id, name in enumerate(sources)
    ]
    return [
        *rows,
        (None, make_text(5), "B"),
        (-1, None, "B"),
        (-2, "", "a"),
        *[(-3, "x y", "a")] * 9,
    ]


@pytest.fixture(scope="module")
def plan(spark, rows):
    return plan_mix(make_documents_df(spark, rows), [5, 2, 1])


def test_weights_cycle_in_code_point_order_and_excess_is_redistributed(plan):
    sizes = dict(values(plan, "source", "source_size"))
    words_per_weight = (sum(sizes.values()) - 3 * sizes["A"]) / 10
    expected = {
        "A": 3 * sizes["A"],
        "B": 2 * words_per_weight,
        "a": words_per_weight,
        "é": 5 * words_per_weight,
        None: 2 * words_per_weight,
    }
    assert dict(values(plan, "source", "target")) == pytest.approx(expected)


def test_each_source_is_within_half_a_document_of_target(plan, rows):
    plan_rows = plan.collect()
    sampled_words = Counter()
    assert Counter((row.doc_id, row.size) for row in plan_rows) == Counter(
        (doc_id, len((text or "").split())) for doc_id, text, _ in rows
    )
    for row in plan_rows:
        sampled_words[row.source, row.target] += row.taken
        assert row.taken == row.copies * row.size
        assert (
            abs(row.copies - row.target / row.source_size) < 1
            if row.size
            else row.copies == 0
        )
    assert all(
        abs(num_words - target) <= 40
        for (_, target), num_words in sampled_words.items()
    )


def odds(probability: float) -> float:
    return probability / (1 - probability)


def test_sample_matches_full_sort_of_each_source_by_pareto_rank(spark, plan, rows):
    hash_bits = shiftrightunsigned(xxhash64(lit(0), *key_columns()), 12)
    draws = values(
        make_documents_df(spark, rows).select(
            "source", "doc_id", "text", (hash_bits + 0.5) / 2**52
        )
    )
    expected = Counter()
    for source, target in set(values(plan, "source", "target")):
        source_docs = [
            (doc_id, len((text or "").split()), u)
            for name, doc_id, text, u in draws
            if name == source
        ]
        source_size = sum(size for _, size, _ in source_docs)
        full_copies, remaining_words = divmod(target, source_size)
        scale = remaining_words / sum(
            size * math.log1p(size) for _, size, _ in source_docs
        )
        candidates = [
            (doc_id, size, u, scale * math.log1p(size))
            for doc_id, size, u in source_docs
            if size
        ]
        for doc_id, size, _, _ in sorted(
            candidates, key=lambda row: -odds(row[3]) / odds(row[2])
        ):
            expected[doc_id] += int(full_copies) + (size / 2 <= remaining_words)
            remaining_words -= size
    assert Counter(dict(values(plan.groupBy("doc_id").sum("copies")))) == expected


def test_plan_is_independent_of_row_order_and_uses_no_python_udfs(spark, plan, rows):
    assert values(
        plan_mix(make_documents_df(spark, rows[::-1]).repartition(5), [5, 2, 1])
    ) == values(plan)
    assert "Python" not in final_plan(plan)


def test_sampling_rate_is_proportional_to_preference(spark):
    docs_df = make_documents_df(
        spark,
        [(doc_id, make_text(1 + 2 * (doc_id % 2)), "only") for doc_id in range(8000)],
    )
    plan = plan_mix(docs_df, {"only": 1}, share=0.5, preference=lambda size: size)
    rates = dict(values(plan.groupBy("size").avg("copies")))
    assert rates == pytest.approx({1: 0.2, 3: 0.6}, abs=0.02)


def test_mix_emits_one_row_per_copy_and_drops_unweighted_sources(spark):
    rows = [(1, make_text(200_000), None), (2, make_text(200_000), "unnamed")]
    mixed_df = mix_sources(make_documents_df(spark, rows), {None: 1})
    assert mixed_df.columns == [*make_documents_df(spark).columns, "mix_copy"]
    assert values(mixed_df, "doc_id", "mix_copy", "copy") == [
        (1, 1, "extra"),
        (1, 2, "extra"),
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, None, "wordless")]], ids=["no rows", "no words"]
)
def test_empty_corpus_samples_no_words(spark, rows):
    assert values(plan_mix(make_documents_df(spark, rows), [1]), "target", "taken") == [
        (0, 0)
    ] * len(rows)


def test_query_allocates_full_word_budget_on_fixture_documents(spark):
    plan = queries.source_mix(spark, get_fixture_dir("sf0.001")).toPandas()
    total_words = sum(
        len(text.encode().split()) for (text,) in read_fixture_rows("documents", "text")
    )
    source_stats = plan.groupby("source").agg(
        {"target": "max", "taken": "sum", "size": "max"}
    )
    assert source_stats["target"].sum() == pytest.approx(total_words)
    assert (
        (source_stats["taken"] - source_stats["target"]).abs()
        <= source_stats["size"] / 2
    ).all()
    assert (plan["taken"] <= 3 * plan["size"]).all()
