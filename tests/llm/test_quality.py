"""Tests for the quality classifier on held-out rows. The low-quality text is synthetic."""

import zlib

import numpy as np
import pytest

from gradeflow.llm import queries
from gradeflow.llm.kernels.svm import fit_hinge
from gradeflow.llm.quality import fit_quality_model, filter_by_quality, score_quality
from gradeflow.schemas import ID, build_schema
from tests.llm.support import make_documents_df, read_fixture_rows, generate_text
from tests.support import make_df, get_fixture_dir, values


def make_low_quality_text(seed: int) -> str:
    words = generate_text(seed, 40).split()
    return (
        " ".join([words[0]] * 20 + [words[1]] * 20)
        if seed % 2
        else "!! ".join(words).upper()
    )


def labels(spark, rows):
    records = [{"doc_id": doc_id, "label": label} for doc_id, label in rows]
    return make_df(spark, build_schema(doc_id=ID, label=ID), records)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            doc_id,
            generate_text(doc_id, 60) if doc_id % 3 else make_low_quality_text(doc_id),
        )
        for doc_id in range(300)
    ]
    label_rows = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(300)] + [
        (0, 1),
        (1, None),
        (None, 0),
        (999, 0),
    ]
    return fit_quality_model(
        make_documents_df(spark, rows * 2), labels(spark, label_rows), max_rows=200
    )


def test_query_is_accurate_on_held_out_documents(spark):
    true_labels = dict(
        read_fixture_rows("labels", "doc_id", "quality", folder="sf0.01")
    )
    scored_rows = queries.quality_scores(spark, get_fixture_dir("sf0.01")).collect()
    for doc_id, held_out, score, predicted in scored_rows:
        assert (held_out, predicted) == (
            zlib.crc32(str(doc_id).encode()) % 5 == 0,
            score >= 0.3,
        )
    for label in (0, 1):
        held_out_rows = [
            row
            for row in scored_rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= 0.9


def test_filter_drops_unseen_low_quality_text_and_preserves_columns(spark, model):
    high_quality_rows = [
        (1, generate_text("new", 50)),
        (1, generate_text("new", 50)),
        (None, generate_text("long", 150_000)),
    ]
    docs_df = make_documents_df(
        spark,
        [
            *high_quality_rows,
            (2, make_low_quality_text(1001)),
            (3, make_low_quality_text(1002)),
        ],
    )
    filtered_df = filter_by_quality(docs_df, model, 0.3)
    assert values(filtered_df) == values(make_documents_df(spark, high_quality_rows))


def test_null_and_blank_texts_get_same_score(spark, model):
    scored_rows = values(
        score_quality(
            make_documents_df(spark, [(1, None), (2, ""), (None, " \n")]), model
        )
    )
    ((score,),) = {row[1:] for row in scored_rows}
    assert len(scored_rows) == 3 and 0 <= score <= 1
    assert values(score_quality(make_documents_df(spark), model)) == []


@pytest.mark.parametrize(
    "given, side", [([], 0), ([(1, 1), (2, 1)], 1), ([(1, 0)], -1)]
)
def test_scores_are_biased_to_observed_class_when_a_class_is_missing(
    spark, given, side
):
    docs_df = make_documents_df(
        spark, [(1, "some words"), (2, None), (3, "other words")]
    )
    scored_df = score_quality(docs_df, fit_quality_model(docs_df, labels(spark, given)))
    ((score,),) = set(values(scored_df, "score"))
    assert np.sign(score - 0.5) == side


def test_coordinate_descent_converges_to_maximum_margin():
    model = fit_hinge(
        [np.array([0]), np.array([1])] * 3, np.array([True, False] * 3), 3, cost=100
    )
    assert np.sign(model.ratios).tolist() == [1, -1, 0]
    assert model.margins(np.arange(3), np.arange(4)) == pytest.approx(
        [1, -1, 0], abs=0.1
    )


def test_objective_matches_dense_projected_gradient_solver():
    rng, cost = np.random.default_rng(0), 1.0
    is_positive = rng.random(200) < 0.4
    features = (
        rng.random((200, 40)) < rng.uniform(0.1, 0.4, (2, 40))[is_positive.astype(int)]
    )
    model = fit_hinge(list(map(np.flatnonzero, features)), is_positive, 40, cost)

    counts = np.array(
        [features[~is_positive].sum(axis=0), features[is_positive].sum(axis=0)]
    )
    smoothed_freqs = (
        counts / counts.sum(axis=1, keepdims=True) + 1 / counts.sum(axis=1).min()
    )
    scaled = features * np.log(smoothed_freqs[1] / smoothed_freqs[0])
    scaled /= np.linalg.norm(scaled, axis=1, keepdims=True)
    signed = (
        np.column_stack([scaled, np.ones(200)]) * np.where(is_positive, 1, -1)[:, None]
    )
    duals = np.zeros(200)
    step_size = 1 / np.linalg.norm(signed, 2) ** 2
    for _ in range(20_000):
        duals = np.clip(duals + step_size * (1 - signed @ (signed.T @ duals)), 0, cost)

    def objective(weights):
        return weights @ weights / 2 + cost * np.maximum(1 - signed @ weights, 0).sum()

    fitted_objective = objective(np.append(model.weights, model.bias))
    assert fitted_objective == pytest.approx(objective(signed.T @ duals), rel=0.01)
