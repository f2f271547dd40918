"""A quality classifier: a support vector machine on naive Bayes features (Wang and Manning, 2012).

Each text is represented as a set of hashed n-grams: word unigrams, bigrams, suffixes, and word
shape n-grams, which generalize to low-quality text made of unseen words. Each binary feature is
scaled by its class log-count ratio, and a linear model with hinge loss is fitted by dual coordinate
descent. Training uses a bounded sample. Scoring reads each text once in full and needs no shuffle.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, pmod, size, xxhash64

from gradeflow.llm.corpus import sanitized_text
from gradeflow.llm.kernels.arrays import (
    from_lists,
    parent_indices,
    run_starts,
    to_lists,
    window_start_mask,
)
from gradeflow.llm.kernels.svm import LinearModel, fit_calibrated, sigmoid
from gradeflow.llm.kernels.text import (
    Words,
    iter_block_ranges,
    ngram_hashes,
    split_words,
)
from gradeflow.operators.joins import semi_join
from gradeflow.sources.workspace import materialize, short_lived_steps

_MODEL_SCHEMA = "ratios array<float>, weights array<float>, bias double, slope double, intercept double"
_FEATURE_BITS = 20
_ENDING_BYTES = 3
_SHAPE_RUNS = (2, 4)


class QualityModel(NamedTuple):
    """A fitted classifier. It takes 8 MiB regardless of the training set size."""

    linear: LinearModel
    slope: float
    intercept: float


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 10_000,
    max_indicators: int = 16_000_000,
    cost: float = 1.0,
) -> QualityModel:
    """Train a quality classifier on the labelled documents.

    Args:
        docs: the documents.
        labels: ``doc_id`` and ``label``, 1 for good and 0 for bad. Rows with a null or any other
            value, and ids with conflicting labels, are dropped. With no labels, every text
            scores 0.5; with only one class, every text gets the same score on that side of 0.5.
        max_rows: the maximum size of the sample, drawn deterministically from labelled documents.
        max_indicators: the target limit on distinct n-grams per text, summed over the sample. A
            larger sample is downsampled proportionally. Each takes four bytes during training.
        cost: the weight of the hinge loss relative to the regularizer.
    """
    label = col("label").cast("int")
    valid_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(
            (F.min(label) == 1).alias("good"),
            (F.min(label) == F.max(label)).alias("agreed"),
        )
        .filter("agreed")
    )
    sample_hash = xxhash64("doc_id")
    sampled_labels = (
        semi_join(valid_labels, docs, ["doc_id"]).orderBy(sample_hash).limit(max_rows)
    )

    @arrow_udf("array<int>")
    def featurize(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                to_lists(*_extract_features(texts[rows]))
                for rows in iter_block_ranges(texts)
            ]
        )

    with short_lived_steps():
        texts = docs.select("doc_id", sanitized_text()).join(
            broadcast(sampled_labels), "doc_id"
        )
        rows = texts.select("doc_id", "good", featurize("text").alias("features"))
        deduplicated = rows.groupBy("doc_id", "good").agg(
            F.max("features").alias("features")
        )
        sample = materialize(deduplicated)
        total_indicators = sample.agg(F.sum(size("features"))).first()[0] or 1
        sample = sample.filter(
            pmod(sample_hash, lit(total_indicators)) < max_indicators
        )
        fitted = (
            sample.coalesce(1)
            .mapInArrow(partial(_fit, cost=cost), _MODEL_SCHEMA)
            .toArrow()
        )
    ratios, weights = (from_lists(fitted[name])[0] for name in ("ratios", "weights"))
    bias, slope, intercept = (
        fitted[name][0].as_py() for name in ("bias", "slope", "intercept")
    )
    return QualityModel(LinearModel(ratios, weights, bias), slope, intercept)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each document's ``doc_id`` and ``score``, the estimated probability of good quality.

    The score depends only on the text. Null and empty texts are scored as an empty feature set, and
    long texts are not truncated. Null ids are kept, duplicate rows each get a result row, other
    columns are ignored, and empty input gives an empty result.
    """
    return docs.select(
        "doc_id",
        _make_scorer(docs.sparkSession, model)(sanitized_text()).alias("score"),
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Return the documents whose score is at least ``min_score``."""
    return docs.filter(
        _make_scorer(docs.sparkSession, model)(sanitized_text()) >= min_score
    )


def _fit(batches: Iterator[pa.RecordBatch], cost: float) -> Iterator[pa.RecordBatch]:
    """Fit the model on the sample, sorted by ``doc_id`` so that training is deterministic."""
    examples = {}
    for batch in batches:
        features, offsets = from_lists(batch["features"])
        rows = zip(
            np.split(features, offsets[1:])[:-1], batch["good"].to_pylist(), strict=True
        )
        examples.update(zip(batch["doc_id"].to_pylist(), rows, strict=True))
    ordered = [examples[doc_id] for doc_id in sorted(examples)]
    rows = [row for row, _ in ordered]
    labels = np.array([label for _, label in ordered], bool)
    linear, slope, intercept = fit_calibrated(rows, labels, 1 << _FEATURE_BITS, cost)
    fields = linear._asdict() | {"slope": slope, "intercept": intercept}
    yield pa.record_batch({name: [value] for name, value in fields.items()})


def _make_scorer(
    spark: SparkSession, model: QualityModel
) -> Callable[[Column], Column]:
    broadcast_model = spark.sparkContext.broadcast(tuple(model.linear))
    slope, intercept = model.slope, model.intercept

    @arrow_udf("double")
    def predict_quality(texts: pa.Array) -> pa.Array:
        linear = LinearModel(*broadcast_model.value)
        margins = np.empty(len(texts))
        for rows in iter_block_ranges(texts):
            margins[rows] = linear.margins(*_extract_features(texts[rows]))
        return pa.array(sigmoid(slope * margins + intercept))

    return predict_quality


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature indices as a flat array, with per-text offsets."""
    words = split_words(texts)
    rows = parent_indices(words.bounds)
    shapes = _extract_word_shapes(words, rows)
    ngram_specs = [
        (words.hashes, 1),
        (words.hashes, 2),
        (_extract_word_suffixes(words), 1),
    ]
    ngram_specs += [(shapes, length) for length in _SHAPE_RUNS]
    keys = []
    for tokens, n in ngram_specs:
        features = (ngram_hashes(tokens, n) >> (64 - _FEATURE_BITS)).view(np.int64)
        keys.append(
            (rows << _FEATURE_BITS | features)[window_start_mask(words.bounds, n)]
        )
    sorted_keys = np.sort(np.concatenate(keys))
    unique_keys = sorted_keys[run_starts(sorted_keys)]
    offsets = np.searchsorted(unique_keys, np.arange(len(texts) + 1) << _FEATURE_BITS)
    return (unique_keys & ((1 << _FEATURE_BITS) - 1)).astype(np.int32), offsets


def _extract_word_suffixes(words: Words) -> np.ndarray:
    """Pack the trailing bytes of each word into an integer."""
    suffixes = np.zeros(len(words.ends), np.uint64)
    for offset in range(1, _ENDING_BYTES + 1):
        suffixes = (
            suffixes << 8 | words.data[np.maximum(words.ends - offset, words.starts)]
        )
    return suffixes


def _extract_word_shapes(words: Words, rows: np.ndarray) -> np.ndarray:
    """Encode each word's first and last character class and whether it repeats the prior word."""
    char_classes = np.arange(256, dtype=np.uint64)
    for first, last in ("az", "AZ", "09"):
        char_classes[ord(first) : ord(last) + 1] = ord(first)
    char_classes[128:] = ord("a")
    is_repeat = np.ones(len(rows), np.uint64)
    is_repeat[run_starts(rows, words.hashes)] = 0
    return (
        char_classes[words.data[words.starts]] << 9
        | char_classes[words.data[words.ends - 1]] << 1
        | is_repeat
    )
