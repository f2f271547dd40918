"""Linear SVM training on a bounded sample of rows with sparse binary features."""

from typing import NamedTuple

import numpy as np

from gradeflow.llm.kernels.arrays import parent_indices

_MAX_EPOCHS = 30
_TOLERANCE = 0.1
_CALIBRATION_FOLDS = 3
_NEWTON_STEPS = 50


class LinearModel(NamedTuple):
    """A linear model over binary features that are scaled by ``ratios`` and then L2-normalized."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the signed margin of each row. Features must be distinct within a row."""
        rows = parent_indices(offsets)
        num_rows = len(offsets) - 1
        values = self.ratios[features]
        norms = np.sqrt(np.bincount(rows, values * values, num_rows))
        dot_products = np.bincount(rows, values * self.weights[features], num_rows)
        return dot_products / np.where(norms > 0, norms, 1) + self.bias


def log_count_ratios(
    rows: list[np.ndarray], labels: np.ndarray, num_features: int
) -> np.ndarray:
    """Compute each feature's naive Bayes log-count ratio of class 1 to class 0.

    Both classes are smoothed in proportion to their size, so an unseen feature has a ratio of 0.
    """
    counts = np.zeros((2, num_features))
    for features, label in zip(rows, labels, strict=True):
        counts[int(label), features] += 1
    if labels.all() or not labels.any():
        return np.zeros(num_features, np.float32)
    totals = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    smoothed_freqs = counts / totals + 1 / totals.min()
    return np.log(smoothed_freqs[1] / smoothed_freqs[0]).astype(np.float32)


def fit_hinge(
    rows: list[np.ndarray], labels: np.ndarray, num_features: int, cost: float
) -> LinearModel:
    """Minimize the regularized hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    ratios = log_count_ratios(rows, labels, num_features)
    norms = [float(np.linalg.norm(ratios[features])) for features in rows]
    signs = np.where(labels, 1.0, -1.0).tolist()
    weights = np.zeros(num_features, np.float32)
    bias = 0.0
    duals = [0.0] * len(rows)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_violation = 0.0
        for row in rng.permutation(len(rows)).tolist():
            features = rows[row].astype(np.intp)
            values = ratios[features] / (norms[row] or 1)
            gradient = signs[row] * (float(weights[features] @ values) + bias) - 1
            curvature = 2 if norms[row] else 1
            step = min(max(duals[row] - gradient / curvature, 0.0), cost) - duals[row]
            if step:
                max_violation = max(max_violation, abs(gradient))
                duals[row] += step
                weights[features] += step * signs[row] * values
                bias += step * signs[row]
        if max_violation < _TOLERANCE:
            break
    return LinearModel(ratios, weights, bias)


def fit_calibrated(
    rows: list[np.ndarray], labels: np.ndarray, num_features: int, cost: float
) -> tuple[LinearModel, float, float]:
    """Fit a model on all rows, along with the slope and intercept that map its margins to log odds.

    The slope and intercept are fitted on out-of-fold margins.
    """
    folds = np.empty(len(rows), int)
    margins = np.zeros(len(rows))
    folds[np.argsort(labels, kind="stable")] = np.arange(len(rows)) % _CALIBRATION_FOLDS
    for fold in range(_CALIBRATION_FOLDS):
        train_idx = np.flatnonzero(folds != fold)
        model = fit_hinge(
            [rows[row] for row in train_idx], labels[train_idx], num_features, cost
        )
        for row in np.flatnonzero(folds == fold):
            margins[row] = model.margins(rows[row], np.array([0, len(rows[row])]))[0]
    return fit_hinge(rows, labels, num_features, cost), *fit_sigmoid(margins, labels)


def fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling. Smoothed targets keep the fit finite when the classes are separable."""
    positives = labels.sum()
    negatives = (~labels).sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        predicted = sigmoid(inputs @ coefficients)
        hessian = (inputs.T * predicted * (1 - predicted)) @ inputs + np.eye(2)
        coefficients -= np.linalg.solve(hessian, inputs.T @ (predicted - targets))
    return float(coefficients[0]), float(coefficients[1])


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
