"""Gradient-boosted oblivious trees, trained on a bounded feature matrix and evaluated as a Spark expression.

An oblivious tree uses the same split at every node of a level, so the split outcomes form the bits of the leaf index.
"""

import json
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, from_json, get, lit

from marginbook.llm.arrays import bind_once
from marginbook.llm.kernels.logit_pairing import sigmoid

_L2_PENALTY = 1.0
_NEWTON_STEPS = 100


@dataclass(frozen=True)
class Split:
    """A split condition that tests whether a feature exceeds a threshold."""

    feature: int
    threshold: int


@dataclass(frozen=True)
class Tree:
    """An oblivious tree with one split per level and a log-odds contribution per leaf."""

    splits: tuple[Split, ...]
    leaves: tuple[float, ...]

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        leaf_index = np.zeros(len(features), np.int64)
        for split in self.splits:
            leaf_index = 2 * leaf_index + (features[:, split.feature] > split.threshold)
        return np.take(self.leaves, leaf_index)


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    num_trees: int,
    depth: int,
    learning_rate: float,
) -> list[Tree]:
    """Fit trees by Newton boosting on the log loss. Features must be small non-negative integers."""
    unique_rows, weights = np.unique(
        np.column_stack([labels, features]), axis=0, return_counts=True
    )
    labels = unique_rows[:, 0]
    features = unique_rows[:, 1:]
    trees, margins = [], np.zeros(len(labels))
    for _ in range(num_trees):
        predicted = sigmoid(margins)
        residuals = weights * (labels - predicted)
        hessians = weights * predicted * (1 - predicted)
        trees.append(_fit_tree(features, learning_rate * residuals, hessians, depth))
        margins += trees[-1].predict(features)
    return trees


def margin(trees: list[Tree], features: Column) -> Column:
    """Sum the trees' log-odds for a feature array. The ensemble is one literal, so the query plan does not grow with it."""
    ensemble = from_json(
        lit(json.dumps([asdict(tree) for tree in trees])),
        "array<struct<splits: array<struct<feature: int, threshold: int>>, leaves: array<double>>>",
    )

    def evaluate(features: Column) -> Column:
        def apply_split(leaf_index: Column, split: Column) -> Column:
            return 2 * leaf_index + (
                get(features, split["feature"]) > split["threshold"]
            ).cast("int")

        def add_leaf_value(acc: Column, tree: Column) -> Column:
            return acc + get(
                tree["leaves"], aggregate(tree["splits"], lit(0), apply_split)
            )

        return aggregate(ensemble, lit(0.0), add_leaf_value)

    return bind_once(evaluate, features)


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to calibrated log-odds using Platt scaling (Platt, 1999)."""
    num_positives = labels.sum()
    targets = np.where(
        labels,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        predicted = sigmoid(design @ coefficients)
        hessian = design.T * (
            predicted * (1 - predicted)
        ) @ design + _L2_PENALTY * np.eye(2)
        coefficients += np.linalg.solve(
            hessian, design.T @ (targets - predicted) - _L2_PENALTY * coefficients
        )
    return float(coefficients[0]), float(coefficients[1])


def _fit_tree(
    features: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> Tree:
    num_features = features.shape[1]
    num_bins = features.max(initial=0) + 1
    feature_bins = features + num_bins * np.arange(num_features)
    leaf_index, splits = np.zeros(len(features), np.int64), []

    def build_cumulative_histogram(values: np.ndarray) -> np.ndarray:
        bin_indices = (
            feature_bins + leaf_index[:, None] * num_features * num_bins
        ).ravel()
        histogram = np.bincount(
            bin_indices,
            np.repeat(values, num_features),
            num_features * num_bins << len(splits),
        )
        return histogram.reshape(-1, num_features, num_bins).cumsum(axis=2)

    for _ in range(depth):
        cum_residual = build_cumulative_histogram(residuals)
        cum_hessian = build_cumulative_histogram(hessians)
        gains = cum_residual**2 / (cum_hessian + _L2_PENALTY) + (
            cum_residual[..., -1:] - cum_residual
        ) ** 2 / (cum_hessian[..., -1:] - cum_hessian + _L2_PENALTY)
        split = Split(*divmod(int(gains.sum(axis=0).argmax()), int(num_bins)))
        leaf_index = 2 * leaf_index + (features[:, split.feature] > split.threshold)
        splits.append(split)
    leaf_values = np.bincount(leaf_index, residuals, 2**depth) / (
        np.bincount(leaf_index, hessians, 2**depth) + _L2_PENALTY
    )
    return Tree(tuple(splits), tuple(leaf_values.tolist()))
