"""Ridge regression from sums of products.

One aggregate gives the sums of every fold, and sums add up. All models of a cross-validation therefore cost a single
pass over the data, where fitting them one by one would cost a pass each.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LinearModel:
    """An intercept and a weight per feature column."""

    intercept: float
    weights: dict[str, float]

    def predict(self) -> Column:
        """The prediction as a native expression."""
        return sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )


def fit(
    rows: DataFrame, features: Sequence[str], label: str, penalty: float
) -> LinearModel:
    """Fit filled columns. ``penalty`` applies to standardised features; without rows, the model predicts 0."""
    return _solve_ridge(
        list(_compute_gram_matrices(rows, features, label, F.lit("all")).values()),
        features,
        penalty,
    )


def fit_out_of_fold(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    penalty: float,
    fold: Column,
    folds: int,
) -> list[LinearModel]:
    """For each fold from 0 to ``folds - 1``, a model fitted to the rows of all other folds."""
    sums = _compute_gram_matrices(rows, features, label, fold)
    return [
        _solve_ridge(
            [sums[other] for other in sorted(sums) if other != own], features, penalty
        )
        for own in range(folds)
    ]


def _compute_gram_matrices(
    rows: DataFrame, features: Sequence[str], label: str, group: Column
) -> dict[object, np.ndarray]:
    """Per group, the matrix of sums of products of the terms 1, the features and the label."""
    terms = ["1D", *(f"`{name}`" for name in (*features, label))]
    products = ", ".join(
        f"sum({a} * {b})" for a, b in combinations_with_replacement(terms, 2)
    )
    matrices = {}
    for key, sums in rows.groupBy(group).agg(F.expr(f"array({products})")).collect():
        upper = np.zeros((len(terms), len(terms)))
        upper[np.triu_indices(len(terms))] = sums
        matrices[key] = upper + np.triu(upper, 1).T
    return matrices


def _solve_ridge(
    matrices: list[np.ndarray], features: Sequence[str], penalty: float
) -> LinearModel:
    if not matrices:
        return LinearModel(0.0, {})
    sums = np.sum(matrices, axis=0)
    count = sums[0, 0]
    means = sums[0, 1:] / count
    scatter = sums[1:, 1:] - count * np.outer(means, means)
    between_features = scatter[:-1, :-1]
    with_label = scatter[:-1, -1]
    # The floor keeps the system solvable when a feature is constant, and gives that feature no weight.
    variances = np.maximum(np.diag(between_features) / count, 1e-6)
    weights = np.linalg.solve(
        between_features + penalty * np.diag(variances), with_label
    )
    return LinearModel(
        float(means[-1] - weights @ means[:-1]),
        dict(zip(features, weights.tolist(), strict=True)),
    )
