"""Cumulative-link ordinal regression: P(grade > g) = sigmoid(weights . x - thresholds[g]).

See McCullagh, "Regression Models for Ordinal Data" (1980).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from profilemill.llm.features import SparseRows, sigmoid

_MIN_THRESHOLD_GAP = 0.01


@dataclass(frozen=True)
class OrdinalModel:
    """A proportional-odds model with shared weights and increasing thresholds between adjacent grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def exceedance(self, features: SparseRows) -> np.ndarray:
        """Return P(grade > g) for each row and threshold index g."""
        return sigmoid(features.dot(self.weights)[:, None] - self.thresholds)

    def gradient(
        self, features: SparseRows, grades: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients of the negative log-likelihood with respect to the weights and thresholds."""
        margins = features.dot(self.weights)
        cutpoints = np.concatenate([[-np.inf], self.thresholds, [np.inf]])
        lower = cutpoints[grades]
        upper = cutpoints[grades + 1]
        prob_below = sigmoid(lower - margins)
        prob_above = sigmoid(margins - upper)
        gap_term = np.exp(lower - upper) / -np.expm1(lower - upper)
        cutpoint_grad = np.bincount(grades, prob_below + gap_term, len(cutpoints))
        cutpoint_grad = cutpoint_grad - np.bincount(
            grades + 1, prob_above + gap_term, len(cutpoints)
        )
        entry_grad = (prob_above - prob_below)[features.rows] * features.values
        return (
            np.bincount(features.columns, entry_grad, len(self.weights)),
            cutpoint_grad[1:-1],
        )


def fit_ordinal(
    features: SparseRows,
    grades: np.ndarray,
    num_features: int,
    penalty: float,
    num_steps: int = 400,
    learning_rate: float = 0.3,
) -> OrdinalModel:
    """Maximise the likelihood of `grades` (0, 1, ...) with an elastic-net `penalty`, using projected Adam.

    Weights are constrained to be non-negative, so adding benign words to a text cannot offset harmful ones.
    Thresholds are parameterized as the first threshold followed by positive gaps, which keeps them ordered.
    """
    num_gaps = max(1, grades.max(initial=0)) - 1
    params = np.concatenate([np.zeros(num_features), [2.0], np.ones(num_gaps)])
    lower_bounds = np.concatenate(
        [np.zeros(num_features), [-np.inf], np.full(num_gaps, _MIN_THRESHOLD_GAP)]
    )
    first_moment, second_moment = np.zeros((2, len(params)))
    for step in range(1, num_steps + 1):
        model = OrdinalModel(params[:num_features], np.cumsum(params[num_features:]))
        weight_grad, threshold_grad = model.gradient(features, grades)
        grad = np.concatenate(
            [
                weight_grad + penalty * (1 + model.weights),
                np.cumsum(threshold_grad[::-1])[::-1],
            ]
        )
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
        params = np.maximum(
            params - learning_rate * min(1, 4 * (1 - step / num_steps)) * direction,
            lower_bounds,
        )
    return OrdinalModel(params[:num_features], np.cumsum(params[num_features:]))
