"""Sparse, non-negative logistic regression for fitting lexicon term weights."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# With on the order of 100,000 words, a few will fit some examples by chance. A new term's weight is
# therefore regularized toward 0 with this standard deviation, unless its log-likelihood gain
# exceeds what chance would explain.
_NEW_TERM_SPREAD, _GAIN_BEYOND_LUCK = 3.0, 8.0
# Prior standard deviations of the weights and the bias around their initial values.
_WEIGHT_SPREAD, _BIAS_SPREAD = 16.0, 0.5
_WEIGHT_STEPS = np.append(0, 2 ** np.arange(-1, 5.1, 0.25))
_BIAS_STEPS = np.linspace(-4, 4, 33)
_TOLERANCE = 1e-2


class TermOccurrences(NamedTuple):
    """Sparse feature column: the examples that contain a term, and its value in each."""

    examples: np.ndarray
    values: np.ndarray


def fit_weights(
    terms: Sequence[TermOccurrences],
    labels: np.ndarray,
    prior_weights: np.ndarray,
    prior_bias: float,
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias by coordinate descent over a fixed grid until convergence.

    Terms are updated in order, so more plausible terms explain their examples before spuriously
    correlated ones can.
    """
    signs = np.where(labels, -1.0, 1.0)
    weights = prior_weights.astype(float)
    bias = prior_bias
    logits = np.full(len(labels), float(bias))
    for term, weight in zip(terms, weights):
        logits[term.examples] += weight * term.values

    def update_weight(
        term: TermOccurrences, grid: np.ndarray, penalties: np.ndarray
    ) -> float:
        """Return the value in `grid` with the lowest loss and update `logits` in place.

        Keeps the current value, `grid[0]`, unless the loss improves by more than the tolerance.
        """
        new_logits = logits[term.examples] + np.outer(grid - grid[0], term.values)
        losses = (
            np.logaddexp(0, signs[term.examples] * new_logits).sum(axis=1) + penalties
        )
        best = losses.argmin() if losses.min() < losses[0] - _TOLERANCE else 0
        logits[term.examples] = new_logits[best]
        return float(grid[best])

    bias_term = TermOccurrences(np.arange(len(labels)), np.ones(len(labels)))
    while True:
        prev_params = [*weights, bias]
        for i, (term, prior) in enumerate(zip(terms, prior_weights)):
            grid = np.append(weights[i], _WEIGHT_STEPS)
            new_term_penalty = np.minimum(
                (grid / _NEW_TERM_SPREAD) ** 2 / 2, _GAIN_BEYOND_LUCK
            )
            penalty = ((grid - prior) / _WEIGHT_SPREAD) ** 2 / 2
            weights[i] = update_weight(
                term, grid, penalty if prior else penalty + new_term_penalty
            )
        grid = np.append(bias, prior_bias + _BIAS_STEPS)
        bias = update_weight(
            bias_term, grid, ((grid - prior_bias) / _BIAS_SPREAD) ** 2 / 2
        )
        if prev_params == [*weights, bias]:
            return weights, bias
