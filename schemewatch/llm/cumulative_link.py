"""Maximum likelihood estimation for the cumulative-link (proportional odds) model (McCullagh, 1980).

An example with features x has the score dot(w, x), and P(level > k) = sigmoid(dot(w, x) - threshold[k]). All levels
share the weights w and the thresholds are increasing, so the predicted probabilities always respect the level order.
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_LBFGS_HISTORY_SIZE = 12
_RELATIVE_TOLERANCE = 1e-6


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with one row per text and one column per feature."""

    row: np.ndarray
    feature: np.ndarray
    value: np.ndarray

    def dot(self, weights: np.ndarray, num_rows: int) -> np.ndarray:
        return np.bincount(
            self.row, self.value * weights[self.feature], num_rows
        ).astype(float)


def _log_sigmoid(values: np.ndarray) -> np.ndarray:
    return -np.logaddexp(0, -values)


def _descent_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction = (
            direction
            + (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
        )
    return direction


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Run L-BFGS with backtracking line search until the loss converges. The objective must be bounded below."""
    loss, gradient = objective(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    while True:
        step = _descent_direction(gradient, history)
        step /= max(np.abs(step).max(), 1)
        while (
            not (trial := objective(params + step))[0] <= loss + 1e-4 * gradient @ step
        ):
            step /= 2
        improvement = loss - trial[0]
        grad_diff = trial[1] - gradient
        params, (loss, gradient) = params + step, trial
        if improvement <= _RELATIVE_TOLERANCE * max(loss, 1):
            return params
        if step @ grad_diff > 0:
            history.append((step, grad_diff))


def fit_cumulative_link(
    examples: SparseRows, levels: np.ndarray, num_features: int, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and thresholds with a ridge (L2) penalty. Every level from 0 to K must occur in `levels`."""
    max_level = int(levels.max(initial=0))
    if max_level == 0:
        return np.zeros(num_features), np.zeros(0)

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return weights, thresholds and gaps. Storing the first threshold and log gaps keeps thresholds ordered."""
        gaps = np.exp(params[num_features + 1 :])
        return params[:num_features], np.cumsum([params[num_features], *gaps]), gaps

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds, gaps = unpack_params(params)
        scores = examples.dot(weights, len(levels))
        bounds = np.array([-np.inf, *thresholds, np.inf])
        # P(level) = P(above its lower bound) * P(below its upper bound) * (1 - exp(-gap between the two)).
        log_p_above = _log_sigmoid(scores - bounds[levels])
        log_p_below = _log_sigmoid(bounds[levels + 1] - scores)
        interior_counts = np.bincount(levels)[1:-1]
        gap_factors = -np.expm1(-gaps)
        loss = (
            penalty / 2 * weights @ weights
            - log_p_above.sum()
            - log_p_below.sum()
            - interior_counts @ np.log(gap_factors)
        )

        p_lower = -np.expm1(log_p_above)
        p_higher = -np.expm1(log_p_below)
        weight_grad = np.bincount(
            examples.feature,
            examples.value * (p_higher - p_lower)[examples.row],
            num_features,
        )
        threshold_grad = (
            np.bincount(levels, p_lower)[1:] - np.bincount(levels, p_higher)[:-1]
        )
        shift_grad = np.cumsum(threshold_grad[::-1])[::-1]
        log_gap_grad = (
            shift_grad[1:] - interior_counts * (1 - gap_factors) / gap_factors
        ) * gaps
        return loss, np.concatenate(
            (weight_grad + penalty * weights, shift_grad[:1], log_gap_grad)
        )

    cumulative_probs = np.cumsum(np.bincount(levels))[:-1] / len(levels)
    cumulative_logits = np.log(cumulative_probs / (1 - cumulative_probs))
    initial_params = np.concatenate(
        (
            np.zeros(num_features),
            cumulative_logits[:1],
            np.log(np.diff(cumulative_logits)),
        )
    )
    return unpack_params(_minimise(objective, initial_params))[:2]
