"""The proportional-odds model (McCullagh, 1980): ``P(grade > j) = sigmoid(features . weights - thresholds[j])``."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from skygap.llm.support.arrays import SparseRows

_LBFGS_HISTORY_SIZE = 10


@dataclass(frozen=True)
class OrdinalModel:
    """An ordinal regression model with one weight per feature, shared across ascending grade thresholds."""

    weights: np.ndarray
    thresholds: np.ndarray

    def exceeding(self, features: SparseRows) -> np.ndarray:
        """Return each row's probability of exceeding each threshold."""
        return _sigmoid(features.times(self.weights)[:, None] - self.thresholds)


def fit_ordinal(
    features: SparseRows, num_features: int, grades: np.ndarray, l2_penalty: float = 0.1
) -> OrdinalModel:
    """Maximize the log-likelihood minus ``l2_penalty / 2 * ||weights||^2``. Grades must cover 0 to their maximum."""
    cumulative_probs = np.cumsum(np.bincount(grades))[:-1] / max(len(grades), 1)
    if not len(cumulative_probs):
        return OrdinalModel(np.zeros(num_features), np.zeros(0))

    # Parameterize the thresholds as the first threshold followed by log gaps, which keeps them ordered.
    def build_model(params: np.ndarray) -> OrdinalModel:
        return OrdinalModel(
            params[:num_features],
            np.cumsum([params[num_features], *np.exp(params[num_features + 1 :])]),
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = build_model(params)
        scores = features.times(model.weights)
        bounds = np.array([-np.inf, *model.thresholds, np.inf])
        lower = bounds[grades] - scores
        upper = bounds[grades + 1] - scores
        # Compute sigmoid(upper) - sigmoid(lower) as a product of three factors to avoid catastrophic cancellation.
        gap_factor = -np.expm1(-np.diff(bounds))[grades]
        loss = np.sum(
            np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor)
        )
        grad_gap = 1 / gap_factor - 1
        grad_upper = -_sigmoid(-upper) - grad_gap
        grad_lower = _sigmoid(lower) + grad_gap

        grad_weights = (
            features.transposed_times(-grad_upper - grad_lower, num_features)
            + l2_penalty * model.weights
        )
        grad_thresholds = (
            np.bincount(grades, grad_upper)[:-1] + np.bincount(grades, grad_lower)[1:]
        )
        grad_threshold_params = np.cumsum(grad_thresholds[::-1])[::-1] * np.append(
            1, np.diff(model.thresholds)
        )
        return loss + l2_penalty / 2 * model.weights @ model.weights, np.append(
            grad_weights, grad_threshold_params
        )

    logits = np.log(cumulative_probs / (1 - cumulative_probs))
    return build_model(
        minimise(
            objective,
            np.concatenate(
                [np.zeros(num_features), logits[:1], np.log(np.diff(logits))]
            ),
        )
    )


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_steps: int = 300,
) -> np.ndarray:
    """Minimize a smooth function using L-BFGS with backtracking line search. ``objective`` returns (value, gradient)."""
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    value, gradient = objective(params)
    for _ in range(max_steps):
        step = -_newton_direction(gradient, history)
        step /= max(1.0, np.abs(step).max() / 4)
        while (trial := objective(params + step))[
            0
        ] > value + 1e-4 * gradient @ step and np.abs(step).max() > 1e-12:
            step /= 2
        if value - trial[0] <= 1e-9 * abs(value):
            break
        if step @ (grad_delta := trial[1] - gradient) > 0:
            history.append((step, grad_delta))
        params, (value, gradient) = params + step, trial
    return params


def _newton_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    if history:
        step, grad_delta = history[-1]
        direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += step * (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        )
    return direction


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
