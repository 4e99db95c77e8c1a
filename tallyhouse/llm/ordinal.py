"""Cumulative-link (proportional odds) regression on sparse features.

A single weight vector scores each example, and ordered thresholds divide the scores into grades:
the probability of a grade above the j-th is ``sigmoid(score - thresholds[j])``. The loss is jointly
convex in the weights and thresholds (Pratt 1981). The solver converges to the unique optimum, so
the model doesn't depend on example order or machine-specific rounding.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

import numpy as np

_GRADIENT_TOLERANCE = 1e-4
# Relative residual at which the conjugate gradient solve for a Newton step stops.
_STEP_TOLERANCE = 0.1
_ROUNDING_TOLERANCE = 1e-12

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix of ``count`` rows in coordinate (COO) format, sorted by row."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``."""
        products = weights.take(self.columns)
        sums = np.zeros(self.count)
        products *= self.values
        sums[self.rows[self._starts]] = np.add.reduceat(products, self._starts)
        return sums

    def transposed(self, num_columns: int) -> Self:
        """Return the transpose, which has ``num_columns`` rows."""
        order = np.argsort(self.columns, kind="stable")
        return type(self)(
            num_columns, self.columns[order], self.rows[order], self.values[order]
        )

    @cached_property
    def _starts(self) -> np.ndarray:
        return np.flatnonzero(np.diff(self.rows, prepend=-1))


def fit_cumulative_link(
    features: SparseRows,
    num_features: int,
    levels: np.ndarray,
    penalty: float,
    max_iter: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights and thresholds that maximise the L2-penalised log likelihood.

    ``levels`` holds zero-based grade indices. There must be at least two levels, and each must
    occur. Logs a warning if the fit doesn't converge within ``max_iter`` Newton steps.
    """
    loss = _CumulativeLinkLoss(
        features, features.transposed(num_features), levels, penalty
    )
    cum_counts = np.cumsum(np.bincount(levels))[:-1]
    params = np.append(
        np.zeros(num_features), np.log(cum_counts / (len(levels) - cum_counts))
    )
    for _ in range(max_iter):
        gradient = loss.gradient(params)
        if np.abs(gradient).max() <= _GRADIENT_TOLERANCE:
            break
        step = _solve_conjugate_gradient(*loss.curvature(params), -gradient)
        loss_bound = loss.value(params) * (1 + _ROUNDING_TOLERANCE)
        while loss.value(params + step) > loss_bound + 1e-4 * (gradient @ step):
            step /= 2
        params += step
    else:
        log.warning("the fit stopped at its limit of %d steps", max_iter)
    return params[:num_features], params[num_features:]


@dataclass(frozen=True)
class _CumulativeLinkLoss:
    """The penalised negative log likelihood of a parameter vector (weights, then thresholds).

    Each example contributes through two margins: how far its score lies ``above`` its grade's lower
    threshold and ``below`` the upper one. The grade's probability is the product of their sigmoids
    and ``1 - exp(-above - below)``, a form that avoids catastrophic cancellation.
    """

    by_example: SparseRows
    by_feature: SparseRows
    levels: np.ndarray
    penalty: float

    def value(self, params: np.ndarray) -> float:
        """Return the loss, which enforces threshold order by being infinite unless they ascend."""
        margins = self._margins(params)
        gaps = margins.sum(axis=0)
        if gaps.min() <= 0:
            return np.inf
        neg_log_likelihood = (
            np.logaddexp(0, -margins).sum() - np.log(-np.expm1(-gaps)).sum()
        )
        return neg_log_likelihood + self._penalties @ params**2 / 2

    def gradient(self, params: np.ndarray) -> np.ndarray:
        margins = self._margins(params)
        return self._penalties * params - self._gather(
            _sigmoid(-margins) + _threshold_gap_gradient(margins)
        )

    def curvature(
        self, params: np.ndarray
    ) -> tuple[Callable[[np.ndarray], np.ndarray], np.ndarray]:
        """Return a Hessian-vector product function and the Hessian's diagonal."""
        margins = self._margins(params)
        gap_grad = _threshold_gap_gradient(margins)
        margin_hess = _sigmoid(margins) * _sigmoid(-margins)
        gap_hess = gap_grad * (1 + gap_grad)

        def hessian_product(direction: np.ndarray) -> np.ndarray:
            margin_deltas = self._margins(direction, outermost=0.0)
            grad_deltas = margin_hess * margin_deltas + gap_hess * margin_deltas.sum(
                axis=0
            )
            return self._penalties * direction + self._gather(grad_deltas)

        weight_diag = self._squares.dot(margin_hess.sum(axis=0))
        threshold_diag = np.add(*self._beside_thresholds(margin_hess + gap_hess))
        return (
            hessian_product,
            self._penalties
            + np.append(weight_diag, threshold_diag)
            + _ROUNDING_TOLERANCE,
        )

    def _margins(self, params: np.ndarray, outermost: float = np.inf) -> np.ndarray:
        weights, thresholds = np.split(params, [self.by_feature.count])
        scores = self.by_example.dot(weights)
        bounds = np.concatenate([[-outermost], thresholds, [outermost]])
        return np.stack(
            [scores - bounds[self.levels], bounds[self.levels + 1] - scores]
        )

    def _gather(self, margin_grads: np.ndarray) -> np.ndarray:
        """Backpropagate margin gradients to the weights and thresholds."""
        sum_above, sum_below = self._beside_thresholds(margin_grads)
        return np.append(
            self.by_feature.dot(margin_grads[0] - margin_grads[1]),
            sum_below - sum_above,
        )

    def _beside_thresholds(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sum per-margin values by threshold, separately for the grades just above and below it."""
        return (
            np.bincount(self.levels, values[0])[1:],
            np.bincount(self.levels, values[1])[:-1],
        )

    @cached_property
    def _penalties(self) -> np.ndarray:
        return np.repeat(
            [self.penalty, 0.0], [self.by_feature.count, self.levels.max()]
        )

    @cached_property
    def _squares(self) -> SparseRows:
        return replace(self.by_feature, values=self.by_feature.values**2)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _threshold_gap_gradient(margins: np.ndarray) -> np.ndarray:
    """Return the derivative of ``log(1 - exp(-gap))`` at each example's threshold gap."""
    gaps = margins.sum(axis=0)
    return np.exp(-gaps) / -np.expm1(-gaps)


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve ``matvec(x) = rhs`` using a diagonal (Jacobi) preconditioner."""
    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    direction = rhs / diagonal
    sq_norm = residual @ direction
    tolerance = sq_norm * _STEP_TOLERANCE**2
    for _ in range(2 * len(rhs)):
        product = matvec(direction)
        step_size = sq_norm / (direction @ product)
        solution += step_size * direction
        residual -= step_size * product
        prev_sq_norm = sq_norm
        sq_norm = residual @ (residual / diagonal)
        if sq_norm <= tolerance:
            break
        direction = residual / diagonal + sq_norm / prev_sq_norm * direction
    return solution
