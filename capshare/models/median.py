"""Median regression: a linear fit that minimises the mean absolute error.

The absolute error |r| is smoothed to sqrt(r^2 + s^2) and minimised by Newton's method, reducing s
whenever the smoothed problem has nearly converged. Each pass over the data evaluates several step
lengths for both the current and the next s, and returns only small aggregates. The derivatives of
the smoothed loss also give a lower bound on the optimal error, used as the stopping criterion.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from capshare.models.convergence import ConvergenceMonitor
from capshare.models.linear import LinearModel, fit_least_squares
from capshare.operators.matrices import reduce_matrices
from capshare.operators.moments import Moments

STEP_LENGTHS = np.array([0, 1 / 256, 1 / 32, 1 / 8, 1 / 2, 1])
SHRINK = 4
IDLE_PASSES = 30


class _IterationResult(NamedTuple):
    """An iteration's best candidate, with its Newton step, error and optimality gaps."""

    fit: np.ndarray
    step: np.ndarray
    error: float
    smoothing_gap: float
    newton_gap: float


def _evaluate_candidates(
    start: LinearModel,
    candidates: np.ndarray,
    smoothings: Sequence[float],
    rows: np.ndarray,
) -> np.ndarray:
    """Return the absolute error, smoothed loss, lower bound, negative gradient and flattened
    Hessian, summed over `rows`, for each smoothing value and candidate."""
    scale = np.where(start.deviations > 0, start.deviations, np.inf)
    design = np.vstack([np.ones(len(rows)), ((rows[:, :-1] - start.means) / scale).T])

    def compute_sums(residual: np.ndarray, smoothing: float) -> np.ndarray:
        smoothed = np.sqrt(residual * residual + smoothing**2)
        derivative = residual / smoothed
        hessian = (design * ((1 - derivative * derivative) / smoothed)) @ design.T
        losses = [np.abs(residual).sum(), smoothed.sum(), derivative @ residual]
        return np.concatenate([losses, design @ derivative, hessian.ravel()])

    residuals = rows[:, -1] - candidates @ design
    return np.array(
        [
            [compute_sums(residual, smoothing) for residual in residuals]
            for smoothing in smoothings
        ]
    )


def _select_best_candidate(
    candidates: np.ndarray, stats: np.ndarray
) -> _IterationResult:
    best = stats[:, 1].argmin()
    (error, _, lower_bound), neg_gradient, hessian = np.split(
        stats[best], [3, 3 + candidates.shape[1]]
    )
    step = np.linalg.lstsq(
        hessian.reshape(len(neg_gradient), -1), neg_gradient, rcond=1e-14
    )[0]
    newton_gap = neg_gradient @ step
    if best == 0 and len(candidates) > 1:
        # Even the shortest step overshot, so restrict the next line search to shorter steps.
        min_step_norm = np.linalg.norm(candidates[1] - candidates[0])
        if np.linalg.norm(step) > min_step_norm > 0:
            step *= min_step_norm / np.linalg.norm(step) / 2
    return _IterationResult(
        candidates[best], step, error, error - lower_bound, newton_gap
    )


def fit_least_absolute_error(
    df: DataFrame, columns: Sequence[str], moments: Moments, tolerance: float = 2e-4
) -> tuple[LinearModel, float]:
    """Regress the last of `columns` on the others; return the model and its mean absolute error.

    `df` must contain only finite values, and `moments` must be computed from its `columns`. The
    final error is within roughly the relative `tolerance` of the optimum. Raises
    `ConvergenceError` if the fit stalls first.
    """
    start = fit_least_squares(moments)
    if not moments.deviation[-1]:
        return start, 0.0
    epsilon = 1e-12 * moments.deviation[-1]
    smoothing = max(start.rmse(moments) / SHRINK, epsilon)
    candidates = np.append(start.level, start.weights)[None, :]

    monitor = ConvergenceMonitor("median regression", IDLE_PASSES)
    while True:
        evaluate = partial(
            _evaluate_candidates, start, candidates, [smoothing, smoothing / SHRINK]
        )
        current_stats, next_stats = (
            reduce_matrices(df, columns, evaluate)[0] / moments.n
        )
        result = _select_best_candidate(candidates, current_stats)
        gap = result.smoothing_gap + result.newton_gap
        if gap <= tolerance * result.error or result.error <= epsilon:
            break
        monitor.record(gap=gap, error=result.error)
        if result.newton_gap <= result.smoothing_gap:
            smoothing = smoothing / SHRINK
            result = _select_best_candidate(candidates, next_stats)
        candidates = result.fit + STEP_LENGTHS[:, None] * result.step
    model = LinearModel(
        float(result.fit[0]), result.fit[1:], start.means, start.deviations
    )
    return model, float(result.error)
