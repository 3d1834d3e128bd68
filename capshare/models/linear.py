"""Linear models fitted from `Moments` whose last column is the label.

Moments are additive across disjoint sets of rows. A single pass that computes them per season
therefore covers every penalty, fold, selection step and error metric, without rescanning the data.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, lit

from capshare.models.convergence import ConvergenceMonitor
from capshare.operators.moments import Moments
from capshare.sources import files

log = logging.getLogger("capshare")

# Directions with a smaller share of the variance are treated as exact collinearity plus noise.
SINGULARITY_TOLERANCE = 1e-11

MAX_STALLED_SWEEPS = 1_000


@dataclass(frozen=True)
class LinearModel:
    """Predicts `level + sum(weights * (x - means) / deviations)`. A constant x has weight 0."""

    level: float
    weights: np.ndarray
    means: np.ndarray
    deviations: np.ndarray

    @property
    def slopes(self) -> np.ndarray:
        """The coefficients on the original, unstandardised scale of the predictors."""
        return self.weights / np.where(self.deviations > 0, self.deviations, 1)

    @property
    def intercept(self) -> float:
        return float(self.level - self.slopes @ self.means)

    def prediction(self, predictors: Sequence[str]) -> Column:
        terms = zip(predictors, self.slopes.tolist(), strict=True)
        return sum((col(name) * slope for name, slope in terms), lit(self.intercept))

    def rmse(self, moments: Moments) -> float | None:
        """Return the RMSE on the rows summarised by `moments`, or None if there are no rows."""
        if not moments.n:
            return None
        contrast = np.append(self.slopes, -1)
        bias = (
            self.level
            + self.slopes @ (moments.mean[:-1] - self.means)
            - moments.mean[-1]
        )
        return float(
            np.sqrt(max(contrast @ moments.scatter @ contrast / moments.n, 0) + bias**2)
        )

    def save(self, spark: SparkSession, path: str, predictors: Sequence[str]) -> None:
        params = {
            name: np.asarray(value).tolist() for name, value in asdict(self).items()
        }
        files.write_json(spark, path, {"predictors": list(predictors), **params})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> tuple["LinearModel", list[str]]:
        """Load a saved model and its predictor names."""
        saved = files.read_json(spark, path)
        if saved is None:
            raise FileNotFoundError(f"no model is saved at {path}")
        vectors = (np.array(saved[name]) for name in ("weights", "means", "deviations"))
        return cls(saved["level"], *vectors), saved["predictors"]


def _standardize_covariances(train: Moments) -> tuple[np.ndarray, np.ndarray]:
    """Return the covariances of the standardised predictors with each other and with the label."""
    if not train.n:
        log.warning("there are no usable training rows, so the model predicts 0")
    scale = np.where(train.deviation[:-1] > 0, train.deviation[:-1], 1)
    covariance = train.scatter / max(train.n, 1)
    return covariance[:-1, :-1] / np.outer(scale, scale), covariance[:-1, -1] / scale


def _build_model(train: Moments, weights: np.ndarray) -> LinearModel:
    deviations = train.deviation[:-1]
    weights = np.where(deviations > 0, weights, 0.0)
    return LinearModel(float(train.mean[-1]), weights, train.mean[:-1], deviations)


def has_unique_fit(train: Moments) -> bool:
    """Return whether the predictors are linearly independent on the training rows."""
    if train.n < len(train.mean):
        return False
    return bool(
        np.linalg.eigvalsh(_standardize_covariances(train)[0])[0]
        > SINGULARITY_TOLERANCE
    )


def fit_least_squares(train: Moments) -> LinearModel:
    """Fit ordinary least squares, returning the minimum-norm solution if it is not unique."""
    gram, target = _standardize_covariances(train)
    return _build_model(
        train,
        np.linalg.lstsq(gram, target, rcond=SINGULARITY_TOLERANCE / len(target))[0],
    )


def fit_ridge(train: Moments, penalty: float) -> LinearModel:
    """Minimise the mean squared error plus `penalty` times the sum of squared weights."""
    gram, target = _standardize_covariances(train)
    return _build_model(
        train, np.linalg.solve(gram + penalty * np.eye(len(target)), target)
    )


def fit_lasso(train: Moments, penalty: float, tolerance: float = 1e-6) -> LinearModel:
    """Minimise half the mean squared error plus `penalty` times the sum of absolute weights.

    Runs coordinate descent until the relative duality gap is within `tolerance`, and raises
    `ConvergenceError` if it stalls first.
    """
    if penalty <= 0:
        raise ValueError("the lasso needs a positive penalty")
    gram, target = _standardize_covariances(train)
    variance = train.deviation[-1] ** 2
    weights = np.zeros(len(target))
    monitor = ConvergenceMonitor("the lasso", MAX_STALLED_SWEEPS)
    while True:
        neg_gradient = target - gram @ weights
        residual_label_cov = variance - weights @ target
        mse = residual_label_cov - weights @ neg_gradient
        objective = mse / 2 + penalty * np.abs(weights).sum()
        dual_scale = penalty / max(np.abs(neg_gradient).max(), penalty)
        duality_gap = objective - (
            dual_scale * residual_label_cov - dual_scale**2 * mse / 2
        )
        if duality_gap <= tolerance * objective:
            return _build_model(train, weights)
        monitor.record(gap=duality_gap, objective=objective)
        for j in np.flatnonzero(np.diag(gram)):
            partial_cov = target[j] - gram[j] @ weights + gram[j, j] * weights[j]
            weights[j] = (
                partial_cov - min(max(partial_cov, -penalty), penalty)
            ) / gram[j, j]


def forward_selection(
    train: Moments, max_steps: int, tolerance: float = 1e-9
) -> Iterator[list[int]]:
    """Yield the indices of the selected predictors after each step.

    Each step adds the predictor that minimises the squared error; ties within the relative
    `tolerance` go to the lowest index. Stops early when no predictor reduces the error by more
    than that tolerance.
    """
    residual = train.scatter.copy()
    total_ss = np.diag(train.scatter)
    selected = []
    for _ in range(max_steps):
        residual_ss = np.diag(residual)
        is_independent = residual_ss > SINGULARITY_TOLERANCE * total_ss
        gains = (
            residual[:-1, -1] ** 2 / np.where(is_independent, residual_ss, np.inf)[:-1]
        )
        if not is_independent[-1] or gains.max() <= tolerance * residual_ss[-1]:
            return
        errors = np.maximum(residual_ss[-1] - gains, 0)
        best = int(np.argmax(errors <= errors.min() * (1 + tolerance)))
        residual = (
            residual - np.outer(residual[best], residual[best]) / residual_ss[best]
        )
        selected = [*selected, best]
        yield selected
