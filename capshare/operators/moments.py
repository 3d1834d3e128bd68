"""Compute means, covariances and correlations of many columns in a single pass.

Sums are centred on their own mean and merged with the parallel algorithm of Chan, Golub and
LeVeque (1979), so large offsets lose no precision and a constant column has a variance of exactly 0.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from capshare.operators.columns import all_finite
from capshare.operators.matrices import reduce_matrices

# A centred sum of squares below this fraction of the raw sum is treated as floating-point error.
NOISE_TOLERANCE = 1e-10


@dataclass(frozen=True)
class Moments:
    """Row count, column means and scatter matrix (summed products of deviations from the means)."""

    n: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> "Moments":
        n, width = matrix.shape
        if n == 0:
            return cls(0, np.zeros(width), np.zeros((width, width)))
        mean = matrix[0] + (matrix - matrix[0]).mean(axis=0)
        deviations = matrix - mean
        return cls(n, mean, deviations.T @ deviations)

    @classmethod
    def from_sums(cls, sums: Sequence[float], origin: np.ndarray) -> "Moments":
        """Build moments from a row of `aggregate_product_sums` and the `origin` passed to it."""
        lower = np.zeros((len(origin) + 1, len(origin) + 1))
        lower[np.tril_indices_from(lower)] = sums
        n = lower[0, 0]
        totals = lower[1:, 0]
        raw_products = (lower + np.tril(lower, -1).T)[1:, 1:]
        scatter = raw_products - np.outer(totals, totals) / n
        has_variance = np.diag(scatter) > NOISE_TOLERANCE * np.diag(raw_products)
        return cls(
            int(n), origin + totals / n, scatter * np.outer(has_variance, has_variance)
        )

    @classmethod
    def combine(cls, partials: Iterable["Moments"], width: int) -> "Moments":
        return reduce(cls.__add__, partials, cls.of(np.empty((0, width))))

    def __add__(self, other: "Moments") -> "Moments":
        if not self.n or not other.n:
            return self if self.n else other
        n = self.n + other.n
        delta = other.mean - self.mean
        correction = np.outer(delta, delta) * (self.n * other.n / n)
        return Moments(
            n,
            self.mean + delta * (other.n / n),
            self.scatter + other.scatter + correction,
        )

    def select(self, indices: Sequence[int]) -> "Moments":
        indices = list(indices)
        return Moments(
            self.n, self.mean[indices], self.scatter[np.ix_(indices, indices)]
        )

    @property
    def deviation(self) -> np.ndarray:
        """Each column's population standard deviation."""
        return np.sqrt(np.diag(self.scatter) / max(self.n, 1))


def _pack(moments: Moments) -> np.ndarray:
    return np.vstack(
        [np.full_like(moments.mean, moments.n), moments.mean, moments.scatter]
    )


def _unpack_moments(packed: np.ndarray) -> Moments:
    return Moments(int(packed[0, 0]), packed[1], packed[2:])


def aggregate_product_sums(
    df: DataFrame, columns: Sequence[str], origin: np.ndarray, by: Sequence[str]
) -> DataFrame:
    """Aggregate each group's all-finite rows into the `sums` array used by `Moments.from_sums`.

    Suitable for a few columns and any number of groups. Values are centred on `origin`, such as
    the overall means, to keep the plain sums of products numerically stable.
    """
    centred_cols = [
        (col(name) - offset)
        for name, offset in zip(columns, origin.tolist(), strict=True)
    ]
    aliases = [f"_x{i}" for i in range(len(columns) + 1)]
    centred_df = (
        df.filter(all_finite(columns))
        .select(*by, lit(1.0), *centred_cols)
        .toDF(*by, *aliases)
    )
    sums_sql = ", ".join(
        f"sum({x} * {y})" for i, x in enumerate(aliases) for y in aliases[: i + 1]
    )
    return centred_df.groupBy(*by).agg(expr(f"array({sums_sql}) AS sums"))


def collect_moments(
    df: DataFrame, columns: Sequence[str], by: str
) -> dict[int, Moments]:
    """Collect the moments of all-finite rows, grouped by the low-cardinality integer column `by`."""
    packed = reduce_matrices(
        df,
        columns,
        lambda matrix: _pack(Moments.of(matrix[np.isfinite(matrix).all(axis=1)])),
        lambda left, right: _pack(_unpack_moments(left) + _unpack_moments(right)),
        by,
    )
    moments_by_key = {key: _unpack_moments(packed[key]) for key in sorted(packed)}
    return {key: moments for key, moments in moments_by_key.items() if moments.n}


def _compute_pair_moments(matrix: np.ndarray) -> np.ndarray:
    """Compute, for each column pair (i, j) over the rows where both are finite: the count, the mean
    and sum of squared deviations of column i, and the sum of products of both columns' deviations.
    """
    width = matrix.shape[1]
    if not len(matrix):
        return np.zeros((4, width, width))
    is_finite = np.isfinite(matrix)
    origin = np.where(
        is_finite.any(axis=0), matrix[is_finite.argmax(axis=0), range(width)], 0
    )
    values = np.where(is_finite, matrix - origin, 0)
    weights = is_finite.astype(float)

    n = weights.T @ weights
    sums = values.T @ weights
    raw_squares = (values * values).T @ weights
    mean_offset = sums / np.maximum(n, 1)
    mean = origin[:, None] + mean_offset
    squares = raw_squares - sums * mean_offset
    products = values.T @ values - sums * mean_offset.T

    # Recompute pairs affected by catastrophic cancellation (constant or far from the origin).
    for i, j in np.argwhere(squares < 1e-4 * raw_squares):
        pair = Moments.of(matrix[:, [i, j]][is_finite[:, i] & is_finite[:, j]])
        mean[i, j], squares[i, j] = pair.mean[0], pair.scatter[0, 0]
        products[i, j] = products[j, i] = pair.scatter[0, 1]
    return np.array([n, mean, squares, products])


def _merge_pair_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    n = left[0] + right[0]
    right_weight = right[0] / np.maximum(n, 1)
    delta = right[1] - left[1]
    mean = np.where(left[0] > 0, left[1] + delta * right_weight, right[1])
    weighted_delta = left[0] * right_weight * delta
    return np.array(
        [
            n,
            mean,
            left[2] + right[2] + weighted_delta * delta,
            left[3] + right[3] + weighted_delta * delta.T,
        ]
    )


def pairwise_correlations(
    df: DataFrame, columns: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return square matrices of row counts and Pearson correlations over pairwise-finite rows.

    The correlation is NaN where either column is constant on those rows.
    """
    moments_by_key = reduce_matrices(
        df, columns, _compute_pair_moments, _merge_pair_moments
    )
    n, _, squares, products = moments_by_key.get(
        0, _compute_pair_moments(np.empty((0, len(columns))))
    )
    denominator = np.sqrt(squares) * np.sqrt(squares.T)
    correlations = (
        (products + products.T) / 2 / np.where(denominator > 0, denominator, np.nan)
    )
    np.fill_diagonal(correlations, np.where(np.diag(denominator) > 0, 1.0, np.nan))
    return n.astype(np.int64), np.clip(correlations, -1, 1)
