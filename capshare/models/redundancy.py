"""Multicollinearity analysis based on the predictors' correlation matrix."""

from collections.abc import Iterator

import numpy as np

from capshare.operators.moments import Moments

# Correlations are rounded before comparison, so that summation order cannot affect tie-breaking.
DECIMAL_PLACES = 12


def principal_components(moments: Moments) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues, largest first, and eigenvectors of the correlation matrix.

    Constant columns are excluded. Each eigenvector is a row, with its sign chosen so that its
    largest loading is positive.
    """
    non_constant = moments.select(np.flatnonzero(moments.deviation))
    norms = np.sqrt(np.diag(non_constant.scatter))
    eigenvalues, eigenvectors = np.linalg.eigh(
        non_constant.scatter / np.outer(norms, norms)
    )
    components = [
        vector * np.sign(vector[np.abs(vector).argmax()])
        for vector in eigenvectors.T[::-1]
    ]
    return np.maximum(eigenvalues[::-1], 0), np.array(components)


def prune_correlated(
    correlations: np.ndarray, threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield (dropped, retained) predictor indices until no pair's correlation exceeds `threshold`.

    The last column of the matrix is the label. Each step takes the most correlated pair and drops
    the predictor that is less correlated with the label, or the later one on a tie.
    """
    abs_corr = np.abs(np.nan_to_num(correlations)).round(DECIMAL_PLACES)
    pair_corr = np.triu(abs_corr[:-1, :-1], 1)
    label_corr = abs_corr[-1]
    while pair_corr.max() > threshold:
        first, second = divmod(int(pair_corr.argmax()), len(pair_corr))
        retained, dropped = sorted((first, second), key=lambda i: -label_corr[i])
        pair_corr[dropped, :] = pair_corr[:, dropped] = 0
        yield dropped, retained
