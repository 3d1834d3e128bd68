"""Period effects in the two-way fixed effects model `value = entity effect + period effect`.

There are too many entity effects to solve for directly. Each entity's optimal effect is its mean
residual, so it can be eliminated with a group-by, which leaves one equation per period.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capshare.functions.numeric import quoted
from capshare.operators.matrices import reduce_matrices
from capshare.runtime import collect_small, create_inline_df, materialize


def _build_normal_equations(entities: np.ndarray) -> np.ndarray:
    """Build the augmented normal equation matrix from each entity's per-period counts and sums."""
    counts, sums = np.hsplit(entities, 2)
    shares = counts / counts.sum(axis=1, keepdims=True)
    lhs = np.diag(counts.sum(axis=0)) - shares.T @ counts
    return np.column_stack([lhs, sums.sum(axis=0) - shares.T @ sums.sum(axis=1)])


def _find_base_periods(adjacency: np.ndarray) -> np.ndarray:
    """Return, for each period, the index of the first period reachable through shared entities."""
    reachable = adjacency | np.eye(len(adjacency), dtype=bool)
    for _ in range(len(adjacency).bit_length()):
        reachable = reachable @ reachable
    return reachable.argmax(axis=1)


def fit_period_effects(
    df: DataFrame, entity_col: str, period_col: str, value_col: str
) -> DataFrame:
    """Return each period's row count `n` and least-squares `effect` relative to its `base` period.

    Effects are comparable only among periods connected by shared entities, so the earliest period
    in each connected component is its base. Periods must be low-cardinality integers, and values
    must be finite.
    """
    schema = f"{quoted(period_col)} int, n bigint, base int, effect double"
    period_counts = dict(
        sorted(collect_small(df.groupBy(period_col).count(), max_rows=1000))
    )
    if not period_counts:
        return create_inline_df(df.sparkSession, [], schema)
    periods = list(period_counts)

    predicates = [f"{quoted(period_col)} = {period}" for period in periods]
    agg_exprs = [f"count_if({predicate})" for predicate in predicates]
    agg_exprs += [
        f"sum(if({predicate}, {quoted(value_col)}, 0))" for predicate in predicates
    ]
    entities = df.groupBy(entity_col).agg(
        *[F.expr(f"{expr} AS _{i}") for i, expr in enumerate(agg_exprs)]
    )
    equations = reduce_matrices(
        materialize(entities), entities.columns[1:], _build_normal_equations
    )[0]
    lhs, rhs = equations[:, :-1], equations[:, -1]

    base_indices = _find_base_periods(lhs != 0)
    non_base = base_indices != np.arange(len(periods))
    effects = np.zeros(len(periods))
    effects[non_base] = np.linalg.solve(lhs[np.ix_(non_base, non_base)], rhs[non_base])
    rows = zip(periods, period_counts.values(), np.take(periods, base_indices), effects)
    return create_inline_df(df.sparkSession, rows, schema)
