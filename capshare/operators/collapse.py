"""Aggregate multiple rows per entity into one.

Every aggregate here is a ratio of plain sums, so it needs a single shuffle, supports map-side
partial aggregation, and can be reused in stateful streaming aggregations.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    max_by,
    struct,
    try_divide,
)

from capshare.functions.numeric import quoted, total
from capshare.operators.joins import find_hot_keys, join_skewed

# Cancelling terms leave rounding error that depends on summation order; below this, treat it as 0.
ZERO_TOLERANCE = 1e-12


def aggregate_by_key(
    df: DataFrame, keys: Sequence[str], aggregates: Iterable[Column]
) -> DataFrame:
    """Aggregate to one row per key, dropping rows with a null in any key column."""
    return df.dropna(subset=list(keys)).groupBy(*keys).agg(*aggregates)


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return each non-missing value with its row count `n`, most frequent first."""
    return aggregate_by_key(df, [column], [count("*").alias("n")]).orderBy(
        desc("n"), column
    )


def sum_aggregates(columns: Iterable[str]) -> list[Column]:
    """Build a sum aggregate for each column, which is 0 if the column has no values."""
    return [
        expr(f"coalesce(sum({name}), 0) AS {name}") for name in map(quoted, columns)
    ]


def means(columns: Iterable[str]) -> list[Column]:
    """Build an unweighted mean for each column, which is null if the column has no values."""
    return [expr(f"avg({name}) AS {name}") for name in map(quoted, columns)]


def weighted_mean_aggregates(columns: Iterable[str], weight_col: str) -> list[Column]:
    """Build a weighted mean for each column, which is 0 if the total weight is 0 or null.

    A row with a null value adds nothing to the numerator, but its weight still counts.
    """
    aggregates = []
    for name in map(quoted, columns):
        mean = f"try_divide(sum(double({name}) * {quoted(weight_col)}), sum({quoted(weight_col)}))"
        aggregates.append(
            expr(f"if(abs({mean}) > {ZERO_TOLERANCE}, {mean}, 0) AS {name}")
        )
    return aggregates


def rate_aggregates(
    columns: Iterable[str], exposure_col: str, scale: float
) -> list[Column]:
    """Build each column's rate per `scale` units of exposure, which is null without exposure."""
    return [
        expr(
            f"try_divide(coalesce(sum({name}), 0), sum({quoted(exposure_col)})) * {scale} AS {name}"
        )
        for name in map(quoted, columns)
    ]


def herfindahl_index(weight_col: str) -> Column:
    """Return the sum of squared weight shares: 1 for a single row, 0 if there is no weight."""
    weight = col(weight_col).cast("double")
    return coalesce(
        try_divide(F.sum(weight * weight), F.sum(weight) * F.sum(weight)), lit(0.0)
    )


def with_group_share(
    df: DataFrame, keys: Sequence[str], column: str, total_col: str, share_col: str
) -> DataFrame:
    """Add the group total of `column` and each row's share of that total.

    The totals are aggregated and joined back, because a window would put a whole group in one
    task. Both new columns are null on rows with a null key.
    """
    totals = aggregate_by_key(df, keys, [total(column).alias(total_col)])
    joined = join_skewed(df, totals, keys, "left", find_hot_keys(df, keys))
    share = try_divide(column, total_col)
    return joined.select(*df.columns, total_col, share.alias(share_col))


def newest(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], *extra: Column
) -> DataFrame:
    """Return the latest row per key (the maximum by `order`), with any `extra` aggregates."""
    value_cols = [name for name in df.columns if name not in keys]
    latest_row = max_by(struct(*value_cols), struct(*order)).alias("_winner")
    grouped = df.groupBy(*keys).agg(latest_row, *extra)
    extra_cols = grouped.columns[len(keys) + 1 :]
    latest_cols = [
        f"_winner.{quoted(name)}" for name in value_cols if name not in extra_cols
    ]
    return grouped.select(*keys, *latest_cols, *extra_cols)
