"""Row numbers, running totals and lags that do not require a group to fit in one task.

A window function sorts each window partition in a single task. These operators instead
range-partition the data into evenly sized blocks, compute within each block, and carry one summary
row per block and group across block boundaries. The blocks are checkpointed because range bounds
are sampled and could change if lost partitions were recomputed.
"""

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import StructType

from capshare.operators.columns import all_finite
from capshare.operators.joins import find_hot_keys, join_skewed, join_with_suffixes
from capshare.runtime import (
    SMALL_ROWS,
    broadcast_if_small,
    collect_small,
    create_inline_df,
    materialize,
    get_shuffle_partitions,
)


def _range_partition(df: DataFrame, order: Sequence[str]) -> DataFrame:
    return df.repartitionByRange(*order).withColumn("_block", spark_partition_id())


def _with_group_key(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Pack the grouping columns into one struct to use as a null-safe join key."""
    return df.withColumn("_group", struct(*by))


def with_row_numbers(
    df: DataFrame, order: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add `pos`, a 0-based global row number ordered by `by` and then `order`.

    If `by` is given, also add the 0-based `group_pos` within each group. `by` must have low
    cardinality.
    """
    sorted_df = _range_partition(df, [*by, *order]).sortWithinPartitions(*by, *order)
    blocks_df = materialize(
        sorted_df.withColumn("_serial", monotonically_increasing_id())
    )
    blocks_df = _with_group_key(blocks_df, ["_block", *by])
    runs_df = blocks_df.groupBy("_group").agg(
        F.min("_serial").alias("first"), count("*").alias("n")
    )

    offsets, position = [], 0
    # A new run starts at each block or group boundary, so only too many groups can exceed this limit.
    max_runs = get_shuffle_partitions(df.sparkSession) + SMALL_ROWS
    sorted_runs = sorted(collect_small(runs_df, max_runs), key=lambda run: run.first)
    for _, group_runs in groupby(sorted_runs, key=lambda run: run["_group"][1:]):
        group_start = position
        for run in group_runs:
            offsets.append((run["_group"].asDict(), position - run.first, group_start))
            position += run.n
    schema = (
        StructType([runs_df.schema["_group"]])
        .add("_shift", "long")
        .add("_start", "long")
    )

    joined_df = blocks_df.join(
        broadcast(create_inline_df(df.sparkSession, offsets, schema)), "_group"
    )
    pos = col("_serial") + col("_shift")
    group_pos = [(pos - col("_start")).alias("group_pos")] if by else []
    return joined_df.select(*df.columns, pos.alias("pos"), *group_pos)


def limit_with_row_numbers(
    df: DataFrame, order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows in `order` with a 0-based `pos`. Each task emits at most `k` rows."""
    rows = [(pos, *row) for pos, row in enumerate(df.orderBy(*order).take(k))]
    return create_inline_df(df.sparkSession, rows, f"pos int, {df.schema.toDDL()}")


def zip_rows(
    left: DataFrame,
    left_order: Sequence[str],
    right: DataFrame,
    right_order: Sequence[str],
) -> DataFrame:
    """Full outer join two DataFrames on row number `pos`, padding the shorter one with nulls."""
    left = with_row_numbers(left, left_order)
    right = with_row_numbers(right, right_order)
    return join_with_suffixes(left, right, ["pos"], "full")


def with_running_totals(
    df: DataFrame, by: Sequence[str], order: str, weights: Sequence[str]
) -> DataFrame:
    """For each weight `w`, add the group's exclusive running total `w_before` and its total `w_all`.

    `order` must be unique within a group, so aggregate ties first.
    """
    blocks_df = _with_group_key(materialize(_range_partition(df, [*by, order])), by)
    group_window = Window.partitionBy("_group")
    preceding_blocks = group_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_window = Window.partitionBy("_block", *by).orderBy(order)
    preceding_rows = block_window.rowsBetween(Window.unboundedPreceding, -1)

    def sum_over(weight: str, window) -> Column:
        return coalesce(F.sum(weight).over(window), lit(0))

    block_sums_df = blocks_df.groupBy("_group", "_block").agg(
        *[F.sum(w).alias(w) for w in weights]
    )
    offsets_df = block_sums_df.select(
        "_group",
        "_block",
        *[sum_over(w, preceding_blocks).alias(f"{w}_before") for w in weights],
        *[sum_over(w, group_window).alias(f"{w}_all") for w in weights],
    )
    joined_df = blocks_df.join(broadcast_if_small(offsets_df), ["_group", "_block"])
    totals = {
        f"{w}_before": col(f"{w}_before") + sum_over(w, preceding_rows) for w in weights
    }
    return joined_df.withColumns(totals).drop("_group", "_block")


def median_from_running_totals(value_col: str, weight_col: str) -> Column:
    """Return an aggregate for a group's exact median over the output of `with_running_totals`."""
    excess = 2 * (col(f"{weight_col}_before") + col(weight_col)) - col(
        f"{weight_col}_all"
    )
    lower, upper = (
        F.min(when(condition, col(value_col)))
        for condition in (excess >= 0, excess > 0)
    )
    return lower / 2 + upper / 2


def grouped_medians(df: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """Compute the count `n` and exact `median` of finite values, for any number and size of groups."""
    counts_df = (
        df.filter(all_finite([column])).groupBy(*by, column).agg(count("*").alias("_n"))
    )
    return (
        with_running_totals(counts_df, by, column, ["_n"])
        .groupBy(*by)
        .agg(
            F.sum("_n").alias("n"),
            median_from_running_totals(column, "_n").alias("median"),
        )
    )


def with_lag(
    df: DataFrame, by: Sequence[str], order: Sequence[str], column: str, name: str
) -> DataFrame:
    """Add `name`, the lag of `column` by a unique `order`. It is null on each group's first row."""
    blocks_df = _with_group_key(materialize(_range_partition(df, [*by, *order])), by)
    last_value = max_by(column, struct(*order)).alias("_last")
    prev_block_value = lag("_last").over(Window.partitionBy("_group").orderBy("_block"))
    boundary_df = (
        blocks_df.groupBy("_group", "_block")
        .agg(last_value)
        .select("_group", "_block", prev_block_value.alias("_handed_on"))
        .filter(col("_handed_on").isNotNull())
    )
    block_window = Window.partitionBy("_block", *by).orderBy(*order)
    prev_value = when(
        F.row_number().over(block_window) == 1, col("_handed_on")
    ).otherwise(lag(column).over(block_window))
    # Safe to broadcast: at most one group spans each boundary, so there are fewer rows than blocks.
    joined_df = blocks_df.join(broadcast(boundary_df), ["_group", "_block"], "left")
    return joined_df.select(*df.columns, prev_value.alias(name))


def with_mean_ranks(
    df: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add `<column>_rank`, the value's 1-based rank within its group. Ties get their mean rank."""
    long_df = df.unpivot(list(by), list(columns), "_column", "_value").dropna(
        subset="_value"
    )
    counts_df = long_df.groupBy(*by, "_column", "_value").agg(count("*").alias("_n"))
    totals_df = with_running_totals(counts_df, [*by, "_column"], "_value", ["_n"])
    ranked_df = df
    for name in columns:
        ranks_df = totals_df.filter(col("_column") == name).select(
            *by,
            col("_value").alias(name),
            (col("_n_before") + (col("_n") + 1) / 2).alias(f"{name}_rank"),
        )
        ranked_df = join_skewed(
            ranked_df, ranks_df, [*by, name], "left", find_hot_keys(df, [*by, name])
        )
    return ranked_df


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return each group's first `k` rows in `order`, with a 1-based row number `place`.

    For `k` below 1,000 Spark applies the limit in every map task before the shuffle, so a skewed
    group shuffles `k` rows per task rather than all of its rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= k)
