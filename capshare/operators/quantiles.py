"""Exact quantiles, quantile bins and box plot statistics for groups too large for one task.

Spark's `percentile` holds a group's distinct values in a single task's memory. This module uses
iterative histogram refinement instead. The first pass counts values in logarithmic cells to locate
the cell containing each target rank. Each later pass splits only those cells, until the rank falls
on a cell's minimum or maximum. This typically takes two or three passes, and at most five given a
double's 52-bit mantissa. Group keys must have low cardinality (seasons, columns, bins), which is
enforced at runtime.
"""

from collections import defaultdict
from collections.abc import Sequence
from math import ceil, floor

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    count,
    count_if,
    explode,
    get,
    greatest,
    least,
    lit,
    size,
    when,
    width_bucket,
)
from pyspark.sql.types import ArrayType, DoubleType, StructType

from capshare.operators.columns import all_finite
from capshare.runtime import collect_small, create_inline_df, materialize
from capshare.sources.outputs import log, report

CELLS_PER_E_FOLD = 64
CELLS_PER_SPLIT = 4096
WHISKER_IQR_MULTIPLIER = 1.5


def _count_cells(
    values_df: DataFrame, by: Sequence[str], cell_keys: Sequence[Column]
) -> DataFrame:
    """Return the count (`size`) and value range (`low`, `high`) of each non-empty cell.

    `before` is the cumulative count of the preceding cells in the same group.
    """
    cells_df = values_df.groupBy(*by, *cell_keys).agg(
        count("*").alias("size"),
        F.min("_value").alias("low"),
        F.max("_value").alias("high"),
    )
    cumulative_count = F.sum("size").over(Window.partitionBy(*by).orderBy("low"))
    return cells_df.withColumn("before", cumulative_count - col("size"))


def _select_target_cells(cells_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Select the cell containing each `offset` and make `offset` relative to that cell."""
    cell_offset = col("offset") - col("before")
    return cells_df.filter((cell_offset >= 0) & (cell_offset < col("size"))).select(
        *by, "low", "high", "n", "rank", cell_offset.alias("offset"), "size"
    )


def _split_cells(
    values_df: DataFrame, by: Sequence[str], targets: list[Row], schema: StructType
) -> tuple[DataFrame, DataFrame]:
    """Split each target cell and return the values for later passes and the subcell counts.

    A cell shared by multiple targets is counted only once.
    """
    spark = values_df.sparkSession
    key_len = len(by) + 2
    cell_ids = {}
    target_rows = [
        (*row, cell_ids.setdefault(row[:key_len], len(cell_ids))) for row in targets
    ]
    targets_df = create_inline_df(spark, target_rows, schema[:].add("cell", "integer"))
    ranges = [(*bounds, cell_id) for bounds, cell_id in cell_ids.items()]
    ranges = create_inline_df(spark, ranges, schema[:key_len].add("cell", "integer"))

    in_range_df = values_df.join(broadcast(ranges), list(by)).filter(
        "_value BETWEEN low AND high"
    )
    if max(row.size for row in targets) > CELLS_PER_SPLIT:
        # Another pass is likely, so materialize these few cells to avoid a full table scan.
        in_range_df = materialize(in_range_df)
        values_df = in_range_df.select(*values_df.columns)
    subcell = width_bucket("_value", "low", "high", CELLS_PER_SPLIT)
    subcells_df = _count_cells(in_range_df, ["cell"], [subcell])
    return values_df, subcells_df.join(
        broadcast(targets_df.drop("low", "high", "size")), "cell"
    )


def _get_resolved_value(target: Row) -> float | None:
    if target.offset == 0 or target.low == target.high:
        return target.low
    return target.high if target.offset == target.size - 1 else None


def _compute_order_statistics(
    values_df: DataFrame, by: Sequence[str], probabilities: Sequence[float]
) -> dict[tuple, dict[int, float]]:
    """Map each (*group, n) to its values at the floor and ceiling ranks of each quantile."""
    log_bucket = F.floor(F.log(F.abs("_value")) * CELLS_PER_E_FOLD)
    positions = [(col("n") - 1) * float(p) for p in probabilities]
    ranks = array_distinct(array(*map(F.floor, positions), *map(F.ceil, positions)))
    cells_df = (
        _count_cells(values_df, by, [col("_value") > 0, log_bucket])
        .withColumn("n", F.sum("size").over(Window.partitionBy(*by)))
        .withColumn("rank", explode(ranks))
        .withColumn("offset", col("rank"))
    )

    order_stats = defaultdict(dict)
    while True:
        targets_df = _select_target_cells(cells_df, by)
        unresolved = []
        for target in collect_small(targets_df):
            if (value := _get_resolved_value(target)) is None:
                unresolved.append(target)
            else:
                order_stats[(*target[: len(by)], target.n)][target.rank] = value
        if not unresolved:
            return order_stats
        values_df, cells_df = _split_cells(values_df, by, unresolved, targets_df.schema)


def exact_quantiles(
    df: DataFrame, by: Sequence[str], column: str, probabilities: Sequence[float]
) -> DataFrame:
    """Return the count `n` and the exact `quantiles` of each group's finite values.

    Quantile p is linearly interpolated at position p(n - 1) of the sorted values. Rows with a null
    group key and groups with no finite values are excluded. The result is size-checked, so it is
    safe to broadcast.
    """
    keys = [f"_key{i}" for i in range(len(by))]
    values_df = df.select(*by, col(column).cast("double")).toDF(*keys, "_value")
    values_df = values_df.dropna(subset=keys).filter(all_finite(["_value"]))

    rows = []
    for (*group, n), by_rank in _compute_order_statistics(
        values_df, keys, probabilities
    ).items():
        quantiles = []
        for position in ((n - 1) * p for p in probabilities):
            lower = by_rank[floor(position)]
            upper = by_rank[ceil(position)]
            quantiles.append(lower + (upper - lower) * (position - floor(position)))
        rows.append((*group, n, quantiles))
    schema = StructType([df.schema[name] for name in by])
    schema.add("n", "long").add("quantiles", ArrayType(DoubleType()))
    return create_inline_df(df.sparkSession, rows, schema)


def bin_index(column: str, edges: Sequence[Column]) -> Column:
    """Return a value's bin index: the number of interior edges strictly less than it."""
    return sum(((edge < col(column)).cast("int") for edge in edges), lit(0))


def with_quantile_bins(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    bins: int = 4,
    report_dir: str | None = None,
) -> DataFrame:
    """Add each value's zero-based quantile `bin` within its group, and the edges `lo` and `hi`.

    Ties share a bin, and a value on an edge goes to the lower bin. Groups with duplicate edges
    cannot be binned: they are dropped with a warning, and written to a report if `report_dir` is
    set. Rows with missing values are also dropped.
    """
    edges_df = exact_quantiles(df, by, column, [i / bins for i in range(bins + 1)])
    edges_df = edges_df.select(*by, col("quantiles").alias("_edges"))
    has_unique_edges = size(array_distinct("_edges")) == bins + 1
    skipped = collect_small(
        edges_df.filter(~has_unique_edges).withColumnRenamed("_edges", "edges")
    )
    for *group, group_edges in skipped:
        log.warning("no quantile bins for %s: the edges %s repeat", group, group_edges)
    if report_dir:
        report_data = {"refused": [group.asDict() for group in skipped]}
        report(df.sparkSession, report_dir, "quantile_bins", report_data)

    binned_df = df.filter(all_finite([column])).join(
        broadcast(edges_df.filter(has_unique_edges)), list(by)
    )
    binned_df = binned_df.withColumn(
        "bin", bin_index(column, [get("_edges", i) for i in range(1, bins)])
    )
    bounds = {"lo": get("_edges", col("bin")), "hi": get("_edges", col("bin") + 1)}
    return binned_df.withColumns(bounds).drop("_edges")


def with_fences(df: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """Keep finite values and add their group's `q1`, `median`, `q3`, `fence_lo` and `fence_hi`."""
    q1, median, q3 = (get("quantiles", i) for i in range(3))
    fences_df = exact_quantiles(df, by, column, [0.25, 0.5, 0.75]).select(
        *by,
        q1.alias("q1"),
        median.alias("median"),
        q3.alias("q3"),
        (q1 - WHISKER_IQR_MULTIPLIER * (q3 - q1)).alias("fence_lo"),
        (q3 + WHISKER_IQR_MULTIPLIER * (q3 - q1)).alias("fence_hi"),
    )
    return df.filter(all_finite([column])).join(broadcast(fences_df), list(by))


def box_plot_summary(
    df: DataFrame, by: Sequence[str], column: str, labels: Sequence[str] = ()
) -> DataFrame:
    """Compute box plot statistics per group. Whiskers are clamped so they never end inside the box.

    `labels` are passthrough columns, which must be constant within each group.
    """
    is_inlier = col(column).between(col("fence_lo"), col("fence_hi"))
    inlier_value = when(is_inlier, col(column))
    return (
        with_fences(df, by, column)
        .groupBy(*by)
        .agg(
            *[F.max(name).alias(name) for name in labels],
            count("*").alias("n"),
            *[F.max(name).alias(name) for name in ("q1", "median", "q3")],
            least(F.min(inlier_value), F.max("q1")).alias("whisker_lo"),
            greatest(F.max(inlier_value), F.max("q3")).alias("whisker_hi"),
            count_if(~is_inlier).alias("n_outliers"),
        )
    )
