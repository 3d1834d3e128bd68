"""Equal-width histograms per group, in one pass for the ranges and one for the counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
)

from capshare.operators.columns import all_finite
from capshare.runtime import broadcast_if_small


def _bin_edge(bin_index: Column) -> Column:
    return col("_start") + bin_index * col("_width")


def equal_width_histogram(
    df: DataFrame, by: Sequence[str], column: str, bins: int
) -> DataFrame:
    """Return the edges `lo` and `hi` and the count `n` per group and `bin`, including empty bins.

    Bins span the range of the group's finite values, padded by 0.5 on each side if the values are
    constant. Each bin covers `lo <= value < hi`, and the last also includes its upper edge.
    """
    value = col("_value")
    values = df.select(*by, col(column).cast("double").alias("_value")).dropna(
        subset=list(by)
    )
    values = values.filter(all_finite(["_value"]))

    padding = when(F.min(value) == F.max(value), 0.5).otherwise(0.0)
    start = F.min(value) - padding
    end = F.max(value) + padding
    ranges = broadcast_if_small(
        values.groupBy(*by).agg(
            start.alias("_start"),
            end.alias("_end"),
            ((end - start) / bins).alias("_width"),
        )
    )

    # Binary search the output edges: dividing by the width can put an edge value in the wrong bin.
    binned = values.join(ranges, list(by)).withColumn("bin", lit(0))
    for power in reversed(range((bins - 1).bit_length())):
        candidate_bin = col("bin") + 2**power
        should_advance = (candidate_bin < bins) & (value >= _bin_edge(candidate_bin))
        binned = binned.withColumn(
            "bin", when(should_advance, candidate_bin).otherwise(col("bin"))
        )
    counts = (
        binned.groupBy(*by, "bin")
        .agg(count("*").alias("n"))
        .groupBy(*by)
        .agg(map_from_entries(collect_list(struct("bin", "n"))).alias("_count_by_bin"))
    )

    bin_index = col("bin")
    return (
        counts.join(ranges, list(by))
        .withColumn("bin", explode(sequence(lit(0), lit(bins - 1))))
        .select(
            *by,
            bin_index,
            _bin_edge(bin_index).alias("lo"),
            when(bin_index == bins - 1, col("_end"))
            .otherwise(_bin_edge(bin_index + 1))
            .alias("hi"),
            coalesce(try_element_at("_count_by_bin", bin_index), lit(0)).alias("n"),
        )
    )
