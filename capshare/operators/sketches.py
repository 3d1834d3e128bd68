"""Single-pass, bounded-size approximate aggregations built on Spark's mergeable sketches.

Each task emits one sketch per group. Merging them in one stage would shuffle a sketch from every
scan task to a single task, so they are pre-aggregated by salt bucket first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from capshare.functions.numeric import quoted
from capshare.operators.columns import nullify_non_finite

MERGE_SALT_BUCKETS = 512

# A KLL sketch of this size has a normalized rank error below 0.0004 at 99% confidence.
QUANTILE_SKETCH_SIZE = 8192

# With 2^14 HLL registers the relative error is about 0.8%, and small counts are nearly exact.
DISTINCT_SKETCH_BITS = 14


def _with_salt(df: DataFrame) -> DataFrame:
    return df.withColumn("_lane", pmod(spark_partition_id(), lit(MERGE_SALT_BUCKETS)))


def build_quantile_sketches(
    df: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Build a KLL `sketch` and exact count `n` of the finite values per group and `column_name`.

    Combinations with no finite values are omitted.
    """
    sketch_aggs = [
        expr(f"kll_sketch_agg_double(double({name}), {QUANTILE_SKETCH_SIZE}) AS {name}")
        for name in map(quoted, columns)
    ]
    partial_df = (
        _with_salt(nullify_non_finite(df.select(*by, *columns)))
        .groupBy(*by, "_lane")
        .agg(*sketch_aggs)
    )
    return (
        partial_df.unpivot(list(by), list(columns), "column_name", "sketch")
        .groupBy(*by, "column_name")
        .agg(kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"))
        .withColumn("n", kll_sketch_get_n_double("sketch"))
        .filter("n > 0")
    )


def estimate_quantiles(probabilities: Sequence[float]) -> Column:
    """Return an array of approximate quantiles for a row from `build_quantile_sketches`."""
    return kll_sketch_get_quantile_double(
        "sketch", array(*map(lit, map(float, probabilities)))
    )


def distinct_count_cube(df: DataFrame, by: Sequence[str], value: Column) -> DataFrame:
    """Compute `n_rows` and approximate `n_distinct` for every grouping set in the cube of `by`.

    `grouping` holds the grouping ID. Rows are sketched once at the finest grain, and coarser levels
    are unions of those sketches.
    """
    # Hash the value first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64(value), DISTINCT_SKETCH_BITS)
    salted_groups = _with_salt(df).groupBy(*by, "_lane")
    partial_df = salted_groups.agg(count("*").alias("n_rows"), sketch.alias("sketch"))
    return partial_df.cube(*by).agg(
        grouping_id().alias("grouping"),
        F.sum("n_rows").alias("n_rows"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("n_distinct"),
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return each column's heavy hitters as `column_name`, `value` (a string) and `n_estimate`.

    For a column with N non-null rows, the threshold is `min_share` * N. Every value with a count
    above the threshold is reported, and none with a count below half of it. The estimation error
    is at most a quarter of the threshold.
    """
    # The sketch error is at most 3.5 * N / max_tracked, and only 2 / min_share values can qualify.
    max_tracked = int(20 / min_share)
    top_k = int(2 / min_share)
    strings_df = df.select(*[col(name).cast("string").alias(name) for name in columns])
    values_df = strings_df.unpivot([], list(columns), "column_name", "value").dropna()
    partial_df = (
        _with_salt(values_df)
        .groupBy("column_name", "_lane")
        .agg(
            count("*").alias("n"),
            expr(f"approx_top_k_accumulate(value, {max_tracked}) sketch"),
        )
    )
    merged_df = partial_df.groupBy("column_name").agg(
        F.sum("n").alias("n"),
        expr(f"approx_top_k_combine(sketch, {max_tracked}) sketch"),
    )
    top_k_df = merged_df.selectExpr(
        "column_name", "n", f"inline(approx_top_k_estimate(sketch, {top_k}))"
    )
    return top_k_df.filter(col("count") > 0.75 * min_share * col("n")).select(
        "column_name", col("item").alias("value"), col("count").alias("n_estimate")
    )
