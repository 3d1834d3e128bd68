"""Equi-join helpers, including salted joins for skewed keys."""

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from capshare.functions.numeric import quoted
from capshare.runtime import try_broadcast, materialize, get_shuffle_partitions

SAMPLED_SHARE = 0.02
MIN_SAMPLE_COUNT = 50
SALT_BUCKETS_PER_TASK = 8


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the hash of each hot key to the number of salt buckets to spread it over.

    A key is hot if it would fill over half an average shuffle partition, so there are at most two
    per partition. Detection uses a sample, which affects a join's partitioning, never its result.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    sample_df = df.sample(SAMPLED_SHARE, seed=0).select(xxhash64(*keys).alias("route"))
    key_counts = dict(
        sample_df.rollup("route")
        .count()
        .orderBy(desc("count"))
        .take(2 * num_partitions + 1)
    )
    avg_partition_size = key_counts.pop(None, 0) / num_partitions
    return {
        key_hash: ceil(SALT_BUCKETS_PER_TASK * count / avg_partition_size)
        for key_hash, count in key_counts.items()
        if count > max(avg_partition_size / 2, MIN_SAMPLE_COUNT)
    }


def join_skewed(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_keys: Mapping[int, int] | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join on `keys`, salting hot keys across many tasks.

    For each key in `hot_keys`, from `find_hot_keys`, the left rows are distributed over its salt
    buckets and the right rows are replicated to every bucket.

    Remaining skew is left to adaptive query execution (AQE). AQE splits a skewed join only if both
    sides come directly from a shuffle, which is not the case when rows are joined to their own
    per-key aggregate. Adding the key hash to the join keys forces those shuffles, and gives the
    sort-merge join a cheap sort prefix.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a hot key cannot be split in a {how} join")
    key_hash = xxhash64(*[col(key).try_cast(left.schema[key].dataType) for key in keys])
    left, right = left.withColumn("_route", key_hash), right.withColumn(
        "_route", key_hash
    )
    if not hot_keys:
        return left.join(right, ["_route", *keys], how).drop("_route")

    map_entries = ", ".join(
        f"{hot_hash}L, {num_buckets}" for hot_hash, num_buckets in hot_keys.items()
    )
    num_buckets = when(
        col("_route").isin(list(hot_keys)), expr(f"map({map_entries})[_route]")
    ).otherwise(1)
    # The salt must be deterministic across task retries, so avoid random numbers and floats, which
    # may be order-dependent sums. The partition ID spreads duplicate rows across buckets.
    salt_cols = [
        quoted(name)
        for name, dtype in left.dtypes
        if dtype in ("int", "bigint", "string")
    ]
    salt = xxhash64(*salt_cols, spark_partition_id())
    left = left.withColumn("_lane", pmod(salt, num_buckets).cast("int"))
    right = right.withColumn("_lane", explode(sequence(lit(0), num_buckets - 1)))
    return left.join(right, ["_route", "_lane", *keys], how).drop("_route", "_lane")


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a narrow lookup table, broadcasting it if small and salting hot keys otherwise."""
    lookup_df = materialize(lookup_df)
    if (broadcast_df := try_broadcast(lookup_df)) is not None:
        return df.join(broadcast_df, list(keys), how)
    return join_skewed(df, lookup_df, keys, how, find_hot_keys(df, keys))


def join_with_suffixes(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Join on `keys`, adding `suffixes` to the non-key columns present on both sides."""
    overlapping_cols = [
        name for name in left.columns if name in right.columns and name not in keys
    ]
    left, right = (
        df.withColumnsRenamed({name: name + suffix for name in overlapping_cols})
        for df, suffix in zip((left, right), suffixes)
    )
    return left.join(right, list(keys), how)
