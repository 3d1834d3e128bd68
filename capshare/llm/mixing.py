"""Mix sources to target weights by solving a subset-sum problem for each source's budget.

Each source is repeated for as many full epochs as fit in its target. To fill the remainder, its
documents are counted by exact length, a bounded knapsack chooses how many to take of each length,
and seeded sampling selects them. A source of n tokens has at most sqrt(2n) + 1 distinct lengths,
so the knapsack input is a small histogram.
"""

import zlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    expr,
    greatest,
    inline,
    lit,
    regexp_count,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from capshare.llm.documents import (
    WORD,
    build_doc_key,
    with_materialized_column,
    text_or_empty,
)
from capshare.operators.joins import join_lookup
from capshare.runtime import collect_small, create_inline_df, get_shuffle_partitions
from capshare.sources.outputs import write_scratch

INITIAL_RESERVE = 1 << 16
MAX_RESERVE = 1 << 22

type Source = str | None


@dataclass(frozen=True)
class MixConfig:
    """Mixing settings. A budget of `budget_ratio` times the corpus size is split by `weights`.

    `weights` is either a mapping by source, where unlisted sources get weight 0, or a sequence
    that is cycled over the sources in code point order, nulls last. No document is sampled more
    than `max_epochs` times.
    """

    weights: Mapping[Source, float] | Sequence[float]
    budget_ratio: float = 1.0
    max_epochs: int = 2
    seed: int = 0

    def targets(self, source_sizes: Mapping[Source, int]) -> dict[Source, Fraction]:
        """Return each source's share of the budget, redistributing any excess over `max_epochs`."""
        raw_weights = self.weights
        if not isinstance(raw_weights, Mapping):
            raw_weights = dict(
                zip(
                    sorted(source_sizes, key=lambda name: (name is None, name)),
                    cycle(raw_weights),
                )
            )
        weights = {
            name: Fraction(raw_weights[name])
            for name in source_sizes
            if raw_weights.get(name, 0) > 0
        }
        budget = Fraction(str(self.budget_ratio)) * sum(source_sizes.values())
        remaining_weight = sum(weights.values())
        targets = dict.fromkeys(source_sizes, Fraction(0))
        for name in sorted(
            weights, key=lambda name: source_sizes[name] / weights[name]
        ):
            share = budget * weights[name] / remaining_weight
            targets[name] = min(share, Fraction(self.max_epochs * source_sizes[name]))
            budget -= targets[name]
            remaining_weight -= weights[name]
        return targets


def _binary_split_counts(counts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Split each count into 1, 2, 4, ... and a remainder, so subset sums cover 0 to the count."""
    for index, count in enumerate(counts.tolist()):
        chunk_size = 1
        while count > 0:
            yield index, min(chunk_size, count)
            count -= chunk_size
            chunk_size *= 2


def _solve_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return how many of each length, up to its count, sum closest to `budget`; ties round down."""
    max_total = budget + int(min(budget, lengths.max()))
    items = rng.permutation(
        list(_binary_split_counts(np.minimum(counts, max_total // lengths)))
    ).tolist()
    reachable = np.arange(max_total + 1) == 0
    backpointers = np.zeros(max_total + 1, np.int32)
    for item_index, (length_index, quantity) in enumerate(items):
        if reachable[budget]:
            break
        weight = quantity * lengths[length_index]
        new_totals = np.flatnonzero(reachable[:-weight] > reachable[weight:]) + weight
        reachable[new_totals], backpointers[new_totals] = True, item_index

    totals = np.flatnonzero(reachable)
    total = totals[np.argmin(np.abs(totals - budget))]
    selected_counts = np.zeros_like(counts)
    while total:
        length_index, quantity = items[backpointers[total]]
        selected_counts[length_index] += quantity
        total -= quantity * lengths[length_index]
    return selected_counts


def allocate_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return how many documents to sample of each length to fill `budget`.

    `lengths` must be positive and ascending. Everything except a reserve is allocated
    proportionally across lengths, which preserves the source's length distribution and keeps the
    knapsack table small. The knapsack fills the remainder and is retried with a larger reserve if
    it misses the budget. The error is at most half the maximum length.
    """
    length_gcd = int(np.gcd.reduce(lengths))
    lengths = lengths // length_gcd
    budget = (2 * budget + length_gcd - 1) // (2 * length_gcd)
    reserve = max(INITIAL_RESERVE, 2 * int(lengths[-1]))
    while True:
        sample_fraction = min(max(budget - reserve, 0) / (lengths @ counts), 1)
        cumulative_counts = np.floor(
            sample_fraction * np.cumsum(counts) + rng.random()
        ).astype(np.int64)
        selected_counts = np.minimum(np.diff(cumulative_counts, prepend=0), counts)
        selected_counts += _solve_knapsack(
            lengths,
            counts - selected_counts,
            int(budget - lengths @ selected_counts),
            rng,
        )
        if lengths @ selected_counts == budget or reserve >= min(budget, MAX_RESERVE):
            return selected_counts
        reserve *= 8


def _compute_length_quotas(bucket_counts: DataFrame, config: MixConfig) -> DataFrame:
    """Return, per source and size, the source's plan and the `quota` of rows to get an extra copy."""
    length_counts = bucket_counts.groupBy("origin", "size").agg(F.sum("n").alias("n"))
    source_sizes = dict(
        collect_small(bucket_counts.groupBy("origin.source").agg(expr("sum(size * n)")))
    )
    plans = [
        (
            {"source": name},
            source_sizes[name],
            float(target),
            *divmod(round(target), source_sizes[name] or 1),
        )
        for name, target in config.targets(source_sizes).items()
    ]
    plan_schema = (
        "origin struct<source: string>, source_size long, target double, epochs long"
    )
    plans = create_inline_df(
        bucket_counts.sparkSession, plans, f"{plan_schema}, rest long"
    )

    def allocate_quotas(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by("size")
        plan = histogram.slice(0, 1).to_pylist()[0]
        rng = np.random.default_rng(
            [config.seed, zlib.crc32(repr(plan["origin"]).encode())]
        )
        lengths = histogram["size"].to_numpy()
        counts = histogram["n"].to_numpy()
        quota = np.zeros_like(counts)
        if plan["rest"]:
            quota[lengths > 0] = allocate_budget(
                lengths[lengths > 0], counts[lengths > 0], plan["rest"], rng
            )
        return histogram.drop_columns(["n", "rest"]).append_column(
            "quota", pa.array(quota)
        )

    counts_with_plans = length_counts.join(broadcast(plans), "origin")
    return counts_with_plans.groupBy("origin").applyInArrow(
        allocate_quotas, f"{plan_schema}, size long, quota long"
    )


def _assign_random_draws(
    docs: DataFrame, passthrough_col: Column, size: Column | None, seed: int
) -> DataFrame:
    """Select `passthrough_col`, `origin` (source), `size`, `draw` (hash) and `lane` (bucket)."""
    size = regexp_count(text_or_empty(docs), lit(WORD)) if size is None else size
    # Bucket by ranges of the draw to avoid skew: a very common length is ranked across many tasks.
    draw = shiftrightunsigned(xxhash64(lit(seed), build_doc_key(docs)), 1)
    bucket = shiftright(
        draw, 63 - get_shuffle_partitions(docs.sparkSession).bit_length()
    )
    df = docs.select(
        passthrough_col,
        struct(docs["source"].cast("string").alias("source")).alias("origin"),
        greatest(size.cast("long"), lit(0)).alias("measured"),
        draw.alias("draw"),
        bucket.alias("lane"),
    )
    return with_materialized_column(df, "size", col("measured")).drop("measured")


def _with_copy_counts(df: DataFrame, config: MixConfig) -> DataFrame:
    """Add the source's plan and `copies`: one per epoch, plus one if within the length's quota."""
    bucket_keys = ["origin", "size", "lane"]
    bucket_counts = write_scratch(
        df.groupBy(*bucket_keys).agg(F.count("*").alias("n")), "length-counts"
    )
    length_window = Window.partitionBy("origin", "size").orderBy("lane")
    bucket_offsets = bucket_counts.select(
        *bucket_keys, (F.sum("n").over(length_window) - col("n")).alias("before")
    )
    quotas = join_lookup(
        bucket_offsets,
        _compute_length_quotas(bucket_counts, config),
        ["origin", "size"],
    )
    rank = col("before") + row_number().over(
        Window.partitionBy(*bucket_keys).orderBy("draw")
    )
    copies = when(col("size") > 0, col("epochs") + (rank <= col("quota")).cast("long"))
    return df.join(quotas, bucket_keys).withColumn("copies", copies.otherwise(0))


def plan_mix(
    docs: DataFrame, config: MixConfig, size: Column | None = None
) -> DataFrame:
    """Return each row's `doc_key`, `size` and `copies`, and its source's `source_size` and `target`.

    `taken` is size times copies. `size` is the word count unless a column of token counts is
    given. A null source is treated as its own source. Rows with a null, zero or negative size get
    size 0 and are not sampled. Duplicate rows are sampled separately. Sampling depends only on the
    seed, id and text, so it is deterministic regardless of partitioning. Texts are read once and
    never shuffled.
    """
    df = _assign_random_draws(
        docs, build_doc_key(docs).alias("doc_key"), size, config.seed
    )
    return _with_copy_counts(write_scratch(df, "sizes"), config).selectExpr(
        "doc_key", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def mix_sources(
    docs: DataFrame, config: MixConfig, size: Column | None = None
) -> DataFrame:
    """Return each row of `docs`, unchanged, as many times as its `copies` in `plan_mix`."""
    df = _assign_random_draws(docs, struct("*").alias("document"), size, config.seed)
    copies = array_repeat("document", col("copies").cast("int"))
    return _with_copy_counts(df, config).select(inline(copies))
