"""An exact similarity join for texts within edit distance 2, without comparing all pairs.

Each target text is split into six segments. Two edits affect at most two segments, so the target
gets one signature for each way of omitting two. Probe texts get the same signatures for every
possible length change of the omitted segments. Only texts that share a signature are compared.

Texts that share a signature are identical outside the omitted segments. When a block is too large,
as with numbered placeholders, it is split recursively by computing signatures for the omitted
segments instead of being joined directly.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, length, levenshtein, lit, xxhash64

from capshare.functions.numeric import quoted
from capshare.operators.columns import union_by_name
from capshare.runtime import broadcast_if_small, materialize, get_shuffle_partitions

MAX_EDITS = 2
NUM_SEGMENTS = 6
MAX_BLOCK_SIZE = 256


def _enumerate_gaps(edited: bool) -> Iterator[tuple[int, ...]]:
    """Yield the segment bounds of two gaps, [a, b) and [c, d), and the text's shift after each."""
    for i, j in combinations(range(NUM_SEGMENTS), 2):
        if j == i + 1:
            # Adjacent segments form a single gap, which also covers two edits within one segment.
            for length_delta in range(-2, 3) if edited else [0]:
                yield i, j + 1, j + 1, j + 1, length_delta, length_delta
        else:
            for first_delta, second_delta in product(
                (-1, 0, 1) if edited else [0], repeat=2
            ):
                yield i, i + 1, j, j + 1, first_delta, first_delta + second_delta


def _with_signatures(texts: DataFrame, edited: bool) -> DataFrame:
    """For each gap pair, hash the text outside it into `_signature` and keep the gaps as `_rest`."""
    struct_template = (
        "struct({} AS _a, {} AS _b, {} AS _c, {} AS _d, {} AS _moved, {} AS _gain)"
    )
    gap_structs = ", ".join(
        struct_template.format(*gaps) for gaps in _enumerate_gaps(edited)
    )
    passthrough_cols = [
        quoted(name) for name in texts.columns if name not in ("_signature", "_rest")
    ]
    offsets = {"_a": "0", "_b": "_moved", "_c": "_moved", "_d": "_gain"}

    # Repartition before exploding, since AQE would size partitions for the much smaller input.
    return (
        texts.repartition(get_shuffle_partitions(texts.sparkSession), *passthrough_cols)
        .selectExpr("*", "length(_rest) AS _length")
        .selectExpr("*", f"inline(array({gap_structs}))")
        .withColumn("_length", col("_length") - col("_gain"))
        .withColumn("_signature", xxhash64("_signature", "_length", *offsets))
        .withColumns(
            {
                name: expr(
                    f"int({name} * _length div {NUM_SEGMENTS}) + {offsets[name]}"
                )
                for name in offsets
            }
        )
        .filter("_a <= _b AND _c <= _d")
        .selectExpr(
            *passthrough_cols,
            "xxhash64(_signature, substr(_rest, 1, _a),"
            " substr(_rest, _b + 1, _c - _b), substr(_rest, _d + 1)) AS _signature",
            "substr(_rest, _a + 1, _b - _a) || substr(_rest, _c + 1, _d - _c) AS _rest",
        )
    )


def find_fuzzy_matches(
    left: DataFrame,
    left_column: str,
    right: DataFrame,
    right_column: str,
    by: Sequence[str] = (),
    max_block_size: int = MAX_BLOCK_SIZE,
) -> DataFrame:
    """Return distinct text pairs with equal `by` values and a Levenshtein `distance` of at most 2.

    The two columns must have different names. A signature shared by more than `max_block_size`
    right-side texts is split further before joining; this threshold does not affect the result.
    """
    group_hash = xxhash64(lit(0), *by).alias("_signature")
    probes = left.select(*by, left_column, group_hash, col(left_column).alias("_rest"))
    targets = right.select(
        *by, right_column, group_hash, col(right_column).alias("_rest")
    )

    def join_on_signature(probes: DataFrame, targets: DataFrame) -> DataFrame:
        # Spark's size estimate ignores the signature fan-out, so rule out a broadcast join.
        return probes.drop("_rest").join(
            targets.drop("_rest").hint("merge"), ["_signature", *by]
        )

    candidates = []
    while True:
        probes, targets = _with_signatures(probes, edited=True), _with_signatures(
            targets, edited=False
        )
        block_sizes = (
            targets.filter(length("_rest") > MAX_EDITS).groupBy("_signature").count()
        )
        hot_signatures = broadcast_if_small(
            block_sizes.filter(col("count") > max_block_size).select("_signature")
        )
        if hot_signatures.isEmpty():
            candidates.append(join_on_signature(probes, targets))
            break
        candidates.append(
            join_on_signature(
                probes, targets.join(hot_signatures, "_signature", "left_anti")
            )
        )
        probes, targets = (
            materialize(side.join(hot_signatures, "_signature", "left_semi").distinct())
            for side in (probes, targets)
        )

    distance = levenshtein(left_column, right_column, MAX_EDITS).alias("distance")
    scored_pairs = union_by_name(candidates).select(
        *by, left_column, right_column, distance
    )
    return scored_pairs.filter("distance >= 0").distinct()
