"""Column expressions over documents, and semi and anti joins that filter documents by key."""

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)

from capshare.runtime import try_broadcast, materialize

WORD = r"[^\x20\x09-\x0D]+"

# Size limits for the broadcast Bloom filter. At capacity, its false positive rate is about 1/6.
FILTER_CELLS = 1 << 20
KEYS_PER_CELL = 16
BITS_PER_KEY = 3


def threshold_to_fraction(threshold: float) -> Fraction:
    """Convert a similarity threshold to a ratio of small integers, so comparisons are exact."""
    fraction = Fraction(threshold).limit_denominator(10_000)
    if not 0 < fraction <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return fraction


def text_or_empty(docs_df: DataFrame) -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return coalesce(docs_df["text"].cast("string"), lit(""))


def build_doc_key(docs_df: DataFrame, id_column: str = "doc_id") -> Column:
    """Build a join key from the id and text hash. As a struct, it matches even with a null id."""
    return struct(
        docs_df[id_column].cast("long").alias("id"),
        xxhash64(text_or_empty(docs_df)).alias("text_hash"),
    )


def select_keyed_texts(docs_df: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select `doc_key`, `text` as non-null valid UTF-8, and any `extra_columns`."""
    text = make_valid_utf8(text_or_empty(docs_df))
    return docs_df.select(
        build_doc_key(docs_df).alias("doc_key"), text.alias("text"), *extra_columns
    )


def with_doc_id(keyed_df: DataFrame) -> DataFrame:
    """Replace `doc_key` with a leading `doc_id` column for output."""
    return keyed_df.select(col("doc_key.id").alias("doc_id"), "*").drop("doc_key")


def _bloom_filter_position(key: Column) -> tuple[Column, Column]:
    """Return the index of a key's 64-bit Bloom filter cell and its bitmask within that cell."""
    one = lit(1).cast("long")
    hashes = [F.hash(key, lit(seed)) for seed in range(BITS_PER_KEY)]
    masks = [
        call_function("shiftleft", one, pmod(key_hash, lit(64))) for key_hash in hashes
    ]
    return pmod(xxhash64(key), lit(FILTER_CELLS)), reduce(Column.bitwiseOR, masks)


def _split_by_bloom_filter(
    docs_df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches for `keys` and definite misses, without shuffling text."""
    cell, mask = _bloom_filter_position(col("doc_key"))
    bloom_df = keys.groupBy(cell.alias("cell")).agg(bit_or(mask).alias("bits"))
    bloom_df = broadcast(materialize(bloom_df))
    cell, mask = _bloom_filter_position(build_doc_key(docs_df))
    might_contain = (cell == bloom_df["cell"]) & (
        mask.bitwiseAND(bloom_df["bits"]) == mask
    )
    return docs_df.join(bloom_df, might_contain, "left_semi"), docs_df.join(
        bloom_df, might_contain, "left_anti"
    )


def _join_on_doc_key(docs_df: DataFrame, keyed_df: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on `doc_key`, shuffling as little text as the number of keys allows.

    A small key set is broadcast. Millions of keys are broadcast as a Bloom filter, and only the
    rows that pass it are shuffled. Key sets that would saturate the filter are joined to all rows.
    """

    def join_keys(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        return left_df.join(
            right_df, build_doc_key(left_df) == right_df["doc_key"], how
        )

    keys_df = materialize(keyed_df.select("doc_key"))
    if (broadcast_df := try_broadcast(keys_df)) is not None:
        return join_keys(docs_df, broadcast_df)
    if keys_df.count() > FILTER_CELLS * KEYS_PER_CELL:
        return join_keys(docs_df, keys_df)
    candidates_df, unmatched_df = _split_by_bloom_filter(docs_df, keys_df)
    return (
        join_keys(candidates_df, keys_df)
        if how == "left_semi"
        else join_keys(candidates_df, keys_df).union(unmatched_df)
    )


def semi_join_docs(docs_df: DataFrame, keyed_df: DataFrame) -> DataFrame:
    """Return the rows of `docs_df`, with all columns, whose `doc_key` is in `keyed_df`."""
    return _join_on_doc_key(docs_df, keyed_df.select("doc_key").distinct(), "left_semi")


def anti_join_docs(docs_df: DataFrame, keyed_df: DataFrame) -> DataFrame:
    """Return the rows of `docs_df`, with all columns, whose `doc_key` is not in `keyed_df`."""
    return _join_on_doc_key(docs_df, keyed_df, "left_anti")


def with_materialized_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of how later steps use it.

    The optimizer may inline a plain column into a filter or a lambda body, which would re-tokenize
    a text for each of its words. A generator acts as an optimization barrier.
    """
    return df.select("*", explode(array(value)).alias(name))


def build_ngram_columns(words: Column, width: int, count: Column) -> list[Column]:
    """Return shifted arrays `w0`, `w1`, ... that zip into the first `count` `width`-grams."""
    return [
        F.slice(words, offset + 1, count).alias(f"w{offset}") for offset in range(width)
    ]
