"""Find benchmark items in documents by MinHash containment search, using only SQL functions.

An item's containment in a document is the fraction of its distinct word shingles that occur in the
document. Comparing two MinHash signatures cannot detect a short item in a long document, whose
minimum hashes mostly come from other text. So only items are sketched, by their smallest hashes,
and every shingle of a document probes the sketches during the scan.

Items are partitioned by size, in powers of two. Each partition's sketches are longer than the
number of shingles that its largest item may be missing, so there are no false negatives, and a
document probes only the partitions that it is long enough to contain. Candidates are then verified
against the shingle text.

Many items are generated from one template, whose boilerplate is also common in the corpus. Such
shingles rank last in a sketch, and only candidates are verified, so a common phrase does not cause
a cross product of all the documents and items that contain it.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    greatest,
    inline,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from capshare.llm.documents import (
    semi_join_docs,
    threshold_to_fraction,
    build_doc_key,
    with_materialized_column,
    text_or_empty,
    anti_join_docs,
    build_ngram_columns,
)
from capshare.operators.joins import join_lookup
from capshare.sources.outputs import write_scratch

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
EXTRA_SKETCH_HASHES = 3
MIN_BOILERPLATE_ITEMS = 8


def _explode_shingles(
    texts_df: DataFrame, id_column: str, key_column: str, width: int
) -> DataFrame:
    """Return one row per word n-gram, with `key_column`, `n_windows`, `shingle` and `hash`."""
    lowercased_df = texts_df.select(
        build_doc_key(texts_df, id_column).alias(key_column),
        lower(text_or_empty(texts_df)).alias("t"),
    )
    tokenized_df = with_materialized_column(
        lowercased_df, "words", regexp_extract_all("t", lit(WORD_PATTERN), 0)
    )
    n_words = size("words")
    n_windows = greatest(n_words - width + 1, least(n_words, lit(1)))
    ngrams = arrays_zip(*build_ngram_columns(col("words"), width, col("n_windows")))
    word_columns = [f"w{offset}" for offset in range(width)]
    return (
        with_materialized_column(tokenized_df, "n_windows", n_windows)
        .select(key_column, "n_windows", inline(ngrams))
        .select(
            key_column,
            "n_windows",
            concat_ws(" ", *word_columns).alias("shingle"),
            xxhash64(*word_columns).alias("hash"),
        )
    )


def _build_sketches(item_shingles_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per `slot` of each item's sketch, with the `min_hits` a document must reach.

    Hashes shared by at least `MIN_BOILERPLATE_ITEMS` items only fill leftover slots, least frequent
    first. The bound on misses holds regardless of which hashes are selected.
    """

    def min_overlap_sql(size_expr: str) -> str:
        return f"({size_expr} * {threshold.numerator}L - 1) div {threshold.denominator} + 1"

    hash_counts_df = item_shingles_df.groupBy("hash").agg(count("*").alias("n_items"))
    boilerplate_df = hash_counts_df.filter(col("n_items") >= MIN_BOILERPLATE_ITEMS)
    ranked_hashes = sort_array(collect_list(struct(zeroifnull("n_items"), "hash")))
    item_hashes_df = (
        join_lookup(item_shingles_df.drop("shingle"), boilerplate_df, ["hash"], "left")
        .groupBy("item_key")
        .agg(ranked_hashes["hash"].alias("hashes"), count("*").alias("n_shingles"))
    )
    partitioned_df = item_hashes_df.selectExpr(
        "*",
        "shiftleft(1L, int(ceil(log2(n_shingles)))) AS largest",
        f"{min_overlap_sql('(largest div 2 + 1)')} AS min_windows",
        f"int(least(n_shingles, largest - ({min_overlap_sql('largest')}) + {EXTRA_SKETCH_HASHES})) AS n_slots",
        f"n_slots - n_shingles + {min_overlap_sql('n_shingles')} AS min_hits",
    )
    slots = posexplode(F.slice("hashes", 1, col("n_slots"))).alias("slot", "hash")
    return partitioned_df.select(
        "item_key", "n_shingles", "min_windows", "min_hits", slots
    )


def _find_candidates(probes_df: DataFrame, sketches_df: DataFrame) -> DataFrame:
    """Return `doc_key`, `item_key` and `n_shingles` for pairs that match enough sketch slots."""
    return (
        join_lookup(probes_df, sketches_df, ["hash"])
        .filter("n_windows >= min_windows")
        .groupBy("doc_key", "item_key", "n_shingles", "min_hits")
        .agg(count_distinct("slot").alias("n_hits"))
        .filter("n_hits >= min_hits")
        .select("doc_key", "item_key", "n_shingles")
    )


def _count_shared_shingles(
    candidates_df: DataFrame, doc_shingles_df: DataFrame, item_shingles_df: DataFrame
) -> DataFrame:
    """Add `n_shared` to candidate pairs: the number of the item's shingles in the document."""
    candidate_shingles_df = item_shingles_df.join(
        candidates_df.select("item_key").distinct(), "item_key", "left_semi"
    )
    candidate_shingles_df = write_scratch(
        candidate_shingles_df.select("item_key", "shingle"), "suspected-items"
    )
    pair_shingles_df = join_lookup(candidates_df, candidate_shingles_df, ["item_key"])
    matched_shingles_df = join_lookup(
        doc_shingles_df,
        candidate_shingles_df.select("shingle").distinct(),
        ["shingle"],
        "left_semi",
    )
    return (
        pair_shingles_df.join(
            matched_shingles_df.select("doc_key", "shingle").distinct(),
            ["doc_key", "shingle"],
        )
        .groupBy(*candidates_df.columns)
        .agg(count("*").alias("n_shared"))
    )


def find_contained_items(
    docs_df: DataFrame, items_df: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return `doc_key`, `item_id` and `containment` for pairs with containment >= `threshold`.

    `items_df` has `item_id` and `text` columns. Text is lower-cased and tokenized into runs of
    letters and digits, so matching ignores punctuation and spacing. Text with fewer than `width`
    words is a single shingle: such an item is too short to prove leakage, and only matches a
    document of exactly those words. Text without words matches nothing. Duplicate documents and
    items are reported once.
    """
    min_containment = threshold_to_fraction(threshold)
    item_shingles_df = (
        _explode_shingles(items_df, "item_id", "item_key", width)
        .drop("n_windows")
        .distinct()
    )
    item_shingles_df = write_scratch(item_shingles_df, "item-shingles")

    probes_df = _explode_shingles(docs_df, "doc_id", "doc_key", width).drop("shingle")
    candidates_df = write_scratch(
        _find_candidates(probes_df, _build_sketches(item_shingles_df, min_containment)),
        "leak-candidates",
    )

    doc_shingles_df = _explode_shingles(
        semi_join_docs(docs_df, candidates_df), "doc_id", "doc_key", width
    )
    return (
        _count_shared_shingles(candidates_df, doc_shingles_df, item_shingles_df)
        .filter(
            col("n_shared") * min_containment.denominator
            >= col("n_shingles") * min_containment.numerator
        )
        .selectExpr(
            "doc_key", "item_key.id AS item_id", "n_shared / n_shingles AS containment"
        )
    )


def flag_contaminated(
    docs_df: DataFrame, items_df: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return `doc_key` and a `contaminated` flag for every row of `docs_df`.

    `n_items` counts the matches from `find_contained_items`. `containment` is the highest among
    them, or 0 if there are none. `item_id` identifies that item, with ties broken by smallest id.
    """
    best_match = F.min(struct((-col("containment")).alias("rank"), "item_id"))
    matches_by_doc = find_contained_items(docs_df, items_df, width, threshold).groupBy(
        "doc_key"
    )
    matches_by_doc = matches_by_doc.agg(
        count("*").alias("n_items"), best_match.alias("best")
    )
    return (
        docs_df.select(build_doc_key(docs_df).alias("doc_key"))
        .join(matches_by_doc, "doc_key", "left")
        .selectExpr(
            "doc_key",
            "n_items IS NOT NULL AS contaminated",
            "zeroifnull(n_items) AS n_items",
            "zeroifnull(-best.rank) AS containment",
            "best.item_id",
        )
    )


def drop_contaminated(
    docs_df: DataFrame, items_df: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the rows of `docs_df`, unchanged, that have no match in `find_contained_items`."""
    return anti_join_docs(
        docs_df, find_contained_items(docs_df, items_df, width, threshold)
    )
