"""Exact Jaccard similarity self-join on word shingles, using size bands and bitmap signatures.

1. Documents with identical shingle sets are deduplicated into one *node*, so exact duplicates add
   no further work.
2. Similar sets are close in size and share one of their rarest shingles (the prefix filter). Nodes
   are bucketed by prefix shingle and size band. Buckets with the same leader node are merged into
   a group, and each group is split into tiles of bounded size.
3. Within a tile, the popcounts of two signatures give an upper bound on the overlap.
4. Shingles are loaded for exact verification only for nodes that still have a candidate match.

No step introduces false negatives. Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    lead,
    least,
    log,
    monotonically_increasing_id,
    posexplode,
    sequence,
    struct,
)
from xxhash import xxh3_128_digest

from capshare.llm.arrays import (
    count_slots,
    to_list_array,
    lengths_to_offsets,
    limit_arrow_batch_size,
    slice_text_batches,
)
from capshare.llm.documents import (
    semi_join_docs,
    threshold_to_fraction,
    build_doc_key,
    select_keyed_texts,
    anti_join_docs,
)
from capshare.llm.shingle_sets import (
    build_bitmap_signature,
    find_candidate_matches,
    build_shingle_sets,
    find_similar_pairs,
)
from capshare.operators.components import connected_components
from capshare.operators.joins import join_lookup
from capshare.sources.outputs import write_scratch

FREQUENCY_SLOTS = 1 << 22
BAND_RATIO = 1.25
BLOCK_SHINGLES = 1 << 20
BLOCK_NODES = 256

KEY = "doc_key struct<id: long, text_hash: long>"
PREFIX = "prefix array<long>, n_rare long, rarity double"
PROFILE = f"{KEY}, n long, digest binary, bitmap binary, {PREFIX}"
LINK = "left long, right long, jaccard double"

Batches = Iterator[pa.RecordBatch]


def _get_frequency_slots(rows: pa.RecordBatch, width: int) -> np.ndarray:
    return np.concatenate(build_shingle_sets(rows["text"], width)) & (
        FREQUENCY_SLOTS - 1
    )


def _profiles(
    batches: Batches,
    width: int,
    threshold: Fraction,
    frequency: Broadcast,
    rare_up_to: int,
) -> Batches:
    """Yield each set's size, digest, bitmap and the `prefix` that any similar set must overlap.

    The prefix lists shingles by ascending frequency. Its first `n_rare` shingles occur in few
    documents, and `rarity` is the sum of inverse frequencies over the whole prefix.
    """
    for batch in slice_text_batches(batches):
        shingle_sets = build_shingle_sets(batch["text"], width)
        prefixes, n_rare, rarity = [], [], []
        for shingles in shingle_sets:
            counts = frequency.value[shingles & (FREQUENCY_SLOTS - 1)]
            min_overlap = -(
                -len(shingles) * threshold.numerator // threshold.denominator
            )
            prefix_indices = np.argsort(counts, kind="stable")[
                : len(shingles) - min_overlap + 1
            ]
            prefixes.append(shingles[prefix_indices])
            n_rare.append(np.count_nonzero(counts[prefix_indices] <= rare_up_to))
            rarity.append((1 / np.maximum(counts[prefix_indices], 1)).sum())
        yield pa.record_batch(
            {
                "doc_key": batch["doc_key"],
                "n": [len(shingles) for shingles in shingle_sets],
                "digest": [xxh3_128_digest(shingles) for shingles in shingle_sets],
                "bitmap": [
                    build_bitmap_signature(shingles, threshold)
                    for shingles in shingle_sets
                ],
                "prefix": to_list_array(prefixes),
                "n_rare": n_rare,
                "rarity": rarity,
            }
        )


def _shingle_batches(batches: Batches, width: int) -> Batches:
    for batch in slice_text_batches(batches):
        shingle_sets = to_list_array(build_shingle_sets(batch["text"], width))
        yield pa.record_batch({"doc_key": batch["doc_key"], "shingles": shingle_sets})


def _prefilter_tiles(batches: Batches, threshold: Fraction) -> Batches:
    """Yield the members of each tile that still have a candidate match after the bitmap filter."""
    for batch in batches:
        members = batch["members"].flatten()
        sizes = members.field("n").to_numpy()
        labels = members.field("label").to_numpy()
        bitmaps = members.field("bitmap").to_pylist()
        keep_mask = np.zeros(len(members), bool)
        offsets = lengths_to_offsets(batch["members"].value_lengths().to_numpy())
        for tile in starmap(slice, pairwise(offsets)):
            candidates = find_candidate_matches(
                sizes[tile], bitmaps[tile], labels[tile], threshold
            )
            for index, match_indices in candidates:
                keep_mask[tile][index] = keep_mask[tile][match_indices] = True
        tile_ids = batch["tile"].take(batch["members"].value_parent_indices())
        passthrough_cols = {
            name: members.field(name) for name in ("node", "label", "doc_key")
        }
        yield pa.record_batch({"tile": tile_ids, **passthrough_cols}).filter(keep_mask)


def _verify_tiles(batches: Batches, threshold: Fraction, every_link: bool) -> Batches:
    for batch in batches:
        for tile in batch["members"]:
            nodes = tile.values.field("node").to_numpy()
            labels = tile.values.field("label").to_numpy()
            shingle_sets = [
                row.values.to_numpy() for row in tile.values.field("shingles")
            ]
            if pairs := list(
                find_similar_pairs(shingle_sets, labels, threshold, every_link)
            ):
                *pair_indices, jaccard = map(np.array, zip(*pairs))
                left, right = np.sort(nodes[pair_indices], axis=0)
                yield pa.record_batch(
                    {"left": left, "right": right, "jaccard": jaccard}
                )


def _tiles(members: DataFrame) -> DataFrame:
    """Assign tiles so that each `open` member shares a `tile` with every other one in its group.

    A group's open and settled (non-open) members are hash-partitioned separately into blocks of
    bounded size. A tile pairs an open block with one other block.
    """
    load_expr = f"greatest(n / {BLOCK_SHINGLES}, 1 / {BLOCK_NODES})"
    block_counts = members.groupBy("leader").agg(
        expr(f"ceil(sum(if(open, least({load_expr}, 1), 0))) AS n_open"),
        expr(f"ceil(sum(if(open, 0, least({load_expr}, 1)))) AS n_settled"),
    )
    return (
        join_lookup(members, block_counts.filter("n_open > 0"), ["leader"])
        .selectExpr(
            "*",
            "if(open, pmod(hash(node), n_open), n_open + pmod(hash(node), n_settled)) AS own",
            "explode(sequence(0, n_open - 1 + if(open, n_settled, 0))) AS other",
        )
        .filter("own != other OR n_open + n_settled = 1")
        .selectExpr(
            "xxhash64(leader, least(own, other), greatest(own, other)) AS tile", "*"
        )
        .select("tile", "node", "label")
    )


def _group_by_tile(tiled_df: DataFrame, *fields: str) -> DataFrame:
    return tiled_df.groupBy("tile").agg(collect_list(struct(*fields)).alias("members"))


def _aggregate_duplicate_keys(
    rows: DataFrame, keys: Sequence[str], order: Column, *extra_aggs: Column
) -> DataFrame:
    """Return keys with multiple rows, with the minimum `order` as `first`, plus `extra_aggs`."""
    first = F.min(order).alias("first")
    n_rows = count("*").alias("n_rows")
    groups = rows.groupBy(*keys).agg(first, n_rows, *extra_aggs)
    return groups.filter("n_rows > 1").drop("n_rows")


class JaccardJoin:
    """Self-join that links documents whose shingle sets meet a Jaccard similarity `threshold`.

    The threshold is inclusive. A text without words has an empty set and matches nothing, not
    even another empty set. Rows with a null or duplicate id are compared like any other row.
    The constructor eagerly profiles every document, and all methods reuse the result.
    """

    def __init__(self, docs: DataFrame, width: int = 5, threshold: float = 0.8):
        self._docs = docs
        self._width = width
        self._threshold = threshold_to_fraction(threshold)
        with limit_arrow_batch_size(docs.sparkSession):
            self._profiles = self._profile()
        self._rows = self._collapse_copies()
        self._groups = self._group()

    def components(self) -> DataFrame:
        """Return `doc_key`, `n_shingles`, `component_id` and `is_first` for every row.

        `component_id` is the smallest id in the connected component, or null if all its ids are
        null. `is_first` is true for exactly one row per component, which has that id.
        """
        labelled = join_lookup(self._rows, self._labels(), ["node"], "left").selectExpr(
            "*",
            "coalesce(component, node) AS label",
            "struct(doc_key.id IS NULL AS unnamed, doc_key, row) AS rank",
        )
        representatives = _aggregate_duplicate_keys(labelled, ["label"], col("rank"))
        return join_lookup(labelled, representatives, ["label"], "left").selectExpr(
            "doc_key",
            "n AS n_shingles",
            "coalesce(first, rank).doc_key.id AS component_id",
            "coalesce(first, rank).row = row AS is_first",
        )

    def classes(self) -> DataFrame:
        """Return each row's `doc_key` and `class_id`, the smallest id with the same shingle set."""
        return join_lookup(self._rows, self._class_ids(), ["node"]).select(
            "doc_key", "class_id"
        )

    def links(self) -> DataFrame:
        """Return `left_id`, `right_id` and `jaccard` for every similar pair of `classes`.

        The output grows with the number of pairs, whereas `components` needs only a few per set.
        """
        all_members = self._groups.selectExpr("*", "true AS open", "node AS label")
        links = self._compare(all_members, every_link=True).distinct()
        for side in ("left", "right"):
            links = join_lookup(
                links, self._class_ids().toDF(side, f"{side}_id"), [side]
            )
        return links.selectExpr(
            "if(right_id < left_id, right_id, left_id) AS low",
            "if(right_id < left_id, left_id, right_id) AS high",
            "jaccard",
        ).toDF("left_id", "right_id", "jaccard")

    def _class_ids(self) -> DataFrame:
        return self._rows.groupBy("node").agg(F.min("doc_key.id").alias("class_id"))

    def _profile(self) -> DataFrame:
        """Count shingles in hashed counters, then write each document's profile with a `row` id."""
        texts = select_keyed_texts(self._docs)
        get_slots = partial(_get_frequency_slots, width=self._width)
        counts = count_slots(texts.select("text"), get_slots, FREQUENCY_SLOTS)
        counts = counts.astype(np.min_scalar_type(counts.max()))
        build_profiles = partial(
            _profiles,
            width=self._width,
            threshold=self._threshold,
            frequency=texts.sparkSession.sparkContext.broadcast(counts),
            rare_up_to=int(2 * counts.mean()) + BLOCK_NODES,
        )
        row_id = monotonically_increasing_id()
        return write_scratch(
            texts.mapInArrow(build_profiles, PROFILE).withColumn("row", row_id),
            "profiles",
        )

    def _collapse_copies(self) -> DataFrame:
        """Map each `row` to its `node`, the first row with the same non-empty shingle set."""
        rows = self._profiles.select("row", "doc_key", "n", "digest")
        duplicates = _aggregate_duplicate_keys(
            rows.filter("n > 0"), ["digest"], col("row")
        )
        rows = join_lookup(rows, duplicates, ["digest"], "left")
        return write_scratch(
            rows.selectExpr("row", "doc_key", "n", "coalesce(first, row) AS node"),
            "nodes",
        )

    def _postings(self) -> DataFrame:
        """Build an inverted index of each node's prefix shingles, per eligible size band.

        Positional filter: a first match late in the prefix leaves few shingles to overlap, so it
        only applies to sets up to a maximum size, `reach`. Rare shingles are dropped unless a set
        of compatible size also has them. Frequent shingles skip that check and get a window
        partition per node to avoid skew.
        """
        numerator, denominator = self._threshold.as_integer_ratio()
        duplicates = self._rows.filter("row != node").selectExpr("row AS node")
        nodes = self._profiles.selectExpr(
            "row AS node", "n", "n_rare", "rarity", "prefix"
        )
        postings = (
            join_lookup(nodes, duplicates, ["node"], "left_anti")
            .select("*", posexplode("prefix").alias("position", "shingle"))
            .withColumn("lane", expr("if(position < n_rare, null, node)"))
            .withColumn(
                "reach",
                expr(f"(n - position) * {numerator + denominator} div {numerator} - n"),
            )
        )
        n, max_match_size = col("n"), col("reach")
        size_window = Window.partitionBy("shingle", "lane").orderBy(n)
        preceding_window = size_window.rowsBetween(Window.unboundedPreceding, -1)
        has_candidate = (lead(n).over(size_window) <= max_match_size) | (
            F.max(max_match_size).over(preceding_window) >= n
        )

        min_size = expr(f"(n * {numerator} - 1) div {denominator} + 1")
        max_size = least(n, max_match_size)
        bands = sequence(
            *[floor(log(BAND_RATIO, size)) for size in (min_size, max_size)]
        )
        return (
            postings.withColumn("met", has_candidate)
            .filter("met OR lane IS NOT NULL")
            .select(
                "shingle",
                explode(bands).alias("band"),
                "node",
                n,
                max_match_size,
                "rarity",
            )
        )

    def _group(self) -> DataFrame:
        """Return `leader`, `node` and `n`, such that any two similar nodes share a leader.

        A bucket's leader is its node with the lowest rarity. Among near-duplicates this is the one
        closest to the original, which most of the others match. A node is pruned from a bucket if
        the `reach` bounds rule out every match there, as happens to heavily edited copies.
        """
        postings = write_scratch(self._postings(), "postings")
        bucket_keys = ["shingle", "band"]
        size_bounds = F.min("n").alias("least_n"), F.max("reach").alias("most_reach")
        leaders = _aggregate_duplicate_keys(
            postings, bucket_keys, struct("rarity", "node"), *size_bounds
        )
        members = (
            join_lookup(postings, leaders, bucket_keys)
            .filter("least_n <= reach AND n <= most_reach OR node = first.node")
            .selectExpr("first.node AS leader", "node", "n")
        )
        return write_scratch(members.distinct(), "groups")

    def _compare(self, members: DataFrame, every_link: bool = False) -> DataFrame:
        """Find links between open members and members of the same group with a different label."""
        bitmaps = self._profiles.selectExpr("row AS node", "doc_key", "n", "bitmap")
        bitmaps = join_lookup(
            bitmaps, members.select("node").distinct(), ["node"], "left_semi"
        )
        tiles = _tiles(members).join(bitmaps, "node")
        candidates = _group_by_tile(
            tiles, "node", "label", "doc_key", "n", "bitmap"
        ).mapInArrow(
            partial(_prefilter_tiles, threshold=self._threshold),
            f"tile long, node long, label long, {KEY}",
        )
        candidates = write_scratch(candidates, "survivors")

        shingle_sets = select_keyed_texts(
            semi_join_docs(self._docs, candidates)
        ).mapInArrow(
            partial(_shingle_batches, width=self._width), f"{KEY}, shingles array<long>"
        )
        tiles = candidates.join(shingle_sets.dropDuplicates(["doc_key"]), "doc_key")
        verify = partial(
            _verify_tiles, threshold=self._threshold, every_link=every_link
        )
        links = _group_by_tile(tiles, "node", "label", "shingles").mapInArrow(
            verify, LINK
        )
        with limit_arrow_batch_size(links.sparkSession):
            return write_scratch(links, "links")

    def _labels(self) -> DataFrame:
        """Return `node` and `component` for all linked nodes except each component's smallest.

        The first pass compares each block of a group with the leader and with itself, which takes
        linear work. In multi-block groups, a second pass compares the nodes that are still outside
        the leader's component with all other members.
        """
        first_pass = self._groups.selectExpr(
            "*", "node = leader AS open", "node AS label"
        )
        labels = connected_components(self._compare(first_pass), "left", "right")

        group_sizes = self._groups.groupBy("leader").agg(
            expr(f"sum(greatest(n, {BLOCK_SHINGLES // BLOCK_NODES})) AS load")
        )
        large_groups = group_sizes.filter(col("load") >= BLOCK_SHINGLES).join(
            labels.toDF("leader", "settled_in"), "leader", "left"
        )
        second_pass = (
            join_lookup(self._groups, large_groups, ["leader"])
            .join(labels, "node", "left")
            .withColumn("label", coalesce("component", "node"))
            .withColumn("open", col("label") != coalesce("settled_in", "leader"))
        )
        second_pass = write_scratch(
            second_pass.select(first_pass.columns), "open-groups"
        )
        if second_pass.filter("open").isEmpty():
            return labels
        edges = labels.union(self._compare(second_pass).select("left", "right"))
        return connected_components(edges, "node", "component")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the smallest id in each connected component.

    Retained rows are unchanged, and repeated rows are reduced to one. Texts without words match
    nothing, so all of them are kept.
    """
    components = JaccardJoin(docs, width, threshold).components()
    keep_flags = components.groupBy("doc_key").agg(
        bool_or("is_first").alias("stays"), bool_and("is_first").alias("untouched")
    )
    duplicate_keys = write_scratch(keep_flags.filter("NOT untouched"), "duplicates")
    unique_docs = anti_join_docs(docs, duplicate_keys)
    repeated_keys = duplicate_keys.filter("stays")
    if repeated_keys.isEmpty():
        return unique_docs
    repeated_docs = semi_join_docs(docs, repeated_keys).select(
        build_doc_key(docs).alias("key"), struct("*").alias("row")
    )
    return unique_docs.union(repeated_docs.dropDuplicates(["key"]).select("row.*"))
