from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from capshare.llm import jaccard_join
from capshare.llm.documents import with_doc_id
from capshare.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from capshare.llm.shingle_sets import (
    build_bitmap_signature,
    intersection_size,
    find_candidate_matches,
    build_shingle_sets,
)
from tests.helpers import assert_rows
from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def shingles(text, width):
    words = [word.encode().lower() for word in split_words(text)]
    n_shingles = max(len(words) - width + 1, min(len(words), 1))
    return frozenset(tuple(words[i : i + width]) for i in range(n_shingles))


def brute_force_jaccard_join(rows, width, threshold):
    sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    edges = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
        if sets[a]
        and len(sets[a] & sets[b]) >= Fraction(str(threshold)) * len(sets[a] | sets[b])
    ]
    component_ids = {doc_id: doc_id for doc_id in sets}
    while any(component_ids[a] != component_ids[b] for a, b, _ in edges):
        for a, b, _ in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return sets, edges, component_ids


def make_near_duplicate_corpus():
    """Build a corpus of exact duplicates and near duplicates on both sides of the threshold.

    It also includes a chain of transitively similar texts and texts that share a passage.
    """
    original, omitted_original, chain_text, passage = (
        generate_text(seed, 150) for seed in "abcd"
    )
    texts = [original] * 5 + [
        replace_random_words(original, seed, seed % 6) for seed in range(60)
    ]
    texts += [
        replace_random_words(omitted_original, seed, 1 + seed % 3) for seed in range(60)
    ]
    texts += [" ".join(chain_text.split()[:n]) for n in range(1, 150, 3)]
    texts += [f"{generate_text(seed, seed)} {passage}" for seed in range(40)]
    texts += [generate_text(seed, 80) for seed in range(100, 130)] + [
        None,
        "",
        original.upper(),
    ]
    return [(i * 37 % 251, text) for i, text in enumerate(texts)]


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_NODES", 8)


@pytest.mark.parametrize(("width", "threshold"), [(3, 0.9), (5, 0.8)])
def test_connected_components_match_brute_force(
    spark, small_blocks, many_partitions, width, threshold
):
    rows = make_near_duplicate_corpus()
    sets, _, component_ids = brute_force_jaccard_join(rows, width, threshold)
    assert_rows(
        with_doc_id(
            JaccardJoin(make_documents_df(spark, rows), width, threshold).components()
        ),
        [
            (
                doc_id,
                len(sets[doc_id]),
                component_ids[doc_id],
                component_ids[doc_id] == doc_id,
            )
            for doc_id in sets
        ],
    )


def test_equivalence_classes_and_edges_match_brute_force(spark, small_blocks):
    rows = make_near_duplicate_corpus()
    sets, edges, _ = brute_force_jaccard_join(rows, 5, 0.8)
    canonical_ids = {
        doc_id: min(
            other
            for other in sets
            if other == doc_id or sets[doc_id] and sets[other] == sets[doc_id]
        )
        for doc_id in sets
    }
    join = JaccardJoin(make_documents_df(spark, rows))
    assert_rows(with_doc_id(join.classes()), canonical_ids.items())
    assert_rows(
        join.links(),
        [
            (a, b, jaccard)
            for a, b, jaccard in edges
            if (canonical_ids[a], canonical_ids[b]) == (a, b)
        ],
    )


def test_near_duplicates_of_one_text_are_not_replicated_across_many_tiles(
    spark, small_blocks, monkeypatch
):
    original = generate_text(1, 200)
    tile_row_counts = []
    original_tiles = jaccard_join._tiles
    rows = [(i, replace_random_words(original, i, i % 9)) for i in range(2_000)]

    def tiles_spy(members_df):
        tile_row_counts.append(original_tiles(members_df).count())
        return original_tiles(members_df)

    monkeypatch.setattr(jaccard_join, "_tiles", tiles_spy)
    components_df = with_doc_id(
        JaccardJoin(make_documents_df(spark, rows), 3, 0.9).components()
    )
    sets = [shingles(text, 3) for _, text in rows]
    expected = [
        (i,)
        for i, s in enumerate(sets)
        if 10 * len(s & sets[0]) >= 9 * len(s | sets[0])
    ]
    assert_rows(components_df.filter("component_id = 0").select("doc_id"), expected)
    assert sum(tile_row_counts) < len(rows)


def test_deduplication_keeps_one_row_per_group_for_edge_cases(spark):
    long_text = generate_text(1, 60_000)
    short_text = generate_text(2, 14)
    expected = [
        (1, long_text),
        (3, short_text),
        (5, None),
        (6, None),
        (7, " "),
        (8, "twice"),
        (None, "no id"),
    ]
    expected += [(8, "the same id with another text"), (9, "É"), (10, "é")]
    # The first 12 of 14 words contain 8 of the 10 shingles, which is exactly the threshold.
    duplicates = [
        (2, replace_random_words(long_text, 1, 500)),
        (4, " ".join(short_text.split()[:12])),
        (8, "twice"),
        (None, short_text),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, expected + duplicates))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_empty_input_has_no_components(spark):
    assert_rows(JaccardJoin(make_documents_df(spark, [])).components(), [])


@settings(database=None, deadline=None)
@given(
    st.lists(st.text("abA É\t\n\v\xa0\x1c"), min_size=2, max_size=2), st.integers(1, 4)
)
def test_hashing_preserves_shingle_set_and_intersection_sizes(texts, width):
    left, right = build_shingle_sets(pa.array(texts), width)
    expected = [shingles(text, width) for text in texts]
    assert [len(left), len(right)] == list(map(len, expected))
    assert intersection_size(left, right) == len(expected[0] & expected[1])


@settings(database=None, deadline=None)
@given(st.integers(1, 3_000), st.integers(0, 100), st.integers(0, 100))
def test_bitmap_filter_has_no_false_negatives(n_shared, n_left_only, n_right_only):
    hashes = np.random.default_rng(n_shared).integers(-(2**63), 2**63, n_shared + 200)
    sets = [
        hashes[100 - n_left_only : 100 + n_shared],
        hashes[100 : 100 + n_shared + n_right_only],
    ]
    jaccard = Fraction(n_shared, n_shared + n_left_only + n_right_only)
    sizes = np.array(list(map(len, sets)))
    bitmaps = [build_bitmap_signature(s, jaccard) for s in sets]
    assert list(find_candidate_matches(sizes, bitmaps, np.arange(2), jaccard))


def test_bitmap_filter_prunes_unrelated_sets_of_equal_size():
    texts = pa.array([generate_text(i, 400) for i in range(50)])
    threshold = Fraction(4, 5)
    sets = build_shingle_sets(texts, 5)
    sizes = np.array(list(map(len, sets)))
    bitmaps = [build_bitmap_signature(s, threshold) for s in sets]
    assert not list(find_candidate_matches(sizes, bitmaps, np.arange(50), threshold))
