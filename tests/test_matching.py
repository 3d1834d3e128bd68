"""Check the similarity and graph joins against brute-force results."""

import random

import numpy as np
import pytest

from capshare.operators import components, neighbours
from capshare.operators.components import connected_components
from capshare.operators.edit_distance import find_fuzzy_matches
from capshare.runtime import create_inline_df
from tests.helpers import assert_rows


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


@pytest.mark.parametrize("crowd", [2, 1000])
def test_fuzzy_matches_equal_brute_force_across_string_lengths(spark, crowd):
    rng, alphabet = random.Random(3), "abж😀"

    def add_typos(text):
        for _ in range(rng.randint(0, 2)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    lengths = [*range(9), *range(29, 37), 61]
    originals = ["".join(rng.choices(alphabet, k=length)) for length in lengths]
    left, right = (
        {
            (group, add_typos(text))
            for group, text in enumerate(originals)
            for _ in range(40)
        }
        for _ in range(2)
    )
    expected = [
        (left_group, a, b, distance)
        for left_group, a in left
        for right_group, b in right
        if left_group == right_group and (distance := levenshtein(a, b)) <= 2
    ]
    result_df = find_fuzzy_matches(
        create_inline_df(spark, left, "g int, a string"),
        "a",
        create_inline_df(spark, right, "g int, b string"),
        "b",
        ["g"],
        crowd,
    )
    assert_rows(result_df, expected)


@pytest.mark.usefixtures("many_partitions")
def test_connected_components_on_long_chains_stars_and_cycles(spark, monkeypatch):
    monkeypatch.setattr(components, "EDGES_PER_TASK", 100)
    ids = random.Random(4).sample(range(-5000, 2**40), 900)
    chain = ids[:500]
    star = ids[500:890]
    cycle = ids[890:]
    edges = [
        *zip(chain, chain[1:]),
        *[(max(star), node) for node in star],
        *zip(cycle, cycle[1:] + cycle[:1]),
        (1, 1),
        (2, None),
    ]
    result_df = connected_components(
        create_inline_df(spark, edges * 2, "a long, b long"), "a", "b"
    )
    assert_rows(
        result_df,
        [
            (node, min(nodes))
            for nodes in (chain, star, cycle)
            for node in nodes
            if node != min(nodes)
        ],
    )


def test_connected_components_on_empty_graph(spark):
    assert connected_components(
        create_inline_df(spark, [], "a long, b long"), "a", "b"
    ).isEmpty()


def make_points_df(spark, points):
    rows = [(i, *point, i / 2) for i, point in enumerate(points.tolist())]
    return create_inline_df(
        spark, rows, "id long, x double, y double, z double, label double"
    )


@pytest.mark.parametrize(
    ("n_points", "max_depth"), [(0, 16), (3, 16), (4000, 16), (4000, 1)]
)
def test_nearest_neighbours_are_exact_and_cell_size_is_bounded(
    spark, monkeypatch, n_points, max_depth
):
    original_search_cell = neighbours._search_cell

    def search_cell_with_size_limit(queries, search_radius, points, k):
        if len(points) > 500:
            raise MemoryError(f"a task got {len(points)} points")
        return original_search_cell(queries, search_radius, points, k)

    monkeypatch.setattr(neighbours, "_search_cell", search_cell_with_size_limit)
    monkeypatch.setattr(neighbours, "MAX_DEPTH", max_depth)
    monkeypatch.setattr(neighbours, "QUERIES_PER_TASK", 40)
    rng = np.random.default_rng(6)
    points = rng.normal(size=(n_points, 3))
    queries = rng.normal(size=(300, 3))
    points[: n_points // 3] = queries[:100] = 0.25
    points[:, 2] = points[:, 2].round()
    queries[-1] = 1000

    result_df = neighbours.nearest_neighbours(
        make_points_df(spark, queries),
        make_points_df(spark, points),
        "id",
        ["x", "y", "z"],
        "label",
        5,
        200,
    )

    expected = []
    for i, query in enumerate(queries):
        distances = np.linalg.norm(points - query, axis=1)
        nearest = np.argsort(distances, kind="stable")[:5].tolist()
        expected += [
            (i, j, distances[j], j / 2, rank) for rank, j in enumerate(nearest, start=1)
        ]
    assert_rows(result_df, expected)
