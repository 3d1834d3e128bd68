"""Exact k-nearest-neighbour join for low-dimensional data.

A k-d tree fitted on a bounded sample partitions the space into cells with roughly equal point
counts. Each query first searches its own cell. The k-th distance found there is an upper bound, so
the query is then routed only to the other cells within that radius, and the top k of all candidates
are kept. Each cell is indexed by a local k-d tree with small leaves to avoid a brute-force scan.

The sample limits the number of cells, not their size. An oversized cell is hash-partitioned into
shards on the executors, and a query routed to that cell is replicated to every shard.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, lit
from pyspark.sql.types import StructType

from capshare.operators.matrices import to_matrix
from capshare.operators.ordering import top_k_per_group
from capshare.runtime import broadcast_if_small, materialize

POINTS_PER_CELL = 100_000
QUERIES_PER_TASK = 100_000
POINTS_PER_LEAF = 128
SAMPLES_PER_CELL = 32
MAX_DEPTH = 16
QUERIES_AT_ONCE = 20_000


def _tree_depth(n: int, leaf_size: int) -> int:
    return ceil(log2(max(n / leaf_size, 1)))


def _group_indices_by_label(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct label with the indices at which it occurs."""
    order = np.argsort(labels, kind="stable")
    unique_labels, starts = np.unique(labels[order], return_index=True)
    return zip(unique_labels, np.split(order, starts[1:]))


@dataclass(frozen=True)
class Splits:
    """A complete k-d tree stored in arrays. Node i has children 2i and 2i + 1; the root is 1."""

    depth: int
    axis: np.ndarray
    cut: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, depth: int) -> "Splits":
        axis = np.zeros(2**depth, int)
        thresholds = np.full(2**depth, np.inf)
        stack = [(1, points)]
        while stack:
            node, node_points = stack.pop()
            if node < 2 ** depth and len(node_points) > 1:
                axis[node] = node_points.var(axis=0).argmax()
                values = node_points[:, axis[node]]
                median = np.median(values)
                thresholds[node] = median if median < values.max() else values.mean()
                is_right = values > thresholds[node]
                stack += [
                    (2 * node, node_points[~is_right]),
                    (2 * node + 1, node_points[is_right]),
                ]
        return cls(depth, axis, thresholds)

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf that contains each point."""
        node = np.ones(len(points), int)
        rows = np.arange(len(points))
        for _ in range(self.depth):
            node = 2 * node + (points[rows, self.axis[node]] > self.cut[node])
        return node

    def within_reach(
        self, points: np.ndarray, reach: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each point's index with every leaf, except its own, within the radius `reach`."""
        rows = np.arange(len(points))
        node = np.ones(len(points), int)
        sq_offsets = np.zeros(points.shape)
        for _ in range(self.depth):
            axis = self.axis[node]
            offset = points[rows, axis] - self.cut[node]
            near_child = 2 * node + (offset > 0)
            far_sq_offsets = sq_offsets.copy()
            far_sq_offsets[np.arange(len(rows)), axis] = offset**2
            crosses_split = np.isfinite(offset) & (
                np.sqrt(far_sq_offsets.sum(axis=1)) <= reach[rows]
            )
            rows = np.concatenate([rows, rows[crosses_split]])
            node = np.concatenate([near_child, near_child[crosses_split] ^ 1])
            sq_offsets = np.concatenate([sq_offsets, far_sq_offsets[crosses_split]])
        return rows[len(points) :], node[len(points) :]


def _search_leaf(
    queries: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distances and indices of each query's k nearest points in a leaf, by brute force."""
    sq_dists = sum(
        (query[:, None] - point) ** 2 for query, point in zip(queries.T, points.T)
    )
    rows = np.arange(len(queries))
    best_sq_dists = []
    best_indices = []
    for _ in range(k):
        best_indices.append(sq_dists.argmin(axis=1))
        best_sq_dists.append(sq_dists[rows, best_indices[-1]])
        sq_dists[rows, best_indices[-1]] = np.inf
    return np.sqrt(np.transpose(best_sq_dists)), np.transpose(best_indices)


def _search_cell(
    queries: np.ndarray, reach: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distances and indices of each query's k nearest points within the radius `reach`.

    Ties are broken by lower index. With fewer than k matches, distances are padded with infinity.
    """
    tree = Splits.fit(points, _tree_depth(len(points), POINTS_PER_LEAF))
    indices_by_leaf = dict(_group_indices_by_label(tree.home(points)))
    best_dists = np.full((len(queries), k), np.inf)
    best_indices = np.zeros((len(queries), k), int)

    def search_leaves(rows: np.ndarray, nodes: np.ndarray) -> None:
        for leaf, group_indices in _group_indices_by_label(nodes):
            if leaf in indices_by_leaf:
                query_indices = rows[group_indices]
                point_indices = indices_by_leaf[leaf]
                distances, indices = _search_leaf(
                    queries[query_indices], points[point_indices], k
                )
                distances = np.hstack([best_dists[query_indices], distances])
                indices = np.hstack(
                    [best_indices[query_indices], point_indices[indices]]
                )
                top_k = np.lexsort((indices, distances))[:, :k]
                best_dists[query_indices] = np.take_along_axis(distances, top_k, axis=1)
                best_indices[query_indices] = np.take_along_axis(indices, top_k, axis=1)

    for chunk in np.array_split(
        np.arange(len(queries)), len(queries) // QUERIES_AT_ONCE + 1
    ):
        search_leaves(chunk, tree.home(queries[chunk]))
        radius = np.minimum(reach[chunk], best_dists[chunk].max(axis=1))
        rows, nodes = tree.within_reach(queries[chunk], radius)
        search_leaves(chunk[rows], nodes)
    return np.where(best_dists <= reach[:, None], best_dists, np.inf), best_indices


def _assign_cells(
    df: DataFrame, coord_cols: Sequence[str], tree: Splits, onward: bool = False
) -> DataFrame:
    """Add each row's `cell`. If `onward`, instead emit a row per other cell within its `reach`."""

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if onward:
                rows, nodes = tree.within_reach(
                    to_matrix(batch, coord_cols), batch["reach"].to_numpy()
                )
                yield batch.take(rows).append_column("cell", pa.array(nodes))
            else:
                yield batch.append_column(
                    "cell", pa.array(tree.home(to_matrix(batch, coord_cols)))
                )

    return df.mapInArrow(
        assign_partition, StructType(list(df.schema)).add("cell", "long")
    )


def _search_cells(
    queries: DataFrame,
    points: DataFrame,
    shards: DataFrame,
    coord_cols: Sequence[str],
    k: int,
) -> DataFrame:
    """Return candidate neighbours (`finds`) and a tightened `reach` per query, cell and `shard`."""

    def search_group(query_table: pa.Table, point_table: pa.Table) -> pa.Table:
        point_table, reach = point_table.sort_by("id"), query_table["reach"].to_numpy()
        distances, indices = _search_cell(
            to_matrix(query_table, coord_cols),
            reach,
            to_matrix(point_table, coord_cols),
            k,
        )
        is_match = np.isfinite(distances)
        ids, labels = (
            point_table[name].take(indices[is_match]).combine_chunks()
            for name in ("id", "label")
        )
        candidates = pa.StructArray.from_arrays(
            [ids, pa.array(distances[is_match]), labels],
            ["neighbour_id", "distance", "neighbour_label"],
        )
        offsets = np.concatenate([[0], is_match.sum(axis=1).cumsum()])
        return (
            query_table.select(["id", *coord_cols, "shard"])
            .append_column("reach", pa.array(np.minimum(reach, distances.max(axis=1))))
            .append_column("finds", pa.ListArray.from_arrays(offsets, candidates))
        )

    # Salt cells that have many queries, replicating their points to each salt bucket (`lane`).
    bucket_counts = queries.groupBy("cell").agg(
        F.ceil(count("*") / QUERIES_PER_TASK).alias("lanes")
    )
    bucket_counts = broadcast_if_small(
        bucket_counts.join(shards, "cell", "left").fillna(1, "shards")
    )
    queries = queries.join(bucket_counts, "cell").selectExpr(
        *queries.columns,
        "pmod(xxhash64(id), lanes) AS lane",
        "explode(sequence(0, shards - 1)) AS shard",
    )
    points = points.join(bucket_counts, "cell").selectExpr(
        *points.columns,
        "explode(sequence(0, lanes - 1)) AS lane",
        "pmod(xxhash64(id), shards) AS shard",
    )
    schema = queries.select("id", *coord_cols, "shard", "reach").schema.toDDL()
    schema += ", finds array<struct<neighbour_id bigint, distance double, neighbour_label double>>"
    group_keys = ["cell", "lane", "shard"]
    cogrouped = queries.groupBy(*group_keys).cogroup(points.groupBy(*group_keys))
    return cogrouped.applyInArrow(search_group, schema)


def nearest_neighbours(
    queries: DataFrame,
    points: DataFrame,
    id_column: str,
    coordinates: Sequence[str],
    label: str,
    k: int,
    points_per_cell: int = POINTS_PER_CELL,
) -> DataFrame:
    """Find each query's `k` nearest points by Euclidean distance, or all if there are fewer.

    Both inputs must have a unique integer `id_column` and finite `coordinates`; `points` also needs
    a numeric `label`. The result has the query's `id_column`, a 1-based rank `place`,
    `neighbour_id`, `distance` and `neighbour_label`. Ties are broken by smaller id.
    """
    coord_cols = [f"x{i}" for i in range(len(coordinates))]
    common_cols = [
        col(id_column).cast("bigint"),
        *[col(c).cast("double") for c in coordinates],
    ]
    queries = queries.select(*common_cols, lit(float("inf"))).toDF(
        "id", *coord_cols, "reach"
    )
    points = points.select(*common_cols, col(label).cast("double")).toDF(
        "id", *coord_cols, "label"
    )

    # Keep the first k of any duplicate points: no split separates them, and the rest can never match.
    points = materialize(top_k_per_group(points, coord_cols, ["id"], k).drop("place"))
    n = points.count()
    points_per_core = max(
        n // points.sparkSession.sparkContext.defaultParallelism, POINTS_PER_LEAF
    )
    depth = min(_tree_depth(n, min(points_per_cell, points_per_core)), MAX_DEPTH)
    sample_size = SAMPLES_PER_CELL * 2**depth
    sample_df = points.sample(min(sample_size / max(n, 1), 1.0), seed=0).limit(
        2 * sample_size
    )
    tree = Splits.fit(to_matrix(sample_df.toArrow(), coord_cols), depth)

    points = _assign_cells(points, coord_cols, tree)
    shards = points.groupBy("cell").agg(
        F.ceil(count("*") / points_per_cell / 2).alias("shards")
    )
    shards = materialize(shards)
    own_cell_matches = materialize(
        _search_cells(
            _assign_cells(queries, coord_cols, tree), points, shards, coord_cols, k
        )
    )
    rerouted_queries = _assign_cells(
        own_cell_matches.filter("shard = 0").drop("shard", "finds"),
        coord_cols,
        tree,
        onward=True,
    )
    other_cell_matches = _search_cells(rerouted_queries, points, shards, coord_cols, k)
    candidates = own_cell_matches.union(other_cell_matches).select(
        col("id").alias(id_column), inline("finds")
    )
    return top_k_per_group(candidates, [id_column], ["distance", "neighbour_id"], k)
