"""Connected components of a graph given as an edge list of integer ids.

The large-star and small-star steps of Kiveris et al. (2014) turn each component into a star centred
on its smallest id, in a logarithmic number of iterations. Before each iteration, every task also
contracts the edges in its own partition, which resolves most small components immediately.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least

from capshare.operators.joins import find_hot_keys, join_skewed
from capshare.runtime import materialize

CONTRACTED_AT_ONCE = 4_000_000
EDGES_PER_TASK = 250_000


def _to_star_edges(edges: pa.Table) -> pa.RecordBatch:
    """Replace `edges` with one edge from each node to the smallest node in its local component."""
    ids, endpoints = np.unique([edges["node"], edges["parent"]], return_inverse=True)
    root = np.arange(len(ids))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    non_root = ids[root] != ids
    return pa.record_batch({"node": ids[non_root], "parent": ids[root[non_root]]})


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= CONTRACTED_AT_ONCE:
            yield _to_star_edges(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield _to_star_edges(pa.Table.from_batches(buffer))


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its smallest parent."""
    min_parents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    joined = join_skewed(
        edges, min_parents, ["parent"], "left", find_hot_keys(edges, ["parent"])
    )
    return joined.select("node", coalesce("smallest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node, and its other parents, to its smallest parent."""
    min_parents = _get_min_parents(edges)
    joined = join_skewed(
        edges, min_parents, ["node"], "inner", find_hot_keys(edges, ["node"])
    )
    return joined.selectExpr(
        "if(parent = smallest, node, parent) AS node", "smallest AS parent"
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Check that no node has multiple parents, or both a parent and a child."""
    endpoints = edges.selectExpr("stack(2, node, 1, parent, 0) AS (id, is_child)")
    degrees = endpoints.groupBy("id").agg(
        F.max("is_child").alias("is_child"), count("*").alias("n")
    )
    return degrees.filter("is_child = 1 AND n > 1").isEmpty()


def connected_components(edges: DataFrame, source: str, target: str) -> DataFrame:
    """Map each `node` to its `component`, the smallest connected id. Root nodes are omitted."""
    edges = edges.filter(col(source) != col(target)).select(
        greatest(source, target).cast("bigint").alias("node"),
        least(source, target).cast("bigint").alias("parent"),
    )
    # Contraction is ineffective on tiny partitions. No iteration adds edges, so count them once.
    n_partitions = edges.count() // EDGES_PER_TASK + 1
    while True:
        edges = edges.distinct().coalesce(n_partitions)
        edges = materialize(
            edges.mapInArrow(_contract_edges, "node bigint, parent bigint")
        )
        if _is_forest_of_stars(edges):
            return edges.withColumnRenamed("parent", "component")
        edges = _small_star(materialize(_large_star(edges)))
