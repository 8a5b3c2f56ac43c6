"""Connected components of a graph whose nodes are bigint ids.

Every edge is directed from a node to a smaller one, its parent. Two steps alternate until the edges form a star
forest (Kiveris et al., "Connected components in MapReduce and beyond", 2014): merging the parents of each node, and
pointer jumping, which replaces each parent with the grandparent. The first step also contracts other connected edges
in the same partition, and the second halves every path, so the algorithm converges in few iterations.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least

from tallyward.operators.joins import join_parent
from tallyward.session import checkpoint


def with_hub(
    memberships: DataFrame, node_col: str, key_cols: Sequence[str]
) -> DataFrame:
    """Add ``hub``, the minimum node id among the rows with the same key.

    Linking each node to its hub connects all nodes that share a key with one edge per row instead of one per pair.
    """
    hubs = memberships.groupBy(*key_cols).agg(F.min(node_col).alias("hub"))
    return join_parent(memberships, hubs, key_cols, "inner")


def connected_components(edges: DataFrame, buffer_size: int = 500_000) -> DataFrame:
    """Label each ``node`` that has an edge to another node with the minimum node id in its ``component``.

    ``edges`` has two columns. A task buffers about ``buffer_size`` edges at a time. Edges are contracted before
    the first shuffle, so a high-degree node emits only one edge per buffer.
    """
    endpoints = edges.columns
    parent_edges = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("parent")
    ).filter("parent < node")
    parent_edges = _contract_edges(parent_edges, buffer_size)
    while True:
        parent_edges = checkpoint(
            _contract_edges(
                parent_edges.repartition("node").sortWithinPartitions("node"),
                buffer_size,
            )
        )
        if _is_star_forest(parent_edges):
            roots = parent_edges.select("parent").distinct().select("parent", "parent")
            return parent_edges.union(roots).toDF("node", "component")
        grandparents = parent_edges.groupBy(col("node").alias("parent")).agg(
            F.min("parent").alias("grandparent")
        )
        parent_edges = join_parent(parent_edges, grandparents, ["parent"]).selectExpr(
            "node", "coalesce(grandparent, parent) as parent"
        )


def compute_star_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges to a star forest: the non-root nodes in ascending order, and each one's minimum reachable node."""
    nodes, indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = np.split(indices, 2)
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    is_child = nodes[root] != nodes
    return nodes[is_child], nodes[root[is_child]]


def _contract_edges(edges: DataFrame, buffer_size: int) -> DataFrame:
    def contract_buffer(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = (
            column.to_numpy().astype(np.int64)
            for column in pa.Table.from_batches(buffer).columns
        )
        return pa.record_batch(
            list(compute_star_edges(*endpoints)), names=["node", "parent"]
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= buffer_size:
                # The last node may have more edges in the next buffer, so carry its contracted edge over.
                star_edges = contract_buffer(buffer)
                buffer = [star_edges[-1:].cast(batch.schema)]
                yield star_edges[:-1]
        if buffer:
            yield contract_buffer(buffer)

    return edges.mapInArrow(contract_partition, "node bigint, parent bigint")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one parent and every parent is a root."""
    roles = edges.selectExpr("stack(2, node, true, parent, false) as (node, is_child)")
    return (
        roles.groupBy("node")
        .agg(expr("any(is_child) and count(*) > 1 as open"))
        .filter("open")
        .count()
        == 0
    )
