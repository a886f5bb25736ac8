"""Connected components of a graph of ids.

Edges always point from the larger id, the *node*, to the smaller, its *parent*. Each pass redirects them
towards the smallest id of their component using the small-star and large-star steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (2014), with two additions:

* Each task first contracts the edges in its own partition. This shortens chains without a
  shuffle, and leaves even a high-degree node with at most one parent per chunk of edges.
* Leaf nodes are pruned from the graph, so each pass is cheaper than the last. At the end they
  inherit the component of their parent.
"""

from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.scratch import IterativeMaterializer, materialized

# Number of edges that a task buffers in memory for each contraction.
LINKS_PER_CONTRACTION = 1_000_000


def _contract_edges(edges: DataFrame, chunk_size: int) -> DataFrame:
    """Contract each chunk of a partition's edges into star graphs, preserving connectivity."""

    def contract_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        """Run vectorized union-find: attach each edge's larger root to its smaller root, then compress paths."""
        endpoints = pa.concat_arrays(chunk.columns)
        ids = endpoints.unique().sort()
        nodes, parents = pc.index_in(endpoints, ids).to_numpy().reshape(2, -1)
        root = np.arange(len(ids))
        while (root[nodes] != root[parents]).any():
            np.minimum.at(
                root,
                np.maximum(root[nodes], root[parents]),
                np.minimum(root[nodes], root[parents]),
            )
            while (root != root[root]).any():
                root = root[root]
        leaves = np.flatnonzero(root != np.arange(len(ids)))
        return pa.record_batch(
            {"node": ids.take(leaves), "parent": ids.take(root[leaves])}
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(start, chunk_size)
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        )
        buffer = []
        for batch_slice in slices:
            buffer.append(batch_slice)
            if sum(map(len, buffer)) >= chunk_size:
                yield contract_chunk(pa.concat_batches(buffer))
                buffer = []
        if buffer:
            yield contract_chunk(pa.concat_batches(buffer))

    return edges.mapInArrow(contract_partition, edges.schema)


def _group_parents_by_node(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``parents``, the ``smallest`` of them, and an ``is_parent`` flag."""
    endpoints = edges.selectExpr(
        "stack(2, node, parent, parent, NULL) AS (node, parent)"
    )
    adjacency = endpoints.groupBy("node").agg(
        F.collect_set("parent").alias("parents"),
        F.bool_or(F.isnull("parent")).alias("is_parent"),
    )
    return adjacency.filter("size(parents) > 0").withColumn(
        "smallest", F.array_min("parents")
    )


def _small_star(adjacency: DataFrame) -> DataFrame:
    """Connect each node's other parents, and the node itself unless it is a leaf, to its smallest parent."""
    non_leaf_node = F.when(F.col("is_parent"), F.col("node"))
    edges = adjacency.select(
        F.explode(F.array_append("parents", non_leaf_node)), "smallest"
    ).toDF("node", "parent")
    return edges.filter("node <> parent")


def _large_star(edges: DataFrame, smallest_parents: DataFrame) -> DataFrame:
    """Connect each node to its parent's smallest parent.

    Both sides of the join are scans, so Spark can split the skewed partition of a high-degree node.
    """
    joined = edges.join(
        smallest_parents.toDF("parent", "grandparent"), "parent", "left"
    )
    return joined.select("node", F.coalesce("grandparent", "parent").alias("parent"))


def connected_components(
    edges: DataFrame, chunk_size: int = LINKS_PER_CONTRACTION
) -> DataFrame:
    """Map each ``node`` to ``parent``, the smallest id in its component. That smallest id gets no row of its own.

    ``edges`` has two id columns; direction, duplicates and rows with a null are ignored. Each pass is
    materialized to scratch space, so losing an executor costs at most one pass. Only the result is retained.
    """
    src, dst = map(F.col, edges.columns)
    current_edges = edges.filter(src != dst).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")
    )
    pruned_leaves = []
    materializer = IterativeMaterializer("settled")
    with ExitStack() as stack:
        while True:
            stars = _contract_edges(current_edges.distinct(), chunk_size)
            adjacency = stack.enter_context(
                materialized(_group_parents_by_node(stars), "families")
            )
            pruned_leaves.append(
                adjacency.filter(~F.col("is_parent")).selectExpr(
                    "node", "smallest AS parent"
                )
            )
            remaining_edges = _small_star(adjacency)
            if remaining_edges.isEmpty():
                break
            current_edges = _large_star(
                remaining_edges, adjacency.select("node", "smallest")
            )

        components = pruned_leaves.pop()
        if not pruned_leaves:
            return materializer.advance(components)
        while pruned_leaves:
            components = materializer.advance(
                components.unionByName(_large_star(pruned_leaves.pop(), components))
            )
        return components
