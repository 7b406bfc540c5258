"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslab.llm.joins import skew_join
from corpuslab.sources.scratch import staged

EDGES_PER_TASK = 1 << 19


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` of a materialised edge list to its ``component``, the smallest node connected to it.

    The smallest node of a component gets no row of its own. Before each large-star/small-star round, every task
    contracts its local edges into stars, which resolves most components immediately. Intermediate results are staged
    in the shared scratch directory, so query plans stay short and losing an executor only recomputes one step.
    """
    edges = edges.toDF("node", "component")
    n_tasks = max(math.ceil(edges.count() / links_per_task), 1)
    edges = edges.coalesce(n_tasks)
    while True:
        stars = edges.mapInArrow(
            lambda batches: _contract_edges(batches, links_per_task),
            "node bigint, component bigint",
        )
        stars = staged(stars, "stars")
        if _are_stars_disjoint(stars):
            return stars
        edges = _small_star(staged(_large_star(stars), "links")).repartition(
            n_tasks, "node", "component"
        )


def find_local_components(edges: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest connected node for each node in ``range(n_nodes)``, computed in memory within a task.

    ``edges`` has shape ``(2, n_edges)``. Each union-find pass attaches the larger root of every edge to the smaller
    one and compresses the paths, until no edge connects two trees.
    """
    parent = np.arange(n_nodes)
    while not np.array_equal(*(edge_roots := parent[edges])):
        np.minimum.at(parent, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
    return parent


def _are_stars_disjoint(stars: DataFrame) -> bool:
    """Return whether every leaf node appears in exactly one edge."""
    endpoints = stars.selectExpr("stack(2, node, 1, component, 0) AS (node, points)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("sum(points) > 0 AND count(*) > 1 AS shared"))
        .where("shared")
        .isEmpty()
    )


def _find_min_neighbours(edges: DataFrame, key_column: str) -> DataFrame:
    return staged(
        edges.groupBy("node").agg(F.min("component")).toDF(key_column, "least"),
        "least-neighbours",
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    joined = skew_join(
        edges, _find_min_neighbours(edges, "component"), "component", "left"
    )
    return joined.selectExpr(
        "node", "coalesce(least, component) AS component"
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = skew_join(edges, _find_min_neighbours(edges, "node"), "node")
    return joined.selectExpr(
        "if(component = least, node, component) AS node", "least AS component"
    ).distinct()


def _contract_edges(
    batches: Iterator[pa.RecordBatch], max_edges: int
) -> Iterator[pa.RecordBatch]:
    buffer = np.zeros((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        while buffer.shape[1] > max_edges:
            yield _build_star_edges(buffer[:, :max_edges])
            buffer = buffer[:, max_edges:]
    yield _build_star_edges(buffer)


def _build_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, node_indices = np.unique(edges.ravel(), return_inverse=True)
    roots = find_local_components(node_indices.reshape(edges.shape), len(nodes))
    is_leaf = nodes != nodes[roots]
    return pa.record_batch({"node": nodes[is_leaf], "component": nodes[roots][is_leaf]})
