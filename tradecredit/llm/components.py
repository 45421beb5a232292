"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each iteration first contracts the subgraph local to each task. Intermediate results are written to
shared storage, so losing an executor only reruns one task and query plans stay short.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count

from tradecredit.llm.batches import Columns, map_slices
from tradecredit.llm.grouping import with_group_summary
from tradecredit.runtime import materialize

EDGE_SCHEMA = "high long, low long"

_ROWS_PER_CHUNK = 128


def union_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the union-find ``roots`` (lowest reachable indices) after adding the given edges."""
    roots, src, dst = roots.copy(), roots[src], roots[dst]
    while (unmerged := src != dst).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        src, dst = roots[src], roots[dst]
    return roots


def spanning_edges(src: np.ndarray, dst: np.ndarray) -> Columns:
    """Reduce edges to a star forest that maps each node (``high``) to its root (``low``)."""
    indices, nodes = pd.factorize(np.concatenate([src, dst]), sort=True)
    roots = union_roots(np.arange(len(nodes)), indices[: len(src)], indices[len(src) :])
    is_leaf = roots != np.arange(len(nodes))
    return {"high": nodes[is_leaf], "low": nodes[roots[is_leaf]]}


def spanning_edges_from_matrix(
    left: np.ndarray, right: np.ndarray, adjacency: np.ndarray
) -> Columns:
    """Compute ``spanning_edges`` from an adjacency matrix of ``left`` by ``right`` nodes.

    The matrix is processed in chunks of rows to avoid listing all edges of a clique at once.
    """
    forest = {"high": left[:0], "low": left[:0]}
    for start in range(0, len(left), _ROWS_PER_CHUNK):
        rows, columns = np.nonzero(adjacency[start : start + _ROWS_PER_CHUNK])
        src = np.r_[forest["high"], left[start + rows]]
        dst = np.r_[forest["low"], right[columns]]
        forest = spanning_edges(src, dst)
    return forest


def connected_components(edges: DataFrame, links_per_task: int = 500_000) -> DataFrame:
    """Return each non-root ``node`` with the lowest id in its component as ``component_id``.

    Each row of ``edges`` connects a ``high`` id to a ``low`` id; duplicates are allowed. A task
    contracts about ``links_per_task`` edges at a time.
    """

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer = np.zeros((0, 2), np.int64)
        for batch in batches:
            buffer = np.concatenate(
                [buffer, batch["ends"].flatten().to_numpy().reshape(-1, 2)]
            )
            while len(buffer) >= links_per_task:
                yield spanning_edges(*buffer[:links_per_task].T)
                buffer = buffer[links_per_task:]
        yield spanning_edges(*buffer.T)

    edges = materialize(edges.select("high", "low"))
    while True:
        num_partitions = max(math.ceil(edges.count() / links_per_task), 1)
        endpoints = edges.select(array("high", "low").alias("ends")).coalesce(
            num_partitions
        )
        edges = materialize(map_slices(endpoints, EDGE_SCHEMA, contract_edges))
        if _is_star_forest(edges):
            return edges.select(
                col("high").alias("node"), col("low").alias("component_id")
            )
        edges = materialize(_small_star(materialize(_large_star(edges))))


def with_component_id(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Add the ``component_id`` for ``node_col``, defaulting to the node's own id."""
    joined = df.join(components.withColumnRenamed("node", node_col), node_col, "left")
    return joined.withColumn("component_id", coalesce("component_id", node_col))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with a lower neighbour has exactly one edge."""
    degrees = _symmetrize_edges(edges).groupBy("node")
    degrees = degrees.agg(count("*").alias("links"), F.min("neighbour").alias("lowest"))
    return degrees.where("lowest < node AND links > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of the node and its neighbours."""
    neighbours = with_group_summary(
        _symmetrize_edges(edges), ["node"], "neighbour", lowest=F.min("neighbour")
    )
    higher_neighbours = neighbours.where("neighbour > node")
    return higher_neighbours.selectExpr(
        "neighbour AS high", "least(node, lowest) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum of those neighbours."""
    lower_neighbours = with_group_summary(edges, ["high"], "low", lowest=F.min("low"))
    return lower_neighbours.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()
