"""Connected components. Each partition is first contracted to star graphs, reducing the work of the global passes."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rotorwatch.operators.components import find_connected_components

EDGE_SCHEMA = "a BIGINT, b BIGINT"
EDGES_PER_TASK = 1_000_000


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return edges with the same connectivity: one from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left, right = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        left, right = parent[left], parent[right]
    non_roots = np.flatnonzero(parent != np.arange(len(nodes)))
    return nodes[non_roots], nodes[parent[non_roots]]


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if buffered := list(batches):
        edges = pa.concat_batches(buffered)
        yield pa.record_batch(
            list(to_star_edges(edges["a"].to_numpy(), edges["b"].to_numpy())),
            names=["a", "b"],
        )


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` to its component's smallest node, ``root``, given materialized edges (``a``, ``b``)."""
    n_tasks = max(1, math.ceil(edges.count() / links_per_task))
    return find_connected_components(
        edges.select("a", "b")
        .repartition(n_tasks)
        .mapInArrow(_contract_partition, EDGE_SCHEMA)
    )
