"""Group near-duplicate pairs into connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loanlens.llm.runtime import ship_library
from loanlens.operators.components import connected_components
from loanlens.sources.scratch import materialize

LINKS_PER_TASK = 1_000_000


def group_roots(edges: DataFrame, edges_per_task: int = LINKS_PER_TASK) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has two integer columns. Tasks first reduce each chunk of about ``edges_per_task``
    edges to a spanning forest, which sparsifies dense components, and joins then merge the forests.
    The merge is skipped when all edges fit in a single chunk.
    """
    ship_library(edges.sparkSession)
    edges = materialize(edges)
    is_single_chunk = edges.count() <= edges_per_task

    def build_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_task:
                yield _spanning_forest(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield _spanning_forest(pa.Table.from_batches(buffer))

    if is_single_chunk:
        return materialize(
            edges.coalesce(1).mapInArrow(build_forests, "node long, root long")
        )
    return connected_components(edges.mapInArrow(build_forests, "node long, root long"))


def local_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node from 0 to ``n_nodes - 1`` with the smallest node in its component."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        left, right = roots[left], roots[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return roots


def _spanning_forest(edges: pa.Table) -> pa.RecordBatch:
    endpoints = np.concatenate([column.to_numpy() for column in edges.columns])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = nodes[local_connected_components(len(nodes), *np.split(node_indices, 2))]
    return pa.record_batch(
        {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
    )
