"""Connected components for clustering near-duplicates."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger.operators.components import connected
from skyledger.session import materialize

EDGE_SCHEMA = "node long, other long"
EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` in the edges ``(node, other)`` to its component's smallest node, ``root``.

    Each task first contracts its edges locally, ``links_per_task`` at a time, which removes most
    of the work from the distributed iterations.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= links_per_task:
                yield _contract_edges(buffer)
                buffer = []
        if buffer:
            yield _contract_edges(buffer)

    edges = materialize(edges.select("node", "other"), "links")
    return connected(
        edges.coalesce(edges.count() // links_per_task + 1).mapInArrow(
            contract_partition, EDGE_SCHEMA
        )
    )


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Reduce a graph to one edge from each non-root node to its root, preserving connectivity."""
    node_ids, indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots = union_sets(
        np.arange(len(node_ids)), indices[: len(src)], indices[len(src) :]
    )
    non_roots = np.flatnonzero(roots != np.arange(len(node_ids)))
    return pa.record_batch(
        {"node": node_ids[non_roots], "other": node_ids[roots[non_roots]]}
    )


def union_sets(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Union the sets joined by each edge and return each node's new root (its set's minimum)."""
    roots = roots.copy()
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _contract_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    edges = pa.Table.from_batches(batches)
    return to_star_edges(edges["node"].to_numpy(), edges["other"].to_numpy())
