"""Per-partition star contraction of graph edges."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def to_stars(
    batches: Iterable[pa.RecordBatch], max_links: int = 500_000
) -> Iterator[pa.RecordBatch]:
    """Replace edges with one edge from each node to the smallest node in its connected component.

    Works on chunks of about `max_links` edges to bound memory. Connectivity is preserved across
    chunks.
    """
    buffer, n_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        n_edges += len(batch)
        if n_edges >= max_links:
            yield _contract_to_stars(pa.Table.from_batches(buffer))
            buffer, n_edges = [], 0
    if n_edges:
        yield _contract_to_stars(pa.Table.from_batches(buffer))


def _contract_to_stars(edges: pa.Table) -> pa.RecordBatch:
    endpoints = np.concatenate([edges["node"].to_numpy(), edges["parent"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    src, dst = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        src_root, dst_root = root[src], root[dst]
        np.minimum.at(
            root, np.maximum(src_root, dst_root), np.minimum(src_root, dst_root)
        )
        while (root[root] != root).any():
            root = root[root]
    has_parent = nodes[root] != nodes
    return pa.record_batch(
        {"node": nodes[has_parent], "parent": nodes[root][has_parent]}
    )
