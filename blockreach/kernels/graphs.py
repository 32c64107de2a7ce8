"""Partition-local graph algorithms whose partial results are merged in Spark."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from blockreach.kernels import arrays

MAX_EDGES_PER_BATCH = 1_000_000


def collapse(batches: Iterator[pa.RecordBatch], seed: int) -> Iterator[pa.RecordBatch]:
    """Find connected components within each bounded chunk of edges, yielding ``node``, ``root`` and ``place``."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= MAX_EDGES_PER_BATCH:
            yield _find_roots(pa.Table.from_batches(buffer), seed)
            buffer, num_rows = [], 0
    if num_rows:
        yield _find_roots(pa.Table.from_batches(buffer), seed)


def _find_roots(edges: pa.Table, seed: int) -> pa.RecordBatch:
    """Label each node with its component's root, the node with the smallest hash.

    Using the smallest ID instead could shrink a long, ordered chain by only one node per pass.
    """
    endpoints = np.concatenate([edges["source"].to_numpy(), edges["target"].to_numpy()])
    _, first_index, inverse = np.unique(
        arrays.splitmix64(arrays.splitmix64(endpoints) + seed),
        return_index=True,
        return_inverse=True,
    )
    a, b = inverse.reshape(2, -1)
    root = np.arange(len(first_index))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root[root], root):
            root = root[root]
        unmerged = root[a] != root[b]
        a, b = root[a[unmerged]], root[b[unmerged]]
    node = endpoints[first_index]
    return pa.record_batch(
        {
            "node": node,
            "root": node[root],
            "place": edges["place"].to_numpy()[first_index % len(edges)],
        }
    )


def relax(steps: pa.Array, limit: float) -> pa.Array:
    """For each edge list in ``steps``, compute the shortest ``distance`` to every node reachable within ``limit``.

    Each edge has a ``source``, a ``target``, a ``length`` and its source's ``known`` distance (infinity if unknown).
    """
    row, edges = arrays.read_records(steps)
    nodes, inverse = np.unique(
        np.concatenate([edges["source"], edges["target"]]), return_inverse=True
    )
    row_node_keys, inverse = np.unique(
        np.tile(row, 2) * len(nodes) + inverse, return_inverse=True
    )
    source, target = inverse.reshape(2, -1)
    distance = np.full(len(row_node_keys), np.inf)
    np.minimum.at(distance, source, edges["known"])
    improved = distance <= limit
    while improved.any():
        active = improved[source]
        previous = distance.copy()
        np.minimum.at(
            distance, target[active], previous[source[active]] + edges["length"][active]
        )
        improved = (distance < previous) & (distance <= limit)
    output_row, node_index = np.divmod(row_node_keys[distance <= limit], len(nodes))
    return arrays.write_records(
        output_row,
        {"node": nodes[node_index], "distance": distance[distance <= limit]},
        len(steps),
    )
