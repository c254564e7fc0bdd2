"""Connected components, with a partition-local union-find pass before any shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lanewise.llm.staging import staged
from lanewise.operators.graph import connected_components

EDGES_PER_TASK = 1_000_000


def find_connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest node in its component.

    `edges` must have two long columns. Each task first contracts its partition into star graphs, which removes
    duplicate edges and saves most of the distributed iterations that follow.
    """
    edges = staged(edges.toDF("node", "root"))
    coalesced = edges.coalesce(edges.count() // links_per_task + 1)
    return connected_components(
        coalesced.mapInArrow(
            lambda batches: _contract_to_stars(batches, links_per_task), edges.schema
        )
    )


def find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node reachable from each node, given 0-based edge endpoints `left` and `right`."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots


def _contract_to_stars(
    batches: Iterable[pa.RecordBatch], max_edges: int
) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += batch.num_rows
        if n_buffered >= max_edges:
            yield _build_star_edges(pa.concat_batches(buffer))
            buffer, n_buffered = [], 0
    if buffer:
        yield _build_star_edges(pa.concat_batches(buffer))


def _build_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        np.concatenate([edges["node"], edges["root"]]), return_inverse=True
    )
    roots = nodes[find_component_roots(len(nodes), *np.split(endpoints, 2))]
    return pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)
