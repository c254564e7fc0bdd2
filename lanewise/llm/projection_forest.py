"""A forest of random-projection spill trees.

Each tree level has a random direction. A node is split at the best threshold on its vectors' projections, and
vectors near the threshold go to both children (Liu et al., "An Investigation of Practical Approximate Nearest Neighbor
Algorithms", 2004). Vectors are projected once; the trees are then built from ids and a few bytes per row.
Large nodes are split level by level using their histograms. Once a node fits in a single task, its subtree is built
locally with the same split rule.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.llm.staging import staged
from lanewise.operators.skew import lookup_join

# A split must leave at most this fraction of a node's candidate pairs, or else separate about `leaf_size` / 2 vectors.
_MAX_REMAINING_PAIR_RATIO = 0.9
# A higher spill ratio means the split passes through a dense cluster and would separate many similar pairs.
_MAX_SPILL_RATIO = 0.125


@dataclass(frozen=True)
class ForestConfig:
    """Parameters of the random-projection forest.

    `spill` is the overlap width on each side of a split, as a fraction of the typical projected distance between two
    vectors at the similarity threshold. At 0.25, a split through evenly distributed vectors separates such a pair
    with a probability of about 3%. Eight trees then give 99.7% recall even at a depth of 20.
    `task_rows` is the maximum size of a node whose subtree is built in one task; it does not affect the trees.
    """

    trees: int = 8
    leaf_size: int = 512
    spill: float = 0.25
    max_depth: int = 40
    task_rows: int = 100_000
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.trees, self.leaf_size, self.max_depth) < 1 or self.spill <= 0:
            raise ValueError("trees, leaf_size, max_depth and spill must be positive")


def normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """Return a float64 matrix of L2-normalized rows. All vectors must be nonzero and have the same dimension."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def build_forest(
    vectors: DataFrame, min_cosine: float, forest: ForestConfig
) -> DataFrame:
    """Build a forest over `vectors` (id, group, vector) and return one (id, leaf, leaf_size) row per leaf membership.

    Each group gets its own trees. A node with no acceptable split, such as a dense cluster of near-duplicates, remains
    a leaf regardless of its size.
    """
    bin_width = forest.spill * math.sqrt(2 - 2 * min(min_cosine, 0.9999))
    project = partial(_project, bin_width=bin_width, forest=forest)
    schema = "id long, group long, bins array<array<short>>"
    projected = vectors.select("id", "group", "vector").mapInArrow(project, schema)
    tree_bins = projected.select(
        "id", "group", F.posexplode("bins").alias("tree", "bins")
    )
    members = staged(
        tree_bins.select("id", F.xxhash64("group", "tree").alias("node"), "bins")
    )

    small_nodes, large_leaves = [], []
    while True:
        binned = members.withColumn("bin", F.get("bins", 0))
        histograms = binned.groupBy("node", "bin").count().groupBy("node")
        nodes = staged(
            histograms.applyInArrow(
                lambda table: _evaluate_node_split(table, forest),
                "node long, size long, cut long",
            )
        )
        with_splits = lookup_join(binned, nodes, ["node"], "inner")
        is_large = F.col("size") > forest.task_rows
        small_nodes.append(with_splits.where(~is_large).select("id", "node", "bins"))
        large_leaves.append(
            with_splits.where(is_large & F.col("cut").isNull()).select(
                "id", "node", "size"
            )
        )
        if nodes.where(is_large & F.col("cut").isNotNull()).isEmpty():
            break
        sides = F.array(
            *(
                F.when(mask, side)
                for side, mask in enumerate(_split_masks(F.col("bin"), F.col("cut")))
            )
        )
        children = with_splits.where(is_large).withColumn(
            "side", F.explode(F.array_compact(sides))
        )
        child_columns = {
            "node": F.xxhash64("node", "side"),
            "bins": F.slice("bins", 2, forest.max_depth),
        }
        members = staged(
            children.withColumns(child_columns).select("id", "node", "bins")
        )

    subtrees = reduce(DataFrame.union, small_nodes).groupBy("node")
    subtree_leaves = subtrees.applyInArrow(
        lambda table: _finish(table, forest),
        "id long, node long, number long, size long",
    )
    leaves = subtree_leaves.select("id", F.xxhash64("node", "number"), "size")
    return reduce(DataFrame.union, large_leaves, leaves).toDF("id", "leaf", "leaf_size")


def _project(
    batches: Iterable[pa.RecordBatch], bin_width: float, forest: ForestConfig
) -> Iterator[pa.RecordBatch]:
    """Project each vector for every tree and level, and quantize the projections to bin indices."""
    for batch in batches:
        dims = pc.list_value_length(batch["vector"]).to_numpy()
        for dim in np.unique(dims):
            rows = batch.filter(dims == dim)
            directions = np.random.default_rng(forest.seed).normal(
                size=(dim, forest.trees * forest.max_depth)
            )
            bins = np.floor(
                normalize_vectors(rows["vector"]) @ directions / bin_width
            ).clip(-32000, 32000)
            nested_bins = pa.array(bins.astype(np.int16).ravel())
            for length in (forest.max_depth, forest.trees):
                nested_bins = pa.ListArray.from_arrays(
                    np.arange(0, len(nested_bins) + 1, length), nested_bins
                )
            yield rows.select(["id", "group"]).append_column("bins", nested_bins)


def _split_masks(bins, split_bin):
    """Return left and right masks for `bins` (an array or Column). Both include the two bins adjacent to the split."""
    return bins <= split_bin + 1, bins >= split_bin


def _find_best_split(
    bins: np.ndarray, counts: np.ndarray, leaf_size: int
) -> int | None:
    """Return the split bin that minimizes candidate pairs, or None for a leaf. `bins` must be sorted ascending.

    For evenly distributed vectors this is the median. It avoids dense clusters, which would spill into both children.
    """
    size = counts.sum()
    if size <= leaf_size:
        return None
    cdf = np.cumsum(counts) / size
    left_ratio = cdf[np.searchsorted(bins, bins + 1, side="right") - 1]
    right_ratio = 1 - cdf + counts / size
    costs = np.where(
        left_ratio + right_ratio - 1 <= _MAX_SPILL_RATIO,
        left_ratio**2 + right_ratio**2,
        1,
    )
    return (
        int(bins[costs.argmin()])
        if costs.min() <= max(_MAX_REMAINING_PAIR_RATIO, 1 - leaf_size / size)
        else None
    )


def _evaluate_node_split(histogram: pa.Table, forest: ForestConfig) -> pa.Table:
    """Return a node's size and split bin. Past the maximum depth all bins are null and are treated as a single bin."""
    histogram = histogram.sort_by("bin")
    counts = histogram["count"].to_numpy()
    split_bin = _find_best_split(
        histogram["bin"].fill_null(0).to_numpy(), counts, forest.leaf_size
    )
    return pa.table(
        {
            "node": histogram["node"][:1],
            "size": [counts.sum()],
            "cut": pa.array([split_bin], pa.int64()),
        }
    )


def _finish(node: pa.Table, forest: ForestConfig) -> pa.Table:
    """Recursively split a node into leaves. Return one row per vector and leaf, with the leaf's index and size."""
    bins = node["bins"].combine_chunks().flatten().to_numpy().reshape(node.num_rows, -1)

    def split_node(indices: np.ndarray, depth: int) -> list[np.ndarray]:
        if depth < bins.shape[1]:
            level_bins = bins[indices, depth]
            if (
                split_bin := _find_best_split(
                    *np.unique(level_bins, return_counts=True), forest.leaf_size
                )
            ) is not None:
                return [
                    leaf
                    for mask in _split_masks(level_bins, split_bin)
                    for leaf in split_node(indices[mask], depth + 1)
                ]
        return [indices]

    leaves = split_node(np.arange(node.num_rows), 0)
    sizes = np.array([len(leaf) for leaf in leaves])
    members = node.select(["id", "node"]).take(np.concatenate(leaves))
    leaf_indices = np.repeat(np.arange(len(leaves)), sizes)
    return members.append_column("number", pa.array(leaf_indices)).append_column(
        "size", pa.array(sizes[leaf_indices])
    )
