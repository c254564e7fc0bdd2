"""Near-duplicate detection for embeddings, comparing vectors within the leaves of a random-projection forest.

Candidate pairs are never shuffled. Each vector carries all its leaf ids, so a pair is counted only in the first leaf
that contains both. A task emits one row per vector: its count of new edges and the smallest id reachable through them.

A dense cluster of near-duplicates cannot be split, and comparing all its pairs would take quadratic time. However,
vectors within half the threshold angle of the cluster's centroid are guaranteed to form a clique. Edges inside a clique
are counted without comparison, and its members are compared only with the few nearby vectors outside it.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.llm.components import find_connected_components, find_component_roots
from lanewise.llm.projection_forest import ForestConfig, build_forest, normalize_vectors
from lanewise.llm.staging import staged
from lanewise.operators.skew import lookup_join, hash_repartition

MIN_COSINE = 0.98

_NO_CLIQUE = 0
# Prevents rounding error from admitting a vector to a clique unless it matches every member.
_COSINE_MARGIN = 1e-9


def cluster_embeddings(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    within: str | None = "label",
    forest: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Cluster near-duplicate embeddings and return one row per `vec_id`.

    `n_links` is the number of other vectors matched directly, `component_id` is the smallest id in the connected
    component, and `kept` is true for the vector with that id.

    Two vectors match if they have the same value in the `within` column (None compares all) and the same dimension,
    share a leaf, and have a cosine similarity of at least `min_cosine` in double precision. Exact duplicates always
    match and are deduplicated before building the forest. A vector matches nothing if it is null, empty or zero,
    contains a null or non-finite value, or has a null in `within`.

    Rows with the same id are deduplicated to the greatest by label and values, and rows with a null id are dropped.
    Other columns are ignored. Empty input produces an empty result.
    """
    label = F.lit(0) if within is None else F.col(within)
    by_id = embeddings.where(F.col("vec_id").isNotNull()).groupBy(
        F.col("vec_id").cast("long").alias("vec_id")
    )
    vectors = by_id.agg(
        F.max(F.struct(label.alias("label"), F.col("embedding").alias("vector"))).alias(
            "row"
        )
    )
    vectors = vectors.select("vec_id", "row.*")
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("label").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    vectors = staged(vectors.withColumn("vector", F.when(is_valid, F.col("vector"))))

    by_vector = vectors.where(F.col("vector").isNotNull()).groupBy("label", "vector")
    unique_vectors = staged(
        by_vector.agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    )
    leaves = build_forest(
        unique_vectors.withColumn("group", F.xxhash64("label", F.size("vector"))),
        min_cosine,
        forest,
    )
    leaves = staged(leaves)
    cliques = staged(
        _find_cliques(
            unique_vectors,
            leaves.where(F.col("leaf_size") > forest.leaf_size),
            min_cosine,
        )
    )
    leaf_matches = _compare_leaves(
        unique_vectors, leaves, cliques, min_cosine, forest.leaf_size
    )
    matches = staged(leaf_matches.unionByName(_count_clique_edges(cliques)))
    edge_counts = matches.groupBy("id").agg(F.sum("links").alias("links"))
    roots = find_connected_components(matches.select("id", "root")).toDF("id", "root")

    clusters = unique_vectors.join(edge_counts, "id", "left").join(roots, "id", "left")
    component_id = F.coalesce("root", "id", "vec_id")
    return lookup_join(vectors, clusters, ["label", "vector"]).select(
        "vec_id",
        (
            F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("links", F.lit(0))
        ).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("vec_id")).alias("kept"),
    )


def _find_cliques(
    unique_vectors: DataFrame, oversized_leaves: DataFrame, min_cosine: float
) -> DataFrame:
    """Return `id`, `copies` and `clique` (the leaf id) of vectors near the centroid of their largest oversized leaf."""

    def dot(a: str, b: str) -> Column:
        return F.aggregate(
            F.zip_with(a, b, lambda x, y: x.cast("double") * y),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )

    largest_leaves = oversized_leaves.groupBy("id").agg(
        F.max(F.struct("leaf_size", "leaf"))["leaf"].alias("clique")
    )
    members = unique_vectors.join(largest_leaves, "id").withColumn(
        "norm", F.sqrt(dot("vector", "vector"))
    )
    coordinates = members.select(
        "clique", "norm", F.posexplode("vector").alias("axis", "value")
    )
    axis_sums = coordinates.groupBy("clique", "axis").agg(
        F.sum(F.try_divide("value", "norm")).alias("value")
    )
    sorted_by_axis = F.sort_array(F.collect_list(F.struct("axis", "value")))
    centroids = axis_sums.groupBy("clique").agg(sorted_by_axis["value"].alias("centre"))
    cosine = F.try_divide(
        dot("vector", "centre"), F.col("norm") * F.sqrt(dot("centre", "centre"))
    )
    near_centroid = cosine.between(
        math.sqrt((1 + min_cosine) / 2) + _COSINE_MARGIN, 1 + _COSINE_MARGIN
    )
    return (
        lookup_join(members, centroids, ["clique"], "inner")
        .where(near_centroid)
        .select("id", "copies", "clique")
    )


def _count_clique_edges(cliques: DataFrame) -> DataFrame:
    totals = cliques.groupBy("clique").agg(
        F.sum("copies").alias("total"), F.min("id").alias("root")
    )
    return lookup_join(cliques, totals, ["clique"], "inner").select(
        "id", F.expr("total - copies AS links"), "root"
    )


def _compare_leaves(
    unique_vectors: DataFrame,
    leaves: DataFrame,
    cliques: DataFrame,
    min_cosine: float,
    block_size: int,
) -> DataFrame:
    """Compare each leaf's vectors in blocks, with one tile per block pair. Skip pairs from the same clique."""
    assignments = leaves.join(cliques.drop("copies"), "id", "left").fillna(
        _NO_CLIQUE, ["clique"]
    )
    block_counts = assignments.groupBy("leaf", "clique").agg(
        F.ceil(F.count("*") / block_size).alias("n")
    )
    layouts = block_counts.groupBy("leaf").agg(
        F.map_from_entries(F.collect_list(F.struct("clique", "n"))).alias("blocks")
    )
    assignments = lookup_join(assignments, layouts, ["leaf"], "inner").groupBy(
        "id", "clique"
    )
    members = unique_vectors.join(
        assignments.agg(F.collect_list(F.struct("leaf", "blocks")).alias("places")),
        "id",
    )
    members = members.select(
        "*", F.col("places.leaf").alias("leaves"), F.inline("places")
    )
    candidates = members.select("*", F.explode("blocks").alias("other_clique", "n"))
    candidates = candidates.where(
        (F.col("clique") != F.col("other_clique")) | (F.col("clique") == _NO_CLIQUE)
    )

    block_key = F.array(
        "clique", F.pmod(F.xxhash64("id"), F.col("blocks")[F.col("clique")])
    )
    other_block_key = F.array("other_clique", "other_block")
    tiles = candidates.withColumn(
        "other_block", F.explode(F.expr("sequence(0L, n - 1)"))
    ).select(
        *("label", "leaf", "id", "copies", "vector", "leaves"),
        F.size("vector").alias("size"),
        F.concat(
            F.least(block_key, other_block_key), F.greatest(block_key, other_block_key)
        ).alias("tile"),
        (block_key <= other_block_key).alias("left"),
        (block_key >= other_block_key).alias("right"),
    )
    keys = ["label", "size", "leaf", "tile"]
    grouped = hash_repartition(tiles, *keys).groupBy(*keys)
    return grouped.applyInArrow(
        lambda tile: _compare_tile(tile, min_cosine), "id long, links long, root long"
    )


def _compare_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    tile = tile.sort_by("id")
    ids, copies, left, right = (
        tile[name].to_numpy() for name in ("id", "copies", "left", "right")
    )
    unit_vectors = normalize_vectors(tile["vector"].combine_chunks())
    pair_mask = left[:, None] & right
    adjacency = np.triu(
        (unit_vectors @ unit_vectors.T >= min_cosine) & (pair_mask | pair_mask.T), 1
    )
    if adjacency.any():
        adjacency &= ~_shares_earlier_leaf(
            tile["leaves"].combine_chunks(), tile["leaf"][0].as_py()
        )
    edge_counts = (adjacency | adjacency.T) @ copies
    roots = ids[find_component_roots(len(ids), *np.nonzero(adjacency))]
    return pa.table({"id": ids, "links": edge_counts, "root": roots}).filter(
        edge_counts > 0
    )


def _shares_earlier_leaf(leaves: pa.Array, current_leaf: int) -> np.ndarray:
    """Given each vector's `leaves`, return a mask of the pairs that share a leaf with an id below `current_leaf`."""
    vector_indices = pc.list_parent_indices(leaves).to_numpy()
    leaf_ids = leaves.flatten().to_numpy()
    vector_indices = vector_indices[leaf_ids < current_leaf]
    leaf_ids = leaf_ids[leaf_ids < current_leaf]
    unique_leaves, leaf_indices = np.unique(leaf_ids, return_inverse=True)
    membership = np.zeros((len(unique_leaves), len(leaves)), bool)
    membership[leaf_indices, vector_indices] = True
    membership = np.packbits(membership, axis=1)
    seen_pairs = np.zeros((len(leaves), membership.shape[1]), np.uint8)
    np.bitwise_or.at(seen_pairs, vector_indices, membership[leaf_indices])
    return np.unpackbits(seen_pairs, axis=1, count=len(leaves)).astype(bool)
