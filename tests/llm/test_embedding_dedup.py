"""Tests for near-duplicate embedding detection, checked against brute-force pairwise cosine similarity."""

from __future__ import annotations

from unittest import mock

import numpy as np
from pyspark.sql import functions as F

from lanewise.llm import embedding_dedup
from lanewise.llm.embedding_dedup import cluster_embeddings
from lanewise.llm.projection_forest import ForestConfig, build_forest
from tests.llm.corpus import reference_connected_components, add_conflicting_columns
from tests.support import collect_multiset, make_df, collect_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"


def make_vectors_with_similarity(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    return cosine * unit_vectors + np.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


def test_deep_trees_find_near_threshold_pairs_without_double_counting_dense_clusters(
    spark,
):
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(500, 24))
    cluster = make_vectors_with_similarity(
        np.tile(base_vectors[0], (150, 1)), 0.99, rng
    )
    dense_cluster = make_vectors_with_similarity(
        np.tile(base_vectors[1], (200, 1)), 0.99999, rng
    )
    above_threshold = make_vectors_with_similarity(base_vectors[:200], 0.9801, rng)
    below_threshold = make_vectors_with_similarity(base_vectors[200:300], 0.9799, rng)
    vectors = np.vstack(
        [
            base_vectors,
            cluster,
            dense_cluster,
            above_threshold,
            below_threshold,
            np.tile(cluster[:2], (50, 1)),
        ]
    ).astype(np.float32)
    labels = (rng.random(len(vectors)) < 0.1).astype(int)

    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )
    component_ids = reference_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (i, adjacency[i].sum(), component_ids[i], component_ids[i] == i)
        for i in range(len(unit_vectors))
    ]
    embeddings_df = make_df(
        spark,
        EMBEDDINGS_SCHEMA,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
    )
    assert (
        sorted(
            collect_rows(
                cluster_embeddings(embeddings_df, forest=ForestConfig(leaf_size=64))
            )
        )
        == expected
    )


def test_skips_pairwise_comparison_within_large_dense_cluster(spark):
    rng = np.random.default_rng(2)
    vectors = np.vstack(
        [
            make_vectors_with_similarity(np.ones((1000, 24)), 0.998, rng),
            rng.normal(size=(2000, 24)),
        ]
    )
    embeddings_df = make_df(
        spark,
        EMBEDDINGS_SCHEMA,
        [(i, vector, 0) for i, vector in enumerate(vectors.tolist())],
    )
    tiled_row_count = spark.sparkContext.accumulator(0)
    original_compare_tile = embedding_dedup._compare_tile

    def compare_tile_spy(tile, min_cosine):
        tiled_row_count.add(int((tile["id"].to_numpy() < 1000).sum()))
        return original_compare_tile(tile, min_cosine)

    with mock.patch.object(embedding_dedup, "_compare_tile", compare_tile_spy):
        clusters_df = cluster_embeddings(
            embeddings_df, forest=ForestConfig(trees=2, leaf_size=100, task_rows=900)
        )
    assert collect_multiset(
        clusters_df.where("n_links > 0"), "n_links", "component_id"
    ) == {(999, 0): 1000}
    # A tiled self-join of the cluster would replicate each of its vectors to ten tiles per tree.
    assert 0 < tiled_row_count.value <= 2 * 3 * 1000


def test_leaves_are_bounded_overlapping_and_independent_of_task_size(spark):
    vectors = np.random.default_rng(1).normal(size=(1000, 16)) + 1
    vectors_df = make_df(
        spark, "id long, vector array<double>", enumerate(vectors.tolist())
    )
    vectors_df = vectors_df.withColumn("group", F.lit(0).cast("long"))

    def collect_leaves(**overrides) -> list[list[int]]:
        forest_df = build_forest(
            vectors_df, 0.98, ForestConfig(trees=2, leaf_size=200, **overrides)
        )
        return sorted(
            ids
            for _, ids in collect_rows(
                forest_df.groupBy("leaf").agg(F.sort_array(F.collect_list("id")))
            )
        )

    baseline_leaves = collect_leaves()
    assert max(map(len, baseline_leaves)) <= 200 and set().union(
        *baseline_leaves
    ) == set(range(1000))
    assert 2000 < sum(map(len, baseline_leaves)) < 3000
    assert collect_leaves(task_rows=400) == baseline_leaves
    assert len(collect_leaves(task_rows=520, max_depth=1)) == 4


def test_invalid_vectors_form_singleton_clusters(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (12, [1.0, 0.0], None),
        (13, [1.0, 0.0], None),
        (14, [1.0, 0.0], 2),
        (15, [1.0, 0.0, 0.0], 1),
    ]
    rows += [
        (20, [1.0, 0.0], 1),
        (20, [1.0, 0.0], 1),
        (21, [3e38, 1e30], 1),
        (22, [1.0, -0.0], 1),
    ]
    rows += [(None, [1.0, 0.0], 1)]
    embeddings_df = add_conflicting_columns(
        make_df(spark, EMBEDDINGS_SCHEMA, rows), "id vector kept row leaf"
    )
    expected = [(i, 0, i, True) for i in range(16)] + [
        (20, 2, 20, True),
        (21, 2, 20, False),
        (22, 2, 20, False),
    ]
    assert sorted(collect_rows(cluster_embeddings(embeddings_df))) == expected
    assert cluster_embeddings(embeddings_df.limit(0), within=None).count() == 0
