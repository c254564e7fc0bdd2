"""Nearest neighbours by cosine, without comparing everything with everything.

Vectors are hashed into cells by cross-polytope LSH (Andoni et al., "Practical and Optimal LSH for Angular
Distance", 2015), and only vectors in one cell are compared. The more candidates there are, the finer the cells
and the more hash tables. Crowded cells are cut into tiles rather than truncated, and a tile returns only each
query's best match.

A loose search needs hundreds of tables, and shuffling each vector once per table would fill the disks. So vectors
travel in large blocks, and the task that holds two blocks works through the tables in memory. Vectors are shuffled
by cell only where that moves fewer of them. The same pairs are compared either way.

The functions that run inside tasks are nested so that they travel with the job and need only NumPy and Arrow.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.vectors import divide_vector, l2_norm_or_null
from lanewise.operators.skew import TILE_COLUMNS, lookup_join, tile

_SEED = 7
_MAX_DIRECTIONS = 128
_CALIBRATION_PAIRS = 4000
_HASH_BATCH_SIZE = 1024
_COSINE_BATCH_SIZE = 1 << 20


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    label: str,
    dimensions: int,
    min_similarity: float = 0.8,
    recall: float = 0.99,
    cell_rows: int = 1024,
    block_rows: int = 100_000,
) -> DataFrame:
    """Each query with a usable `embedding`, plus the `label` and cosine `similarity` of the best candidate found.

    A candidate with a cosine of `min_similarity` is found with probability `recall`, and closer ones more
    surely, whatever the number of candidates. Both columns are null if none is found. A cell holds about `cell_rows`
    candidates at most, and a task about `block_rows` vectors of each side. Equal vectors are searched once, and the
    smallest label stands for them.
    """
    asked, usable = _with_unit_vector(queries, dimensions), _with_unit_vector(
        candidates, dimensions
    )
    n_asked, n_offered = (
        rows.select(F.xxhash64("unit")).distinct().count() for rows in (asked, usable)
    )
    directions = _sample_projections(
        max(n_offered / cell_rows, 2), dimensions, min_similarity, recall
    )
    # Grouping sorts by the first key, and a hash is much cheaper to compare than a vector.
    offered = (
        usable.groupBy(F.xxhash64("unit"), "unit")
        .agg(F.min(label).alias(label))
        .select("unit", label)
    )
    asked = asked.withColumn("vector_id", F.unhex(F.md5(F.col("unit").cast("string"))))
    distinct_queries = asked.select("vector_id", "unit").distinct()

    query_blocks, candidate_blocks = (
        max(math.ceil(size / block_rows), 1) for size in (n_asked, n_offered)
    )
    if n_asked * candidate_blocks + n_offered * query_blocks <= (
        n_asked + n_offered
    ) * len(directions):
        keys, tables_in_task = TILE_COLUMNS, directions
        left, right = _assign_tiles(
            distinct_queries, offered, query_blocks, candidate_blocks
        )
    else:
        # One table without hashes puts a whole tile into one cell.
        keys = ("cell", *TILE_COLUMNS)
        tables_in_task = directions[:1, :0]
        sides = _assign_cells(distinct_queries, directions), _assign_cells(
            offered, directions
        )
        left, right = tile(*sides, ["cell"], 2 * cell_rows)

    schema = f"vector_id binary, `{label}` {offered.schema[label].dataType.simpleString()}, similarity double"
    found = (
        left.groupBy(*keys)
        .cogroup(right.groupBy(*keys))
        .applyInArrow(_make_tile_search(tables_in_task, label), schema)
    )
    nearest = found.groupBy("vector_id").agg(
        F.max(F.struct("similarity", label)).alias("nearest")
    )
    return lookup_join(asked, nearest, ["vector_id"]).select(
        *queries.columns, f"nearest.{label}", "nearest.similarity"
    )


def _with_unit_vector(rows: DataFrame, dimensions: int) -> DataFrame:
    embedding = F.col("embedding")
    norm = F.col("norm")
    # Behind a generator the norm is computed once per row, not once per value.
    measured = rows.withColumn(
        "norm", F.explode(F.array(l2_norm_or_null(embedding, dimensions)))
    )
    return (
        measured.where(norm.isNotNull())
        .withColumn("unit", divide_vector(embedding, norm))
        .drop("norm")
    )


def _sample_projections(
    cells: float, dimensions: int, similarity: float, recall: float
) -> np.ndarray:
    """Random directions, indexed by table, hash, dimension and direction.

    A hash is the signed direction that a vector is closest to, and a table joins enough hashes to have `cells`
    cells. How often two vectors at `similarity` hash alike is measured on random pairs, which gives the number of
    tables that reach `recall`.
    """
    hashes = math.ceil(math.log(cells, 2 * _MAX_DIRECTIONS))
    width = math.ceil(cells ** (1 / hashes) / 2)
    random = np.random.default_rng(_SEED)

    def unit(values: np.ndarray, axis: int = 1) -> np.ndarray:
        return values / np.linalg.norm(values, axis=axis, keepdims=True)

    first, noise = random.normal(size=(2, _CALIBRATION_PAIRS, dimensions))
    first = unit(first)
    sideways = unit(noise - first * (first * noise).sum(axis=1, keepdims=True))
    second = similarity * first + math.sqrt(1 - similarity**2) * sideways
    trial = unit(random.normal(size=(dimensions, width)), axis=0)
    signed = np.hstack([trial, -trial])
    alike = (
        np.mean((first @ signed).argmax(axis=1) == (second @ signed).argmax(axis=1))
        ** hashes
    )
    tables = (
        1 if alike >= recall else math.ceil(math.log1p(-recall) / math.log1p(-alike))
    )
    return unit(random.normal(size=(tables, hashes, dimensions, width)), axis=2)


def _make_cell_hasher(
    directions: np.ndarray,
) -> Callable[[np.ndarray, int], np.ndarray]:
    """A function that gives the cells of vectors in one table. Cell numbers of different tables never coincide."""
    width = directions.shape[3]

    def cells_in(vectors: np.ndarray, table: int) -> np.ndarray:
        cells = np.full(len(vectors), table)
        for start in range(0, len(vectors), _HASH_BATCH_SIZE):
            some = slice(start, start + _HASH_BATCH_SIZE)
            for projection in directions[table]:
                along = vectors[some] @ projection
                closest = np.abs(along).argmax(axis=1)
                cells[some] = (
                    cells[some] * 2 + (along[np.arange(len(along)), closest] < 0)
                ) * width + closest
        return cells

    return cells_in


def _assign_cells(rows: DataFrame, directions: np.ndarray) -> DataFrame:
    """Each row once per hash table, with its `cell`."""
    tables, _, dimensions, _ = directions.shape
    cells_in = _make_cell_hasher(directions)

    @F.arrow_udf("array<bigint>")
    def cells_of(units: pa.Array) -> pa.Array:
        vectors = units.flatten().to_numpy().reshape(-1, dimensions).astype(np.float64)
        cells = np.column_stack([cells_in(vectors, table) for table in range(tables)])
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1, dtype=np.int32) * tables, cells.ravel()
        )

    return rows.withColumn("cell", F.explode(cells_of("unit")))


def _assign_tiles(
    left: DataFrame, right: DataFrame, left_blocks: int, right_blocks: int
) -> tuple[DataFrame, DataFrame]:
    """Both sides cut into blocks, with `TILE_COLUMNS` such that every two blocks meet in one tile."""
    blocks = dict(zip(TILE_COLUMNS, (left_blocks, right_blocks)))

    def place(rows: DataFrame, own: str, other: str) -> DataFrame:
        return rows.select(
            *rows.columns,
            F.pmod(F.xxhash64("unit"), F.lit(blocks[own])).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(blocks[other] - 1))).alias(other),
        )

    return place(left, *TILE_COLUMNS), place(right, *reversed(TILE_COLUMNS))


def _make_tile_search(
    directions: np.ndarray, label: str
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A function that gives each query of a tile the best candidate that shares a cell with it in any table."""
    tables, _, dimensions, _ = directions.shape
    cells_in = _make_cell_hasher(directions)

    def matrix(rows: pa.Table) -> np.ndarray:
        return (
            rows["unit"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, dimensions)
            .astype(np.float64)
        )

    def members(cells: np.ndarray) -> dict[int, np.ndarray]:
        in_order, rows = np.divmod(
            np.sort(cells * len(cells) + np.arange(len(cells))), len(cells)
        )
        starts = np.flatnonzero(np.diff(in_order, prepend=-1)).tolist()
        return {
            cell: rows[a:b]
            for cell, a, b in zip(
                in_order[starts].tolist(), starts, [*starts[1:], None]
            )
        }

    def best_in_table(asked: np.ndarray, offered: np.ndarray, table: int) -> np.ndarray:
        best = np.full(len(asked), -1)
        by_cell = members(cells_in(offered, table))
        for cell, rows in members(cells_in(asked, table)).items():
            if (near := by_cell.get(cell)) is not None:
                vectors = offered.take(near, axis=0).T
                step = max(_COSINE_BATCH_SIZE // len(near), 1)
                for start in range(0, len(rows), step):
                    some = rows[start : start + step]
                    best[some] = near[
                        (asked.take(some, axis=0) @ vectors).argmax(axis=1)
                    ]
        return best

    def best_in_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by(label)
        asked = matrix(queries)
        offered = matrix(candidates)
        best = np.full(len(asked), -1)
        similarity = np.full(len(asked), -np.inf)
        for table in range(tables):
            match = best_in_table(asked, offered, table)
            rows = np.flatnonzero((match >= 0) & (match != best))
            # The last bits of a product depend on its place in the matrix; dropping them makes reruns agree.
            cosines = (
                np.einsum("ij,ij->i", asked[rows], offered[match[rows]])
                .round(9)
                .clip(-1, 1)
            )
            better = (cosines > similarity[rows]) | (
                (cosines == similarity[rows]) & (match[rows] > best[rows])
            )
            best[rows[better]], similarity[rows[better]] = (
                match[rows[better]],
                cosines[better],
            )
        found = np.flatnonzero(best >= 0)
        ids = queries["vector_id"].take(found)
        labels = candidates[label].take(best[found])
        return pa.table(
            {"vector_id": ids, label: labels, "similarity": similarity[found]}
        )

    return best_in_tile
