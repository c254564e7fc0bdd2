"""Data skew handling: balance work across tasks when a single key or input split holds much of the data.

Salts are row hashes rather than random numbers, so partitioning is deterministic across task retries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.session import truncate_lineage

TILE_COLUMNS = ("_left_tile", "_right_tile")
TILE_ROWS = 2048
TASK_ROWS = 250_000

_SLOTS_PER_TASK = 16
# Spark estimates sizes from compressed files. The same rows take 10-20x as much space during a sort.
_TASK_BYTES = 8 << 20
_SMALL_WRITE_BYTES = 8 * _TASK_BYTES


def ensure_parallelism(source: DataFrame) -> DataFrame:
    """Repartition `source` to the default parallelism if it has fewer partitions than that.

    Parsing JSON costs far more than shuffling it, so a single-partition topic or a few dense files should not
    limit parsing parallelism. Large inputs already have enough partitions and are not shuffled.
    """
    parallelism = source.sparkSession.sparkContext.defaultParallelism
    return (
        source.repartition(parallelism)
        if source.rdd.getNumPartitions() < parallelism
        else source
    )


def hash_repartition(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition `rows` across all shuffle partitions, even if Spark would otherwise coalesce them into one."""
    return rows.repartition(_shuffle_partitions(rows), *keys)


def estimate_task_count(rows: DataFrame, row_count: int | None = None) -> int:
    """Estimate the task count needed to limit each task to about `TASK_ROWS` rows while using every core.

    Without `row_count`, fall back to Spark's size estimate. That can be far too high after a join, so the count
    derived from it is capped at the number of shuffle partitions.
    """
    if row_count is None:
        n_tasks = min(_estimated_bytes(rows) // _TASK_BYTES, _shuffle_partitions(rows))
    else:
        n_tasks = math.ceil(row_count / TASK_ROWS)
    return max(n_tasks, rows.sparkSession.sparkContext.defaultParallelism)


def repartition_by_size(
    rows: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> DataFrame:
    """Repartition `rows` by `keys` using `estimate_task_count`, for steps that hold a partition in memory.

    Adaptive query execution (AQE) sizes tasks by compressed bytes and never exceeds the shuffle partition count.
    """
    return rows.repartition(estimate_task_count(rows, row_count), *keys)


def split_large_partitions(source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition a stored `source` by `keys` if it has fewer partitions than `estimate_task_count` recommends.

    Rebalancing cannot split one task's output for one directory, and a split of dense files holds millions of rows.
    """
    n_tasks = estimate_task_count(source, source.count())
    return (
        source.repartition(n_tasks, *keys)
        if source.rdd.getNumPartitions() < n_tasks
        else source
    )


def repartition_for_write(rows: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Repartition `rows` for a write partitioned by the `levels` columns, to limit the file count per directory.

    Rebalancing splits large output partitions across tasks and coalesces small ones. It would coalesce a small write
    into a single task dominated by file-open overhead, so small writes are hash-partitioned across the cores instead.
    That never splits an output partition, so a write counts as small only if one task could sort all of it.
    """
    if levels and _estimated_bytes(rows) < _SMALL_WRITE_BYTES:
        return rows.repartition(
            rows.sparkSession.sparkContext.defaultParallelism, *levels
        )
    return rows.hint("rebalance", *levels)


def split_hot_keys(
    rows: DataFrame, keys: Sequence[Column | str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` in two: keys guaranteed not to exceed the mean row count per task, and potentially hot keys.

    Triggers one job, which counts rows per hash slot rather than per key. There are always fewer slots above that
    mean than there are tasks, so only that many are collected, following the grand total row.
    """
    n_tasks = _shuffle_partitions(rows)
    slot = F.pmod(F.xxhash64(*keys), F.lit(_SLOTS_PER_TASK * n_tasks))
    slot_sizes = (
        rows.select(slot.alias("slot")).rollup("slot").agg(F.count("*").alias("size"))
    )
    largest = slot_sizes.orderBy(F.desc("size"), F.asc_nulls_first("slot")).take(
        n_tasks
    )
    is_hot = slot.isin(
        [row.slot for row in largest[1:] if row.size > largest[0].size / n_tasks]
    )
    return rows.where(~is_hot), rows.where(is_hot)


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to a lookup `table` with one row per key, keeping the join eligible for AQE skew handling.

    A table that turns out to be small is broadcast. Otherwise AQE splits hot keys, but only if both sides read
    directly from a shuffle, which is not the case for a table just grouped by `keys`. A null-safe join condition
    forces a separate shuffle for it. Null keys still never match.
    """
    aliases = {key: f"_table_{key}" for key in keys}
    lookup = table.dropna(subset=list(keys)).withColumnsRenamed(aliases)
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(lookup, join_condition, how).drop(*aliases.values())


def tile(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> tuple[DataFrame, DataFrame]:
    """Salt both sides with `TILE_COLUMNS` so that each left/right row pair with equal `keys` shares exactly one tile.

    AQE splits a skewed join by input size, so it misses moderately sized keys that produce a huge output because
    they have many rows on both sides. A tile holds up to about `tile_rows` rows per side, provided that each side
    has no duplicate rows.
    """
    hot_keys = _find_hot_keys(left, right, keys, tile_rows)

    def add_tile_columns(rows: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        n_salts, n_replicas = (
            F.greatest(f"{column}s", F.lit(1)) for column in (salt_col, replica_col)
        )
        return lookup_join(rows, hot_keys, keys).select(
            *rows.columns,
            F.pmod(F.xxhash64(*rows.columns), n_salts).alias(salt_col),
            F.explode(F.sequence(F.lit(0).cast("bigint"), n_replicas - 1)).alias(
                replica_col
            ),
        )

    return add_tile_columns(left, *TILE_COLUMNS), add_tile_columns(
        right, *reversed(TILE_COLUMNS)
    )


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Inner join `left` and `right` on `keys`, preserving duplicate rows.

    Triggers one job to find the hot keys. Only those are salted into tiles; all other keys use a regular join.
    """
    keys = list(keys)
    hot_keys = truncate_lineage(
        _find_hot_keys(left, right, keys, tile_rows).select(*keys)
    )
    if hot_keys.isEmpty():
        return left.join(right, keys)
    sides_by_copy_col = {"_left_copy": left, "_right_copy": right}
    hot_sides = [
        truncate_lineage(
            _number_duplicates(lookup_join(rows, hot_keys, keys, "left_semi"), copy_col)
        )
        for copy_col, rows in sides_by_copy_col.items()
    ]
    join_keys = [*keys, *TILE_COLUMNS]
    left_tiles, right_tiles = (
        hash_repartition(rows, *join_keys) for rows in tile(*hot_sides, keys, tile_rows)
    )
    hot_joined = left_tiles.join(right_tiles, join_keys).drop(
        *sides_by_copy_col, *TILE_COLUMNS
    )
    unskewed_left, unskewed_right = (
        lookup_join(rows, hot_keys, keys, "left_anti") for rows in (left, right)
    )
    return unskewed_left.join(unskewed_right, keys).unionByName(hot_joined)


def _find_hot_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int
) -> DataFrame:
    """Return the keys with more than `tile_rows` rows on either side, with the number of tiles each side needs."""
    combined_keys = left.select(*keys, F.lit(True).alias("_left")).union(
        right.select(*keys, F.lit(False))
    )
    return (
        combined_keys.groupBy(*keys)
        .agg(
            F.ceil(F.count_if("_left") / tile_rows).alias("_left_tiles"),
            F.ceil(F.count_if(~F.col("_left")) / tile_rows).alias("_right_tiles"),
        )
        .where(F.greatest("_left_tiles", "_right_tiles") > 1)
    )


def _estimated_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate, floored at the input size since each explode lowers it regardless of output."""
    plan = rows._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    return max(
        plan.stats().sizeInBytes(),
        sum(leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size())),
    )


def _shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _number_duplicates(
    rows: DataFrame, output_col: str, chunk_size: int = 100_000
) -> DataFrame:
    """Number duplicate rows in `output_col` to make them unique. Large groups are regenerated in parallel chunks."""
    chunks = (
        rows.groupBy(*rows.columns)
        .agg(F.count("*").alias("_copies"))
        .withColumn(
            "_first", F.explode(F.expr(f"sequence(1L, _copies, {chunk_size}L)"))
        )
        .repartition(*rows.columns, "_first")
    )
    copy_numbers = F.expr(
        f"sequence(_first, least(_first + {chunk_size - 1}, _copies))"
    )
    return chunks.select(*rows.columns, F.explode(copy_numbers).alias(output_col))
