"""Hierarchical token budget allocation over a tree of sources, such as domain, language, source.

Each node splits its budget among its children by weight. Budget that exceeds a child's capacity is redistributed to
its siblings first, and to an ancestor's siblings only when the whole subtree is saturated. The tree is stored as a
DataFrame and processed level by level, so it scales to one leaf per site of a crawl.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.llm.ordering import with_exclusive_prefix_sum
from lanewise.llm.staging import staged
from lanewise.operators.skew import lookup_join

_WEIGHT_DIGITS = 9

Path = tuple[str | None, ...]


@dataclass(frozen=True)
class Mixture:
    """Configuration of the target data mixture.

    `levels` lists the hierarchy columns, top level first. `weights` maps each level's values to their weights relative
    to their siblings, and `overrides` sets the weights of individual nodes by path. The default weight is 1. Weights
    are rounded up at the ninth digit of the largest weight. The budget is `total_tokens` if set, otherwise the
    fraction `share` of the corpus's tokens. No leaf is read more than `max_epochs` times.
    """

    levels: Sequence[str] = ("domain", "lang", "source")
    weights: Mapping[str, Mapping[str | None, float]] = field(default_factory=dict)
    overrides: Mapping[Path, float] = field(default_factory=dict)
    total_tokens: int | None = None
    share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(
                *self._stated_weights(),
                self.total_tokens or 0,
                self.share,
                self.max_epochs,
            )
            < 0
        ):
            raise ValueError("weights, budget and epochs cannot be negative")
        if not self.levels or set(self.weights) - set(self.levels):
            raise ValueError(
                f"weights are given for {sorted(self.weights)}, but the levels are {list(self.levels)}"
            )

    def weight(self, path_col: str, depth: int) -> Column:
        """Return the integer-scaled weight of the node at the 1-based `depth` of the array column `path_col`."""
        scale = Decimal(10) ** (
            _WEIGHT_DIGITS - math.ceil(math.log10(max([1, *self._stated_weights()])))
        )

        def scale_weight(weight: float) -> Column:
            return F.lit(math.ceil(Decimal(str(weight)) * scale)).cast("long")

        def lookup_weight(weights: Mapping[Path, float], key: Column) -> Column:
            entries = (
                (F.lit(list(node)).cast("array<string>"), scale_weight(weight))
                for node, weight in weights.items()
            )
            weight_map = F.create_map(*(item for entry in entries for item in entry))
            return F.try_element_at(weight_map.cast("map<array<string>, long>"), key)

        by_value = {
            (value,): weight
            for value, weight in self.weights.get(self.levels[depth - 1], {}).items()
        }
        override = lookup_weight(self.overrides, F.slice(path_col, 1, depth))
        level_weight = lookup_weight(by_value, F.slice(path_col, depth, 1))
        return F.coalesce(override, level_weight, scale_weight(1))

    def _stated_weights(self) -> list[float]:
        return [
            weight
            for weight_map in (*self.weights.values(), self.overrides)
            for weight in weight_map.values()
        ]


def compute_leaf_budgets(leaf_tokens: DataFrame, mixture: Mixture) -> DataFrame:
    """Add a `budget` column to `leaf_tokens`, which holds each `leaf` path and its available `tokens`.

    The budgets sum exactly to the mixture's budget if the tree has enough capacity. `leaf_tokens` is read once per
    level.
    """
    total_budget = mixture.total_tokens
    if total_budget is None:
        total_budget = int(
            (leaf_tokens.agg(F.sum("tokens")).first()[0] or 0)
            * Decimal(str(mixture.share))
        )
    depths = range(1, len(mixture.levels) + 1)
    eligible_leaves = leaf_tokens.where(
        F.array_min(F.array(*(mixture.weight("leaf", depth) for depth in depths))) > 0
    )
    capacity = (
        F.sum(F.floor(F.col("tokens") * F.lit(Decimal(str(mixture.max_epochs)))))
        .cast("long")
        .alias("capacity")
    )

    budgets = None
    for depth in depths:
        nodes = eligible_leaves.groupBy(F.slice("leaf", 1, depth).alias("node")).agg(
            capacity
        )
        nodes = nodes.withColumns(
            {
                "parent": F.slice("node", 1, depth - 1),
                "weight": mixture.weight("node", depth),
            }
        )
        if budgets is None:
            nodes = nodes.withColumn("to_share", F.lit(total_budget).cast("long"))
        else:
            nodes = lookup_join(
                nodes, budgets.toDF("parent", "to_share"), ["parent"], "inner"
            )
        budgets = allocate_budgets(nodes)
    return leaf_tokens.join(budgets.toDF("leaf", "budget"), "leaf", "left").fillna(
        0, ["budget"]
    )


def allocate_budgets(nodes: DataFrame) -> DataFrame:
    """Split each `parent`'s budget (`to_share`) by water-filling, and return each `node` with its `budget`.

    A saturated node gets its full `capacity`. Its siblings split the remainder in proportion to their positive
    `weight`, each accurate to within one token.
    """
    nodes = staged(
        lookup_join(
            nodes, _compute_remaining_budget(nodes), ["parent"], "inner"
        ).withColumn("turn", F.xxhash64("node"))
    )
    saturated = _is_saturated(F.col("tokens_left"), F.col("weight_left"))
    prefix_sums = with_exclusive_prefix_sum(
        nodes,
        "parent",
        ["turn", "node"],
        F.when(saturated, 0).otherwise(F.col("weight")),
        "before",
    )

    def weight_to_tokens(weight: Column) -> Column:
        return F.call_function(
            "div", _widen_precision(F.col("tokens_left")) * weight, F.col("weight_left")
        )

    # Round the cumulative sum instead of each allocation so that no tokens are lost to rounding.
    allocation = weight_to_tokens(F.col("before") + F.col("weight")) - weight_to_tokens(
        F.col("before")
    )
    return prefix_sums.select(
        "node",
        F.when(saturated, F.col("capacity")).otherwise(allocation).alias("budget"),
    )


def _compute_remaining_budget(nodes: DataFrame) -> DataFrame:
    """Return each parent's `tokens_left` and `weight_left` after allocating to its saturated children.

    Children with equal capacity and weight are aggregated into one row before sorting. Capacities that sum to n tokens
    have at most sqrt(2n) + 1 distinct values, regardless of the number of children.
    """
    grouped = nodes.groupBy("parent", "to_share", "capacity", "weight")
    grouped = grouped.agg(
        F.sum("capacity").alias("capacities"), F.sum("weight").alias("weights")
    )
    parent_window = Window.partitionBy("parent")
    ratio_window = parent_window.orderBy(
        F.col("capacity").cast("decimal(38,19)") / F.col("weight"), "weight"
    )
    cumulative_window = ratio_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    tokens_after = F.col("to_share") - F.sum("capacities").over(cumulative_window)
    weight_after = F.sum("weights").over(parent_window) - F.sum("weights").over(
        cumulative_window
    )
    flagged = grouped.withColumn("short", _is_saturated(tokens_after, weight_after))
    saturated = F.col("short")
    return flagged.groupBy("parent").agg(
        (
            F.max("to_share")
            - F.sum(F.when(saturated, F.col("capacities")).otherwise(0))
        ).alias("tokens_left"),
        F.sum(F.when(saturated, 0).otherwise(F.col("weights"))).alias("weight_left"),
    )


def _is_saturated(tokens: Column, weight: Column) -> Column:
    """Return whether a node reaches its capacity at an allocation rate of `tokens` per `weight`."""
    return _widen_precision(F.col("capacity")) * weight <= _widen_precision(
        tokens
    ) * F.col("weight")


def _widen_precision(value: Column) -> Column:
    """Cast a long to decimal so that multiplying it by another long is exact."""
    return value.cast("decimal(19,0)")
