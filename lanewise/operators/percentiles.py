"""Exact percentiles from histograms of integer values.

Percentile p of n sorted values is the value at 0-based position floor(p * n / 100), so it is always an observed
value. Histograms are additive, so percentiles can be rolled up or updated without the original rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BAND_BITS = 20


def histogram(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Count the occurrences (`n`) of each non-null value in `value_column` per key."""
    return (
        df.where(F.col(value_column).isNotNull())
        .groupBy(*keys, value_column)
        .agg(F.count("*").alias("n"))
    )


def percentiles(
    counts: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percents_by_name: Mapping[str, int],
    narrow: bool = False,
) -> DataFrame:
    """Compute the value count `n` and one percentile column per entry in `percents_by_name` for each histogram key.

    Set `narrow` only if every key's histogram can be sorted in one task, as with capped lags; it saves three shuffles.
    """
    agg_exprs = [
        _value_at(value_column, F.expr(f"_total * {percent} div 100")).alias(name)
        for name, percent in percents_by_name.items()
    ]
    cumulative = (
        _with_cumulative_counts(counts, keys, value_column)
        if narrow
        else _with_cumulative_counts_by_band(counts, keys, value_column)
    )
    return cumulative.groupBy(*keys).agg(F.max("_total").alias("n"), *agg_exprs)


def median(counts: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Compute `n` and `median` for each histogram key, averaging the two middle values if `n` is even."""
    middle_sum = _value_at(value_column, F.expr("(_total - 1) div 2")) + _value_at(
        value_column, F.expr("_total div 2")
    )
    cumulative = _with_cumulative_counts_by_band(counts, keys, value_column)
    return cumulative.groupBy(*keys).agg(
        F.max("_total").alias("n"), (middle_sum / 2).alias("median")
    )


def _value_at(value_column: str, position: Column) -> Column:
    return F.min(F.when(F.col("_up_to") > position, F.col(value_column)))


def _with_cumulative_counts(
    counts: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Add each key's total count (`_total`) and its cumulative count through the current row (`_up_to`)."""
    window = Window.partitionBy(*keys).orderBy(value_column)
    return counts.select(
        "*",
        F.sum("n")
        .over(window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("_up_to"),
        F.sum("n")
        .over(window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        .alias("_total"),
    )


def _with_cumulative_counts_by_band(
    counts: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Like `_with_cumulative_counts`, but partitions each key by value range (band) to bound the size of each sort.

    Each band gets a sentinel row with a null value that holds the count of all lower bands and the key's total.
    """
    banded = counts.select(
        *keys, value_column, "n", F.shiftright(value_column, _BAND_BITS).alias("_band")
    )
    band_sizes = banded.groupBy(*keys, "_band").agg(F.sum("n").alias("n"))
    band_offsets = _with_cumulative_counts(band_sizes, keys, "_band").select(
        *keys, "_band", "_total", F.expr("_up_to - n").alias("n")
    )
    running_window = (
        Window.partitionBy(*keys, "_band")
        .orderBy(value_column)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return banded.unionByName(band_offsets, allowMissingColumns=True).select(
        *keys,
        value_column,
        F.sum("n").over(running_window).alias("_up_to"),
        F.max("_total").over(running_window).alias("_total"),
    )
