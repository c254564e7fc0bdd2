"""Union, merge and diff DataFrames. Merges use map-side aggregation, which limits the cost of hot keys."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.operators.skew import repartition_by_size

_MERGE_FUNCTIONS = {"sum": F.sum, "min": F.min, "max": F.max}


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def merge_partials(partials: DataFrame, measures: Mapping[str, str]) -> DataFrame:
    """Aggregate each column in `measures` with its function ('sum', 'min' or 'max'), grouping by all other columns."""
    keys = [column for column in partials.columns if column not in measures]
    agg_exprs = [
        _MERGE_FUNCTIONS[function](column).alias(column)
        for column, function in measures.items()
    ]
    return partials.groupBy(*keys).agg(*agg_exprs).select(*partials.columns)


def merge_additive(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by `keys` and sum all other columns."""
    return merge_partials(
        partials, {column: "sum" for column in partials.columns if column not in keys}
    )


def merge_latest(
    versions: DataFrame,
    keys: Sequence[str],
    newest_by: Sequence[str],
    sum_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the latest row per key, ordered by `newest_by`, with the remaining columns as tiebreakers in order.

    `sum_columns` are summed across all versions of the key instead of being taken from the latest row.
    """
    tiebreakers = [
        column
        for column in versions.columns
        if column not in (*keys, *newest_by, *sum_columns)
    ]
    latest = versions.groupBy(*keys).agg(
        F.max(F.struct(*newest_by, *tiebreakers)).alias("newest"),
        *(F.sum(column).alias(column) for column in sum_columns),
    )
    return latest.select(*keys, *sum_columns, "newest.*").select(*versions.columns)


def diff_rows(
    actual: DataFrame, expected: DataFrame, expected_count: int | None = None
) -> DataFrame:
    """Return the distinct rows whose counts differ: `side` is 'extra' or 'missing', and `copies` is the difference.

    Full-row duplicates are rare, so map-side aggregation would only hold each input split in memory. Instead, the rows
    are counted and repartitioned based on that count. Passing `expected_count` avoids counting `expected`;
    it only affects partition sizing.
    """
    signed_rows = actual.withColumn("_surplus", F.lit(1)).unionByName(
        expected.withColumn("_surplus", F.lit(-1))
    )
    row_count = (
        signed_rows.count()
        if expected_count is None
        else actual.count() + expected_count
    )
    count_diff = F.col("_surplus")
    return (
        merge_additive(
            repartition_by_size(signed_rows, actual.columns, row_count), actual.columns
        )
        .where(count_diff != 0)
        .select(
            *actual.columns,
            F.when(count_diff > 0, "extra").otherwise("missing").alias("side"),
            F.abs(count_diff).alias("copies"),
        )
    )
