"""Row filters on time and on declared rules."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.functions.clock import (
    MINUTE,
    as_utc,
    bucket_number,
    date_of,
    timestamp_lit,
    bucket_to_datetime,
)

_DATE_SOURCE_METADATA_KEY = "date_of"


def tag_date_partition(day: Column, name: str, column: str) -> Column:
    """`day` under `name`, marked as the UTC date of `column`. The time filters then prune its folders."""
    return day.alias(name, metadata={_DATE_SOURCE_METADATA_KEY: column})


def date_columns(rows: DataFrame) -> dict[str, str]:
    """The columns of `rows` that `as_date_of` has marked, each with the column that it is the date of."""
    return {
        column.name: column.metadata[_DATE_SOURCE_METADATA_KEY]
        for column in rows.schema
        if _DATE_SOURCE_METADATA_KEY in column.metadata
    }


def filter_time_range(
    rows: DataFrame, column: str, start: datetime, end: datetime
) -> DataFrame:
    """The rows from `start` to `end`, both included."""
    return _prune_date_partitions(rows, column, start, end).where(
        F.col(column).between(timestamp_lit(start), timestamp_lit(end))
    )


def filter_half_open_range(
    rows: DataFrame, column: str, start: datetime, end: datetime
) -> DataFrame:
    """The rows from `start` up to, but not including, `end`."""
    dated = _prune_date_partitions(rows, column, start, end - timedelta.resolution)
    return dated.where(
        (F.col(column) >= timestamp_lit(start)) & (F.col(column) < timestamp_lit(end))
    )


def filter_lookback(
    rows: DataFrame, column: str, span: timedelta, now: datetime
) -> DataFrame:
    """The rows of the last `span`. There is no upper bound, so rows after `now` stay."""
    start = as_utc(now) - span
    return _prune_date_partitions(rows, column, start).where(
        F.col(column) >= timestamp_lit(start)
    )


def get_time_bounds(rows: DataFrame, column: str) -> tuple[datetime, datetime] | None:
    """The first and the last minute that `rows` touch, or None if there are no rows. Runs a job."""
    first, last = rows.agg(
        bucket_number(F.min(column), MINUTE), bucket_number(F.max(column), MINUTE)
    ).first()
    return (
        None
        if first is None
        else (bucket_to_datetime(first, MINUTE), bucket_to_datetime(last, MINUTE))
    )


def apply_rules(
    rows: DataFrame, include: Iterable[str] = (), exclude: Iterable[str] = ()
) -> DataFrame:
    """The rows for which every `include` condition holds and no `exclude` one does. Null does not hold."""
    for rule in include:
        rows = rows.where(rule)
    for rule in exclude:
        rows = rows.where(~F.expr(rule).eqNullSafe(True))
    return rows


def _prune_date_partitions(
    rows: DataFrame, column: str, start: datetime, end: datetime | None = None
) -> DataFrame:
    """Narrow a stored table to the folders that can hold these times. Only the date of `column` itself is used."""
    for name, dated in date_columns(rows).items():
        if dated == column:
            rows = rows.where(F.col(name) >= date_of(start))
            rows = rows.where(F.col(name) <= date_of(end)) if end else rows
    return rows
