"""Retention, backfill and compaction jobs. Each is safe to interrupt and rerun."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime, time
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.clock import DAY, Period, date_of, utc_date
from lanewise.operators.merging import union_all
from lanewise.sources.tables import PartitionFilter, Table
from lanewise.specs import FactSpec
from lanewise.warehouse import declared, facts, layers
from lanewise.warehouse.store import Warehouse


class BackfillRejectedError(RuntimeError):
    """Raised when a backfill is not allowed by the spec or would delete facts that cannot be recomputed."""


class SweepResult(NamedTuple):
    """Retention result for one table. `still_on_storage` lists undeleted paths of dropped rows from earlier runs."""

    table: str
    rows_dropped: int = 0
    rows_kept: int = 0
    oldest_day: date | None = None
    still_on_storage: tuple[str, ...] = ()


def sweep(warehouse: Warehouse, now: datetime) -> list[SweepResult]:
    """Drop the date partitions that are past each table's retention as of `now`, leaving the rest untouched.

    Row counts come from Parquet footers, in a single job for all tables. Expired partitions are physically deleted
    only if this run wrote them; the paths of the others are reported in the result.
    """
    today = date_of(now)
    tables = [
        table
        for table in map(warehouse.table, warehouse.table_names())
        if table.spec.retention
    ]
    last_expired_dates, flagged_dfs = {}, []
    for table in tables:
        dates = table.dates()
        expired_dates = [
            day for day in dates if not table.spec.retention.keeps(day, today)
        ]
        if expired_dates:
            last_expired_dates[table] = expired_dates[-1]
        if dates:
            is_retained = (
                F.col("dt") > F.lit(expired_dates[-1]) if expired_dates else F.lit(True)
            )
            flagged_dfs.append(
                table.scan().select(
                    F.lit(table.spec.name).alias("table"),
                    "dt",
                    is_retained.alias("kept"),
                )
            )
    results = {table.spec.name: SweepResult(table.spec.name) for table in tables}
    if flagged_dfs:
        totals_df = (
            union_all(flagged_dfs)
            .groupBy("table")
            .agg(
                F.count_if(~F.col("kept")),
                F.count_if("kept"),
                F.min(F.when(F.col("kept"), F.col("dt"))),
            )
        )
        results |= {row.table: SweepResult(*row) for row in totals_df.collect()}
    for table, day in last_expired_dates.items():
        name = table.spec.name
        results[name] = results[name]._replace(
            still_on_storage=tuple(table.drop(PartitionFilter(end=day)))
        )
    return list(results.values())


def backfill(
    warehouse: Warehouse,
    spec: FactSpec,
    tables: Mapping[str, DataFrame],
    now: datetime,
    window: tuple[date, date] | None = None,
) -> Table:
    """Recompute a declared fact from `tables`, either in full or for the inclusive date range `window`.

    Keys and dates that no longer have rows are removed; dates outside the window are not rewritten. Facts are retained
    longer than parsed events, so the backfill is rejected if the range to overwrite starts before the parsed retention
    cutoff as of `now`. Stop the streams that write to the fact first, unless the window is in the past.
    """
    if not spec.backfill_allowed:
        raise BackfillRejectedError(f"the spec of {spec.name} does not allow backfill")
    if window and (window[0] > window[1] or not spec.split_by_date):
        raise BackfillRejectedError(
            f"{spec.name} has no dates from {window[0]} through {window[1]} to replace"
        )
    _validate_input_retention(
        spec.name,
        window[0] if window else _get_oldest_stored_date(warehouse, spec),
        now,
    )
    return declared.store_fact(
        warehouse,
        spec,
        tables,
        window and _date_range_to_period(*window),
        PartitionFilter(*window or ()),
    )


def backfill_modules(
    warehouse: Warehouse, now: datetime, start: date, end: date
) -> None:
    """Recompute every fact module from `start` through `end`, using the lanes that currently enable it.

    Use this to populate a module that was enabled late, or to refresh facts after events have been reparsed.
    The rules of `backfill` apply, and no table is modified if any fails validation.
    """
    dfs_by_spec = facts.recompute_modules(warehouse, _date_range_to_period(start, end))
    partition_filter = PartitionFilter(start, end)
    for spec in dfs_by_spec:
        if start > end or not spec.dated_by:
            raise BackfillRejectedError(
                f"{spec.name} has no dates from {start} through {end} to replace"
            )
        _validate_input_retention(spec.name, start, now)
    warehouse.replace_all(dfs_by_spec, partition_filter)


def compact(
    warehouse: Warehouse,
    table_names: Sequence[str] = (),
    start: date | None = None,
    end: date | None = None,
) -> None:
    """Compact small files for the dates from `start` through `end` in `table_names` (default: all tables)."""
    for table in map(warehouse.table, table_names or warehouse.table_names()):
        table.compact(start, end)


def _get_oldest_stored_date(warehouse: Warehouse, spec: FactSpec) -> date | None:
    if spec.name not in warehouse.table_names():
        return None
    table = warehouse.table(spec.name)
    if table.spec.dated_by:
        return min(table.dates(), default=None)
    return table.read().agg(utc_date(F.min(table.spec.struct.names[0]))).first()[0]


def _date_range_to_period(start: date, end: date) -> Period:
    return datetime.combine(start, time()), datetime.combine(end, time()) + DAY


def _validate_input_retention(
    fact_name: str, start: date | None, now: datetime
) -> None:
    if start and not layers.PARSED_RETENTION.keeps(start, date_of(now)):
        raise BackfillRejectedError(
            f"the parsed input of {fact_name} has expired for {start}"
        )
