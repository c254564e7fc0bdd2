"""Export warehouse layers as sorted CSV snapshots and compare layers against them."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lanewise.functions.text import fill_null_strings
from lanewise.operators.merging import diff_rows
from lanewise.operators.skew import estimate_task_count
from lanewise.session import truncate_lineage
from lanewise.sources.csv_files import read_csv, write_csv
from lanewise.warehouse import layers
from lanewise.warehouse.store import Warehouse

log = logging.getLogger(__name__)

DEFAULT_FACT_COLUMNS = ("t_min", "c")


class SnapshotComparison(NamedTuple):
    """Whether a DataFrame matches its snapshot, along with any 'missing' and 'extra' rows."""

    matches: bool
    differences: DataFrame


def parsed_rows(parsed: DataFrame, ordered: bool = True) -> DataFrame:
    """Select the snapshot columns of parsed events, which are independent of ingestion time.

    If `ordered`, sort by event time and ID, scaling range partitions with the row count. Comparisons need no sort.
    """
    snapshot_df = parsed.select(
        "ts_event",
        *fill_null_strings(
            "source", "event_type", "ns", "event_id", "severity", "op", "status"
        ),
    )
    if not ordered:
        return snapshot_df
    sort_keys = ("ts_event", "event_id")
    return snapshot_df.repartitionByRange(
        estimate_task_count(snapshot_df, snapshot_df.count()), *sort_keys
    ).sortWithinPartitions(*sort_keys)


def fact_rows(
    warehouse: Warehouse,
    table: str = layers.COUNTS.name,
    columns: Sequence[str] = DEFAULT_FACT_COLUMNS,
) -> DataFrame:
    """Select `columns` from a stored table or view for a snapshot, sorted by the first column."""
    catalog = warehouse.catalog()
    if table not in catalog:
        raise ValueError(f"unknown table {table!r}")
    return catalog[table].select(*columns).orderBy(columns[0])


def export_snapshot(
    warehouse: Warehouse, name: str, rows: DataFrame | str
) -> DataFrame:
    """Write `rows`, a DataFrame or SELECT query, as the snapshot `name` and read it back.

    Overwrites any existing snapshot with that name. Spark range-partitions when sorting, so sorted rows are written
    in parallel. The row count is recorded during the write, which saves each comparison a scan of the files.
    """
    output = warehouse.output("snapshots", name)
    if isinstance(rows, str):
        rows = warehouse.catalog().select(rows)
    observation = Observation()
    observed_df = rows.observe(observation, F.count("*").alias("rows"))
    return read_csv(
        warehouse.spark,
        output.replace(partial(write_csv, observed_df), lambda: observation.get),
        rows.schema,
    )


def compare(warehouse: Warehouse, name: str, rows: DataFrame) -> SnapshotComparison:
    """Compare `rows` with the snapshot `name` as multisets, ignoring row order but counting duplicates."""
    output = warehouse.output("snapshots", name)
    snapshot_df = read_csv(warehouse.spark, output.path(), rows.schema)
    diff_df = truncate_lineage(diff_rows(rows, snapshot_df, output.detail("rows")))
    matches = diff_df.isEmpty()
    log.info("the rows %s the snapshot %s", "match" if matches else "differ from", name)
    return SnapshotComparison(matches, diff_df)
