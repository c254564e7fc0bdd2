"""Run data quality gates on the warehouse layers and publish only the data that passes."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.clock import DAY, as_utc, date_of, utc_date
from lanewise.lanes import create_lanes_df
from lanewise.operators import quality, rollups
from lanewise.operators.skew import lookup_join
from lanewise.session import cached
from lanewise.sources.tables import ALL_PARTITIONS, PartitionFilter
from lanewise.warehouse import layers
from lanewise.warehouse.store import Warehouse

log = logging.getLogger(__name__)


def run_gates(warehouse: Warehouse, now: datetime) -> dict[str, DataFrame]:
    """Return each gate's report by name, covering the last two weeks of counts and the last day of ingested events."""
    enabled_lanes = [
        lane.name for lane in warehouse.lanes() if "events_minute" in lane.facts
    ]
    lanes_df = create_lanes_df(warehouse.spark, enabled_lanes)
    counts = warehouse.table(layers.COUNTS).read(
        PartitionFilter(start=date_of(as_utc(now) - 2 * quality.WEEK))
    )
    events = warehouse.events(arrived_since=as_utc(now) - DAY)
    cardinality_limits = dict.fromkeys(
        quality.REQUIRED_DIMENSIONS, quality.MAX_CARDINALITY
    )
    return {
        "ingest_counts": quality.check_ingest_counts(
            events.where(F.col("source").isin(enabled_lanes)), counts, now
        ),
        "non_empty": quality.check_non_empty(counts, lanes_df, now),
        "dim_hygiene": quality.check_blank_dimensions(counts),
        "cardinality": quality.check_cardinality(counts, cardinality_limits),
        "drift": quality.check_drift(counts, now),
        "latency": quality.check_latency(rollups.latency_minute(events, cap_ms=None)),
        "lateness": quality.check_lateness(events),
        "resends": quality.check_duplicates(events),
    }


def publish_gated(
    warehouse: Warehouse,
    counts: DataFrame,
    lanes: Sequence[str],
    partitions: PartitionFilter = ALL_PARTITIONS,
) -> DataFrame:
    """Publish the counts for each lane and day that passes the gates, quarantine the rest, and return the report.

    `counts` must be the complete rollup for `partitions`; other partitions are left unchanged. The report's
    `published_events` is read back from the published table.
    """
    keys = ["lane", "day"]
    with cached(counts), cached(quality.check_lane_days(counts, lanes)) as results:
        log.info("%d lane days are held back", results.where(~F.col("passed")).count())
        counts_with_day = counts.withColumn("day", utc_date("t_min"))
        passing = results.where("passed")
        join_types = {
            layers.COUNTS_PUBLISHED: "left_semi",
            layers.COUNTS_HELD: "left_anti",
        }
        warehouse.replace_all(
            {
                spec: lookup_join(counts_with_day, passing, keys, how)
                for spec, how in join_types.items()
            },
            partitions,
        )
        published = (
            warehouse.table(layers.COUNTS_PUBLISHED)
            .scan(partitions)
            .withColumnRenamed("dt", "day")
        )
        published_totals = published.groupBy(*keys).agg(
            F.sum("c").alias("published_events")
        )
        report = (
            results.withColumnRenamed("passed", "published")
            .join(published_totals, keys, "left")
            .fillna(0)
        )
        return (
            warehouse.table(layers.GATE_REPORT)
            .replace(report, partitions)
            .read(partitions)
        )
