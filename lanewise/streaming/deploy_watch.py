"""Streaming correlation of incidents with preceding deploys of the same service.

A stream-stream join would have to drop rows older than a watermark. Each side is stored as a minute-grain fact table
instead, so either side can arrive first and arbitrarily late.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lanewise.functions.clock import bucket_number, bucket_start, date_of
from lanewise.operators.filters import get_time_bounds
from lanewise.operators.incidents import (
    CORRELATION_WINDOW,
    deploy_incident_minutes,
    count_by_service_minute,
)
from lanewise.operators.merging import merge_additive
from lanewise.session import cached
from lanewise.sources.tables import Batch, PartitionFilter, TableSpec
from lanewise.streaming import runner
from lanewise.warehouse import Warehouse, layers


def update(warehouse: Warehouse, events: DataFrame, batch: Batch | None = None) -> None:
    """Append counts of new deploys and incidents, and recompute the affected deploy-incident minute pairs."""
    with cached(count_by_service_minute(events, "deploy")) as deploys, cached(
        count_by_service_minute(events, "incident")
    ) as incidents:
        bucket = bucket_number("t_min", CORRELATION_WINDOW)
        nearby_buckets = F.explode(F.sequence(bucket - 1, bucket + 1))
        affected = deploys.union(incidents).select(
            "service", nearby_buckets.alias("block")
        )
        if not (
            bounds := get_time_bounds(
                affected.select(
                    bucket_start(F.col("block"), CORRELATION_WINDOW).alias("start")
                ),
                "start",
            )
        ):
            return
        warehouse.append_all(
            {layers.DEPLOYS: deploys, layers.INCIDENTS: incidents}, batch
        )

        def read_affected_minutes(spec: TableSpec) -> DataFrame:
            stored = (
                warehouse.table(spec)
                .scan(PartitionFilter(*map(date_of, bounds)))
                .withColumn("block", bucket)
            )
            matched = stored.join(
                affected.distinct(), ["service", "block"], "left_semi"
            )
            return merge_additive(
                matched.select("t_min", "service", "c"), ["t_min", "service"]
            )

        pairs = deploy_incident_minutes(
            read_affected_minutes(layers.DEPLOYS),
            read_affected_minutes(layers.INCIDENTS),
        )
        warehouse.table(layers.DEPLOY_INCIDENTS).append(pairs, batch)


def start_deploy_watch(
    warehouse: Warehouse, events: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Start a query that incrementally updates the deploy-incident table from a stream of parsed `events`."""
    return runner.start(
        warehouse, "deploy_watch", events, partial(update, warehouse), every
    )
