"""Enrich incoming events with rarity scores, computed over a rolling 24-hour window and refreshed on the hour."""

from __future__ import annotations

import uuid
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lanewise.functions.clock import (
    HOUR,
    bucket_number,
    datetime_to_bucket,
    date_of,
    floor_to_bucket,
    bucket_to_datetime,
)
from lanewise.operators import surprisal
from lanewise.operators.filters import get_time_bounds
from lanewise.operators.skew import repartition_for_write, lookup_join
from lanewise.session import cached, setting
from lanewise.sources.datasets import stream_folder
from lanewise.sources.files import Folder
from lanewise.sources.tables import Batch, PartitionFilter
from lanewise.streaming import runner
from lanewise.warehouse import Warehouse, layers

MAX_BATCH_SPAN = timedelta(days=14)
MAX_BATCH_ROWS = 500_000_000

# Without this setting, a cached result uses one task per shuffle partition regardless of its size.
_ADAPTIVE_CACHE = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def score_batch(
    warehouse: Warehouse, events: DataFrame, batch: Batch | None = None
) -> None:
    """Compute pending hourly scores up to the latest arrival in `events`, and store each event with its hour's score.

    Each hour is scored once, from the events that arrived before it, and never updated. If batches are in arrival
    order, results do not depend on batch boundaries. An out-of-order event gets the score of its own arrival hour.
    """
    evidence = warehouse.table(layers.SCORE_EVIDENCE)
    history = warehouse.table(layers.SCORE_HISTORY)
    # Each pass over a micro-batch rereads all of its columns, so derive the arrival hours from the cached counts.
    with setting(events.sparkSession, _ADAPTIVE_CACHE, "true"), cached(
        surprisal.count_by_refresh_range(events)
    ) as counts:
        if not (arrival_bounds := get_time_bounds(counts, "t_hour")):
            return
        evidence.append(counts.where(F.col("last_hour").isNotNull()), batch)

    start_hour, end_hour = (datetime_to_bucket(bound, HOUR) for bound in arrival_bounds)
    if scored_dates := history.dates():
        _, last_refresh = get_time_bounds(
            history.read(PartitionFilter(start=scored_dates[-1])), "asof_ts"
        )
        start_hour = datetime_to_bucket(last_refresh, HOUR) + 1
    if start_hour <= end_hour:
        unexpired_counts = evidence.scan(
            PartitionFilter(start=date_of(bucket_to_datetime(start_hour, HOUR)))
        )
        history.append(
            surprisal.hourly_scores(unexpired_counts, start_hour, end_hour), batch
        )

    scores = history.read(PartitionFilter(*map(date_of, arrival_bounds)))
    events_with_hour = events.withColumn("asof_ts", floor_to_bucket("ts_ingest", HOUR))
    scored = surprisal.attach_scores(
        events_with_hour, scores, on=["asof_ts", *surprisal.KIND_KEYS]
    )
    warehouse.table(layers.SCORED_EVENTS).append(scored, batch)


def start_scoring(
    warehouse: Warehouse, events: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Score a stream of parsed `events`, which must be in arrival order, resuming from the last checkpoint."""
    return runner.start(
        warehouse, "scoring", events, partial(score_batch, warehouse), every
    )


def score_backlog(
    warehouse: Warehouse,
    events: DataFrame,
    max_span: timedelta = MAX_BATCH_SPAN,
    max_rows: int = MAX_BATCH_ROWS,
) -> None:
    """Replay stored `events` through the scoring stream in arrival order, regardless of file order.

    Events are staged once in partitions of whole arrival hours. Each covers at most `max_span`, holds at most
    `max_rows` plus one hour of rows, and runs as one micro-batch, so a failure only requires redoing that batch.
    Call again to resume after an interruption.
    """
    folder = Folder(warehouse.spark, warehouse.path("scoring_backlog"))
    if not folder.exists("waiting"):
        staging_dir = f"draft-{uuid.uuid4().hex}"
        batched_events = repartition_for_write(
            _assign_replay_batches(events, max_span, max_rows), ["delivery"]
        )
        batched_events.write.partitionBy("delivery").parquet(
            folder.reserve(staging_dir)
        )
        folder.move_all({staging_dir: "waiting"})

    def score_available_batches() -> None:
        stream = stream_folder(warehouse.spark, folder.path("due/*"), "parsed_events")
        start_scoring(warehouse, stream).awaitTermination()

    if folder.exists("due"):
        score_available_batches()
    for batch_id in sorted(
        int(path.rpartition("=")[2]) for path in folder.glob("waiting/delivery=*")
    ):
        folder.move_all({f"waiting/delivery={batch_id}": f"due/{batch_id}"})
        score_available_batches()


def _assign_replay_batches(
    events: DataFrame, max_span: timedelta, max_rows: int
) -> DataFrame:
    """Add `delivery`, a replay batch ID that increases with the arrival hour.

    The window functions run over one row per hour, never over individual events.
    """
    events_with_hour = events.withColumn("hour", bucket_number("ts_ingest", HOUR))
    running_count = F.sum("count").over(Window.partitionBy("span").orderBy("hour"))
    counts = (
        events_with_hour.groupBy("hour")
        .count()
        .withColumn("span", F.floor(F.col("hour") / max(max_span // HOUR, 1)))
    )
    counts = counts.withColumn("fill", F.ceil(running_count / max_rows))
    batch_ids = counts.select(
        "hour", F.min("hour").over(Window.partitionBy("span", "fill")).alias("delivery")
    )
    return lookup_join(events_with_hour, batch_ids, ["hour"], "inner").drop("hour")
