"""Enrichment plans that run separately from ingest: surprisal, entropy, anomalies and message embeddings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lanewise.operators import embeddings, series, surprisal
from lanewise.plans.inputs import NOW, events
from lanewise.sources.datasets import read_table
from lanewise.warehouse import Warehouse, enrichment, layers


def surprisal_refresh(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Score the last 24 hours of events, upsert into a copy of the scores table, and return that table."""
    warehouse = Warehouse.scratch(spark)
    warehouse.table(layers.SCORES).append(
        read_table(spark, data_dir, "surprisal_scores")
    )
    return enrichment.refresh_scores(warehouse, events(spark, data_dir), now)


def event_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the entropy of the event distribution per namespace and hour."""
    return surprisal.event_entropy(events(spark, data_dir))


def rate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag spikes and drops in each namespace's hourly count against its trailing 24-hour baseline."""
    return series.rate_anomalies(events(spark, data_dir))


def embed_event_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store an embedding for each distinct event message."""
    return enrichment.refresh_message_vectors(
        Warehouse.scratch(spark), events(spark, data_dir)
    )


def link_incident_messages(
    spark: SparkSession, data_dir: str, lane: str = "desk_incidents"
) -> DataFrame:
    """Match each distinct incident text to the most similar message (log, alert, etc.) from another source."""
    return embeddings.link_across_sources(embed_event_messages(spark, data_dir), lane)
