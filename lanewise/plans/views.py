"""Views over parsed events, their shared dimensions, and ad hoc SQL queries against them."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.operators import dimensions, entities, views
from lanewise.plans.inputs import events, read_repartitioned_events
from lanewise.sources.datasets import read_table
from lanewise.warehouse.catalog import Catalog

SECRET_SETTING = "spark.lanewise.pseudonym.secret"
SENSITIVE_LANES = ("chat_comments", "cloud_audit")

NAMESPACE_ACTIVITY = """
    SELECT lane, ns, sum(events) AS events, sum(alerts) AS alerts, sum(changes) AS changes
    FROM (
        SELECT lane, ns, c AS events, 0 AS alerts, 0 AS changes FROM vw_events_rate_minute
        UNION ALL SELECT source, ns, 0, 1, 0 FROM vw_alerts
        UNION ALL SELECT source, ns, 0, 0, 1 FROM vw_changes
    )
    GROUP BY lane, ns
    HAVING sum(events) >= :min_events
"""


def vw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stable event view across all lanes."""
    return views.events(events(spark, data_dir))


def vw_alerts(
    spark: SparkSession,
    data_dir: str,
    monitors: Collection[str] = views.MONITOR_SOURCES,
) -> DataFrame:
    """Return alerts and incidents, plus high-severity events from the `monitors` sources."""
    return views.alerts(events(spark, data_dir), monitors)


def vw_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return database changes, commits and deploys, with the commit and ticket each one references."""
    return views.changes(events(spark, data_dir))


def vw_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return comment events with the ticket referenced in their text."""
    return views.comments(events(spark, data_dir))


def vw_events_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each event with the latest stored surprisal score for its event kind."""
    return views.events_enriched(
        events(spark, data_dir), read_table(spark, data_dir, "surprisal_scores")
    )


def restricted_view(
    spark: SparkSession, data_dir: str, secret: str | None = None
) -> DataFrame:
    """Return events with sensitive lanes and free-text columns removed and entity IDs pseudonymized.

    `secret` defaults to the `spark.lanewise.pseudonym.secret` session config. Raises ValueError if neither is set.
    """
    secret = secret or spark.conf.get(SECRET_SETTING, None)
    if not secret:
        raise ValueError(f"pseudonyms need a secret; pass one, or set {SECRET_SETTING}")
    restricted_df = views.restricted(
        events(spark, data_dir),
        visible=~F.col("source").isin(*SENSITIVE_LANES),
        hidden=["message", "payload_json"],
        masked={"event_id": "entity_token"},
        secret=secret,
    )
    return restricted_df.select(
        "ts_event",
        "ts_ingest",
        "source",
        "ns",
        "event_type",
        "op",
        "status",
        "severity",
        "entity_token",
    )


def canonicalize_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and canonical severity of each event."""
    mapped_df = dimensions.canonicalize_severity(
        events(spark, data_dir), read_table(spark, data_dir, "severity_map")
    )
    return mapped_df.select(
        "ts_event", "source", "ns", "event_id", "raw_severity", "severity", "mapped"
    )


def canonical_dims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the service, environment, ticket, account and region dimensions for each event."""
    dims_df = dimensions.canonical_dims(
        read_repartitioned_events(spark, data_dir),
        read_table(spark, data_dir, "dim_service"),
    )
    return dims_df.select(
        "ts_event",
        "source",
        "event_id",
        "service",
        "env",
        "ticket_id",
        "account_id",
        "region",
    )


def entity_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each entity, excluding deleted entities."""
    return entities.latest_state(events(spark, data_dir))


def flag_out_of_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events, flagging those that arrived after a newer event for the same entity."""
    return entities.flag_out_of_order(
        events(spark, data_dir).select(*entities.ENTITY_KEYS, "ts_event", "ts_ingest")
    )


def adhoc_sql(
    spark: SparkSession,
    data_dir: str,
    statement: str = NAMESPACE_ACTIVITY,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a SELECT against the catalog of events, rollups and views. Defaults to activity per high-volume namespace."""
    return Catalog.over_events(events(spark, data_dir)).select(
        statement, parameters or {"min_events": 10}
    )
