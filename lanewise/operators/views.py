"""Stable, source-independent views for dashboards and models.

Views over a stored table also expose its date columns so that filters on them enable partition pruning.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.functions.json_text import with_string_members
from lanewise.functions.text import (
    fill_null_strings,
    extract_first_ticket_id,
    pseudonym,
)
from lanewise.operators import surprisal
from lanewise.operators.dimensions import DIMENSIONS, is_type, with_payload_fields
from lanewise.operators.filters import date_columns

# Parsed event columns, and the values that classify an event as an alert or a change.
EVENT_COLUMNS = (
    "ts_event",
    "ts_ingest",
    "source",
    "event_type",
    "ns",
    "event_id",
    "severity",
    "op",
    "status",
    "message",
    "payload_json",
)
ALERT_TYPES = ("alert", "incident")
MONITOR_SOURCES = ("splunk", "dynatrace", "splunk_alerts", "dynatrace_alerts")
SERIOUS_SEVERITIES = ("warn", "error", "critical")
CHANGE_TYPES = ("cdc", "commit", "deploy", "change")

_PROVENANCE_COLUMNS = ("ts_event", "ts_ingest", "source", "ns", "event_id")


def is_alert(monitors: Collection[str] = MONITOR_SOURCES) -> Column:
    """Return a predicate matching alerts, incidents, and warn, error or critical events from `monitors`."""
    is_monitor_alert = F.col("source").isin(list(monitors)) & F.lower("severity").isin(
        *SERIOUS_SEVERITIES
    )
    return is_type(*ALERT_TYPES) | is_monitor_alert


def parsed_all(stored_events: DataFrame) -> DataFrame:
    """Return events from all lanes without their broker position columns."""
    return _select_view_columns(stored_events, *EVENT_COLUMNS)


def events(parsed: DataFrame) -> DataFrame:
    """Return all events without the payload, replacing null status and severity with ''."""
    filled_columns = fill_null_strings("status", "severity")
    return _select_view_columns(
        parsed,
        "ts_event",
        "ts_ingest",
        "source",
        "ns",
        "event_type",
        "op",
        *filled_columns,
        "event_id",
        "message",
    )


def events_enriched(parsed: DataFrame, scores: DataFrame) -> DataFrame:
    """Enrich each event with `surprisal_24h`, the latest rarity score for its kind, defaulting to 0.0."""
    return surprisal.attach_scores(events(parsed), surprisal.newest_scores(scores))


def alerts(parsed: DataFrame, monitors: Collection[str] = MONITOR_SOURCES) -> DataFrame:
    """Return alerts and incidents from all lanes, plus warn, error and critical events from monitoring lanes."""
    return _select_view_columns(
        parsed.where(is_alert(monitors)),
        *_PROVENANCE_COLUMNS,
        "event_type",
        "severity",
        "status",
        "message",
    )


def changes(parsed: DataFrame) -> DataFrame:
    """Return database changes, commits and deploys with the commit SHA and ticket ID from each payload."""
    change_events = with_string_members(
        parsed.where(is_type(*CHANGE_TYPES)), "payload_json", "commit_sha", "ticket_id"
    )
    return _select_view_columns(
        change_events,
        *_PROVENANCE_COLUMNS,
        "op",
        "status",
        "commit_sha",
        "ticket_id",
        "message",
    )


def changes_by_service(stored_events: DataFrame) -> DataFrame:
    """Return database changes, commits and deploys with their service, using only stored dimensions."""
    detail_columns = (
        "op",
        "status",
        "service",
        "env",
        "commit_sha",
        "ticket_id",
        "message",
    )
    return _select_view_columns(
        with_payload_fields(stored_events.where(is_type(*CHANGE_TYPES)), *DIMENSIONS),
        *_PROVENANCE_COLUMNS,
        *detail_columns,
    )


def alerts_by_service(
    stored_events: DataFrame, monitors: Collection[str] = MONITOR_SOURCES
) -> DataFrame:
    """Return alerts with their service, host and pod, using only stored dimensions."""
    detail_columns = (
        "event_type",
        "severity",
        "status",
        "service",
        "env",
        "host",
        "pod",
        "message",
    )
    return _select_view_columns(
        with_payload_fields(stored_events.where(is_alert(monitors)), *DIMENSIONS),
        *_PROVENANCE_COLUMNS,
        *detail_columns,
    )


def comments(parsed: DataFrame) -> DataFrame:
    """Return comment events with the first ticket ID in each message."""
    return _select_view_columns(
        parsed.where(is_type("comment")),
        *_PROVENANCE_COLUMNS,
        extract_first_ticket_id("message").alias("ticket_id"),
        "message",
    )


def events_rate_minute(counts: DataFrame) -> DataFrame:
    """Return per-minute event counts for all lanes from the count rollup."""
    return _select_view_columns(counts, "t_min", "ns", "event_type", "op", "c", "lane")


def latency_p95_minute(latency: DataFrame) -> DataFrame:
    """Return per-minute p95 ingest latency for all lanes from the latency rollup."""
    return _select_view_columns(latency, "t_min", "ns", "p95_ms", "lane")


def restricted(
    df: DataFrame,
    visible: Column,
    hidden: Collection[str],
    masked: Mapping[str, str],
    secret: str,
) -> DataFrame:
    """Build a restricted view for less trusted consumers by filtering on `visible` and dropping `hidden` columns.

    Each `masked` column is pseudonymized and renamed. Pseudonyms still work as grouping and join keys,
    but cannot be linked to the original values without `secret`.
    """
    if unknown_columns := sorted({*hidden, *masked} - set(df.columns)):
        raise ValueError(f"cannot hide unknown columns: {', '.join(unknown_columns)}")
    passthrough_columns = [
        column for column in df.columns if column not in hidden and column not in masked
    ]
    masked_columns = [
        pseudonym(F.col(column), secret).alias(alias)
        for column, alias in masked.items()
    ]
    return df.where(visible).select(*passthrough_columns, *masked_columns)


def _select_view_columns(df: DataFrame, *columns: Column | str) -> DataFrame:
    return df.select(*columns, *date_columns(df))
