"""Rank the likely root causes of incidents.

Candidate causes are deploys of the incident's service, cloud API calls for its service and account, and database
changes, which are matched on time alone. Candidates are grouped into kinds by type, namespace and status, such as
"failed deploy in release.main". A kind's `lift` is the ratio of observed to expected events shortly before incidents.
Its `score` for an incident is that lift, decayed exponentially by the time since its latest event. Scores measure
association, so they only indicate where to investigate first.

Every event in the window is counted without a pairwise join of events and incidents, which avoids row explosion for
high-volume services and bursts of incidents.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.functions.clock import bucket_number, millis_between
from lanewise.functions.json_text import with_string_members
from lanewise.functions.text import null_to_empty
from lanewise.operators.dimensions import is_type
from lanewise.operators.incidents import CORRELATION_WINDOW
from lanewise.operators.skew import lookup_join, repartition_by_size
from lanewise.operators.temporal import Measure, aggregate_nearby_events
from lanewise.session import truncate_lineage

# Maps each cause type to its event types and the payload fields that must match the incident's.
CAUSE_TYPES = {
    "deploy": (("deploy", "change"), ("service",)),
    "api_call": (("api_call",), ("service", "account_id")),
    "db_change": (("cdc",), ()),
}
HALF_LIFE = timedelta(minutes=30)
# Additive smoothing for the observed and expected counts, so that a kind with little history has a lift near 1.
PRIOR_EVENTS = 5.0

_SCOPE_KEYS = ["cause_type", "scope"]
_CAUSE_KIND_KEYS = ["cause_type", "cause_ns", "cause_status"]
_INCIDENT_KEYS = ["event_id", "service", "started_ts"]


def rank_causes(
    parsed: DataFrame, lookback: timedelta = CORRELATION_WINDOW
) -> DataFrame:
    """Return one ranked row per incident and cause kind with events in [started_ts - lookback, started_ts].

    `events` is the count; `cause_id` and `cause_ts` identify the latest. Unmatched incidents get one row of nulls.
    """
    incidents = truncate_lineage(_extract_incidents(parsed))
    activity = truncate_lineage(_aggregate_cause_events(parsed))
    scopes = incidents.select(
        *_INCIDENT_KEYS,
        F.inline(F.array_compact(F.array(*map(_scope_join_key, CAUSE_TYPES)))),
    )
    candidates = truncate_lineage(_find_candidate_causes(scopes, activity, lookback))

    lead_seconds = millis_between("cause_ts", "started_ts") / 1000
    scored = lookup_join(
        candidates,
        _compute_lifts(activity, scopes, candidates, lookback),
        _CAUSE_KIND_KEYS,
    ).withColumns(
        {
            "lead_seconds": lead_seconds,
            "score": F.col("lift")
            * F.pow(0.5, lead_seconds / HALF_LIFE.total_seconds()),
        }
    )
    scored = repartition_by_size(scored, _INCIDENT_KEYS, candidates.count())
    rank_window = Window.partitionBy(*_INCIDENT_KEYS).orderBy(
        F.desc("score"), *_CAUSE_KIND_KEYS
    )
    ranked = incidents.join(
        scored.withColumn("rank", F.row_number().over(rank_window)),
        _INCIDENT_KEYS,
        "left",
    )
    return ranked.select(
        *_INCIDENT_KEYS,
        "rank",
        *_CAUSE_KIND_KEYS,
        "events",
        "cause_id",
        "cause_ts",
        "lead_seconds",
        "lift",
        "score",
    )


def _scope_join_key(cause_type: str) -> Column:
    """Build the (cause_type, scope) join key, or null if a field required by the cause type is empty."""
    field_values = F.array(*CAUSE_TYPES[cause_type][1]).cast("array<string>")
    join_key = F.struct(
        F.lit(cause_type).alias("cause_type"),
        F.concat_ws("\0", field_values).alias("scope"),
    )
    return F.when(~F.array_contains(field_values, ""), join_key)


def _extract_incidents(parsed: DataFrame) -> DataFrame:
    """Return one row per incident ID and service, with the timestamp and account of its first report.

    The service is '' if none of the incident's reports specify one.
    """
    reports = with_string_members(
        parsed.where(is_type("incident")), "payload_json", "service", "account_id"
    )
    first_report = F.min(
        F.struct(F.col("ts_event").alias("started_ts"), "account_id")
    ).alias("first")
    incidents = reports.groupBy("event_id", "service").agg(first_report)
    incidents = incidents.withColumn(
        "named", F.max("service").over(Window.partitionBy("event_id")) != ""
    )
    return incidents.where("service != '' OR NOT named").select(
        "event_id", "service", "first.*"
    )


def _aggregate_cause_events(parsed: DataFrame) -> DataFrame:
    """Aggregate potential cause events by scope, kind and timestamp into a count `n` and the maximum event ID."""
    event_types = [
        event_type for types, _ in CAUSE_TYPES.values() for event_type in types
    ]
    scoped_types = [
        event_type
        for types, fields in CAUSE_TYPES.values()
        if fields
        for event_type in types
    ]
    events = parsed.where(is_type(*event_types))
    events = events.withColumn(
        "payload_json", F.when(is_type(*scoped_types), F.col("payload_json"))
    )
    join_key = F.coalesce(
        *(
            F.when(is_type(*types), _scope_join_key(name))
            for name, (types, _) in CAUSE_TYPES.items()
        )
    )
    return (
        with_string_members(events, "payload_json", "service", "account_id")
        .withColumn("placed", join_key)
        .where(F.col("placed").isNotNull())
        .groupBy(
            "placed.cause_type",
            "placed.scope",
            F.col("ns").alias("cause_ns"),
            F.lower(null_to_empty("status")).alias("cause_status"),
            "ts_event",
        )
        .agg(F.count("*").alias("n"), F.max("event_id").alias("cause_id"))
    )


def _find_candidate_causes(
    scopes: DataFrame, activity: DataFrame, lookback: timedelta
) -> DataFrame:
    """Return the event count and latest event for each incident and cause kind with events in the lookback window.

    A window overlaps two time buckets of the same length, so only kinds active in those buckets are looked up.
    """
    bucket = bucket_number("ts_event", lookback)
    join_keys = [*_SCOPE_KEYS, "block"]
    kind_buckets = activity.select(
        *_CAUSE_KIND_KEYS,
        "scope",
        F.explode(F.array(bucket, bucket + 1)).alias("block"),
    )
    active_kinds = truncate_lineage(kind_buckets.distinct())
    starts = scopes.withColumn("block", bucket_number("started_ts", lookback))
    # The join fans out to many kinds per incident, so size partitions by output rows rather than input rows.
    n_anchors = starts.join(active_kinds, join_keys).count()
    anchors = (
        repartition_by_size(starts, join_keys, n_anchors)
        .join(active_kinds, join_keys)
        .drop("block")
    )
    latest = F.struct(F.col("ts_event").alias("cause_ts"), "cause_id")
    measures = {"events": Measure(F.sum, F.col("n")), "latest": Measure(F.max, latest)}
    keys = [*_CAUSE_KIND_KEYS, "scope"]
    row_count = n_anchors + activity.count()
    aggregated = aggregate_nearby_events(
        anchors,
        activity,
        keys,
        "started_ts",
        measures,
        before=lookback,
        row_count=row_count,
    )
    return aggregated.where("events > 0").select(
        *_INCIDENT_KEYS, *_CAUSE_KIND_KEYS, "events", "latest.*"
    )


def _compute_lifts(
    activity: DataFrame, scopes: DataFrame, candidates: DataFrame, lookback: timedelta
) -> DataFrame:
    """Compute each kind's lift: events observed in incident windows over those expected from per-scope base rates."""
    timestamps = activity.select("ts_event").union(scopes.select("started_ts"))
    window_ms = lookback / timedelta(milliseconds=1)
    n_windows = timestamps.agg(
        millis_between(F.min("ts_event"), F.max("ts_event")) / window_ms + 1
    ).scalar()
    incident_counts = scopes.groupBy(*_SCOPE_KEYS).agg(F.count("*").alias("incidents"))
    exposure = (
        activity.groupBy(*_CAUSE_KIND_KEYS, "scope")
        .agg(F.sum("n").cast("double").alias("n"))
        .join(incident_counts, _SCOPE_KEYS)
        .groupBy(*_CAUSE_KIND_KEYS)
        .agg(F.sum(F.col("n") * F.col("incidents")).alias("exposure"))
    )
    observed = candidates.groupBy(*_CAUSE_KIND_KEYS).agg(F.sum("events").alias("seen"))
    lift = (F.col("seen") + PRIOR_EVENTS) / (
        F.col("exposure") / n_windows + PRIOR_EVENTS
    )
    return observed.join(exposure, _CAUSE_KIND_KEYS).select(
        *_CAUSE_KIND_KEYS, lift.alias("lift")
    )
