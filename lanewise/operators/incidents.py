"""Time-window correlation of deploys, incidents, tickets and related events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.clock import (
    MINUTE,
    bucket_number,
    bucket_start,
    floor_to_bucket,
    millis_between,
)
from lanewise.operators.dimensions import (
    is_create_event,
    is_type,
    with_required_payload_fields,
)
from lanewise.operators.rollups import is_failure
from lanewise.operators.temporal import (
    Measure,
    count_where,
    aggregate_nearby_events,
    first_occurrence,
)
from lanewise.operators.tickets import get_opened_tickets

CORRELATION_WINDOW = timedelta(minutes=30)
# Statuses of a deploy that failed or was rolled back.
FAILED_DEPLOY_STATUSES = ("failed", "reverted")


def incident_starts(parsed: DataFrame, *payload_fields: str) -> DataFrame:
    """Return the earliest event time (`started_ts`) per incident ID and combination of `payload_fields`."""
    incident_events = with_required_payload_fields(
        parsed.where(is_type("incident")), *payload_fields
    )
    return incident_events.groupBy("event_id", *payload_fields).agg(
        F.min("ts_event").alias("started_ts")
    )


def count_by_service_minute(parsed: DataFrame, event_type: str) -> DataFrame:
    """Count events of `event_type` (`c`) per event-time minute and service."""
    return count_by_stored_service_minute(
        with_required_payload_fields(parsed.where(is_type(event_type)), "service"),
        event_type,
    )


def count_by_stored_service_minute(
    stored_events: DataFrame, event_type: str
) -> DataFrame:
    """Like `count_by_service_minute`, but for events that already have a `service` column."""
    events = stored_events.where(is_type(event_type) & (F.col("service") != ""))
    return events.groupBy(
        floor_to_bucket("ts_event", MINUTE).alias("t_min"), "service"
    ).agg(F.count("*").alias("c"))


def deploy_incidents(
    deploys: DataFrame, incidents: DataFrame, within: timedelta = CORRELATION_WINDOW
) -> DataFrame:
    """Count each service's incidents from each deploy minute until `within` later.

    Both inputs are `count_by_service_minute` fact tables.
    """
    output_column = f"incidents_next_{within // MINUTE}m"
    return aggregate_nearby_events(
        deploys.withColumnRenamed("c", "deploys"),
        incidents.withColumnRenamed("t_min", "ts_event"),
        ["service"],
        "t_min",
        {output_column: Measure(F.sum, F.col("c"))},
        after=within,
    ).orderBy("t_min", "service")


def deploy_incident_minutes(
    deploys: DataFrame, incidents: DataFrame, within: timedelta = CORRELATION_WINDOW
) -> DataFrame:
    """Join each deploy minute to the same service's incident minutes up to `within` later.

    Both inputs are `count_by_service_minute` fact tables. Each incident minute is exploded into a fixed number of
    candidate deploy minutes, so this is a many-to-one equi-join.
    """
    minute = bucket_number("t_min", MINUTE)
    exploded_incidents = incidents.select(
        "service",
        F.col("t_min").alias("incident_min"),
        F.col("c").alias("incidents"),
        F.explode(F.sequence(minute - within // MINUTE, minute)).alias("minute"),
    ).withColumn("deploy_min", bucket_start(F.col("minute"), MINUTE))
    deploy_counts = deploys.withColumnsRenamed({"t_min": "deploy_min", "c": "deploys"})
    return exploded_incidents.join(deploy_counts, ["service", "deploy_min"]).select(
        "service", "deploy_min", "incident_min", "deploys", "incidents"
    )


def deploys_before_incidents(
    parsed: DataFrame, within: timedelta = CORRELATION_WINDOW
) -> DataFrame:
    """Return the service's deploy count and latest deploy in the window leading up to each incident's start."""
    deploys = with_required_payload_fields(parsed.where(is_type("deploy")), "service")
    latest = F.struct(
        F.col("ts_event").alias("last_deploy_ts"),
        F.col("event_id").alias("last_deploy_id"),
    )
    measures = {"deploys": count_where(), "latest": Measure(F.max, latest)}
    correlated = aggregate_nearby_events(
        incident_starts(parsed, "service"),
        deploys,
        ["service"],
        "started_ts",
        measures,
        before=within,
    )
    return correlated.select("event_id", "service", "started_ts", "deploys", "latest.*")


def change_failure_rate(
    parsed: DataFrame, within: timedelta = CORRELATION_WINDOW
) -> DataFrame:
    """Compute the change failure rate over each service's distinct deploys.

    A deploy counts as a failure if it failed, was reverted, or was followed by a new incident up to `within` later.
    """
    deploys = (
        with_required_payload_fields(parsed.where(is_type("deploy")), "service")
        .groupBy("service", "event_id")
        .agg(
            F.min("ts_event").alias("deployed_ts"),
            (F.count_if(F.lower("status").isin(*FAILED_DEPLOY_STATUSES)) > 0).alias(
                "undone"
            ),
        )
    )
    starts = incident_starts(parsed, "service").withColumnRenamed(
        "started_ts", "ts_event"
    )
    correlated = aggregate_nearby_events(
        deploys,
        starts,
        ["service"],
        "deployed_ts",
        {"incidents": count_where()},
        after=within,
    )
    has_incident = F.col("incidents") > 0
    return correlated.groupBy("service").agg(
        F.count("*").alias("deploys"),
        F.count_if("undone").alias("undone_deploys"),
        F.count_if(has_incident).alias("deploys_with_incident"),
        (F.count_if(F.col("undone") | has_incident) / F.count("*")).alias(
            "failure_rate"
        ),
    )


def mean_time_to_resolve(parsed: DataFrame) -> DataFrame:
    """Return declared and resolved incident counts and the mean time to resolve (MTTR) in seconds, per service."""
    incident_events = with_required_payload_fields(
        parsed.where(is_type("incident")), "service"
    )
    lifecycles = first_occurrence(
        incident_events,
        ["service", "event_id"],
        is_create_event("incident"),
        F.lower("status") == "closed",
    )
    return lifecycles.groupBy("service").agg(
        F.count("*").alias("incidents"),
        F.count("ended_ts").alias("resolved"),
        (F.avg(millis_between("started_ts", "ended_ts")) / 1000).alias("mttr_seconds"),
    )


def api_calls_before_outage(
    parsed: DataFrame, within: timedelta = CORRELATION_WINDOW
) -> DataFrame:
    """Count total and denied cloud API calls for the same account and service in the window before each incident."""
    join_keys = ["service", "account_id"]
    calls = with_required_payload_fields(parsed.where(is_type("api_call")), *join_keys)
    measures = {
        "calls": count_where(),
        "denied_calls": count_where(F.col("status") == "denied"),
    }
    outages = incident_starts(parsed, *join_keys)
    return aggregate_nearby_events(
        outages,
        calls,
        join_keys,
        "started_ts",
        measures,
        before=within,
        include_end=False,
    )


def incidents_after_tickets(
    tickets: DataFrame, parsed: DataFrame, within: timedelta = CORRELATION_WINDOW
) -> DataFrame:
    """Return the count and earliest start of the service's new incidents in the window after each ticket opened."""
    starts = incident_starts(parsed, "service").withColumnRenamed(
        "started_ts", "ts_event"
    )
    measures = {
        "incidents": count_where(),
        "first_incident_ts": Measure(F.min, F.col("ts_event")),
    }
    correlated = aggregate_nearby_events(
        get_opened_tickets(tickets),
        starts,
        ["service"],
        "opened_ts",
        measures,
        after=within,
    )
    return correlated.withColumnRenamed("service", "ticket_service")


def db_events_before_tickets(
    tickets: DataFrame, db_events: DataFrame, within: timedelta = CORRELATION_WINDOW
) -> DataFrame:
    """Count database events and failures in the window before each ticket opened, matching on time only."""
    measures = {"db_events": count_where(), "failures": count_where(is_failure())}
    opened_tickets = get_opened_tickets(tickets).drop("service")
    return aggregate_nearby_events(
        opened_tickets,
        db_events,
        [],
        "opened_ts",
        measures,
        before=within,
        include_end=False,
    )
