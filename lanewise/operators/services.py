"""Alert and health metrics per service. The service comes from the stored dimension, falling back to the payload."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.clock import millis_between, utc_date
from lanewise.functions.text import null_to_empty
from lanewise.operators.dimensions import (
    canonicalize_severity,
    is_error_log,
    is_create_event,
    is_type,
    with_required_payload_fields,
    with_payload_fields,
)
from lanewise.operators.temporal import next_occurrence
from lanewise.operators.views import is_alert


def alerts_with_service(parsed: DataFrame, dim_service: DataFrame) -> DataFrame:
    """Return every alert with its service, enriched with team and tier where `dim_service` has a match."""
    owners = dim_service.where(F.col("service") != "").select(
        "service", "team", "tier", F.lit(True).alias("listed")
    )
    return (
        _filter_alerts(parsed)
        .join(owners, "service", "left")
        .withColumn("known_service", F.col("listed").isNotNull())
        .select(
            "ts_event",
            "source",
            "event_id",
            "severity",
            "service",
            "known_service",
            "team",
            "tier",
        )
    )


def alerts_per_service(parsed: DataFrame) -> DataFrame:
    """Count alerts by lowercased severity, namespace and service. A missing service is reported as ''."""
    return (
        _filter_alerts(parsed)
        .groupBy(
            F.lower(null_to_empty("severity")).alias("severity"),
            "ns",
            F.col("service").alias("service_name"),
        )
        .agg(F.count("*").alias("c"))
    )


def alerts_cross_source(
    parsed: DataFrame,
    monitor_a: str,
    monitor_b: str,
    keys: Sequence[str] = ("service", "host"),
) -> DataFrame:
    """Compare two monitors' alert counts by day and `keys` to show where only one of them fires.

    The keys are payload fields. Alerts missing the first key are dropped; for the other keys, '' is a valid value.
    """
    source = F.col("source")
    alerts = parsed.where(is_type("alert") & source.isin(monitor_a, monitor_b))
    alert_counts = (
        with_payload_fields(alerts, *keys)
        .where(F.col(keys[0]) != "")
        .groupBy(utc_date("ts_event").alias("day"), *keys)
        .agg(
            F.count_if(source == monitor_a).alias("alerts_a"),
            F.count_if(source == monitor_b).alias("alerts_b"),
        )
    )
    seen_by = (
        F.when(F.col("alerts_b") == 0, "a")
        .when(F.col("alerts_a") == 0, "b")
        .otherwise("both")
    )
    return alert_counts.withColumn("seen_by", seen_by)


def mean_time_to_detect(parsed: DataFrame) -> DataFrame:
    """Return each service's error log count, the number followed by an alert, and the mean seconds to that alert."""
    events = with_required_payload_fields(
        parsed.where(is_error_log() | is_create_event("alert")), "service"
    )
    errors = next_occurrence(events, ["service"], is_type("log"), is_type("alert"))
    detected_count = F.sum(
        F.when(F.col("ended_ts").isNotNull(), F.col("starts")).otherwise(0)
    )
    total_delay_ms = F.sum(
        millis_between("started_ts", "ended_ts").cast("double") * F.col("starts")
    )
    return errors.groupBy("service").agg(
        F.sum("starts").alias("errors"),
        detected_count.alias("detected"),
        (F.try_divide(total_delay_ms, detected_count) / 1000).alias("mttd_seconds"),
    )


def health_daily(
    parsed: DataFrame, dim_service: DataFrame, severity_map: DataFrame
) -> DataFrame:
    """Summarize logs, error rate, alerts, distinct incidents and deploys per service and event date, with the team."""
    events = with_required_payload_fields(
        parsed.where(is_type("log", "alert", "incident", "deploy")), "service"
    )
    daily_counts = (
        canonicalize_severity(events, severity_map)
        .groupBy("service", utc_date("ts_event").alias("day"))
        .agg(
            F.count_if(is_type("log")).alias("logs"),
            F.count_if(
                is_type("log") & F.col("severity").isin("error", "critical")
            ).alias("error_logs"),
            F.count_if(is_type("alert")).alias("alerts"),
            F.count_distinct(F.when(is_type("incident"), F.col("event_id"))).alias(
                "incidents"
            ),
            F.count_if(is_type("deploy")).alias("deploys"),
        )
    )
    return (
        daily_counts.join(dim_service.select("service", "team"), "service", "left")
        .withColumn("error_rate", F.try_divide("error_logs", "logs"))
        .select(
            "service",
            "day",
            "team",
            "logs",
            "error_logs",
            "error_rate",
            "alerts",
            "incidents",
            "deploys",
        )
    )


def _filter_alerts(parsed: DataFrame) -> DataFrame:
    return with_payload_fields(parsed.where(is_alert()), "service")
