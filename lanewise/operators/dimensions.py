"""Conformed dimensions used as join keys across sources.

Lookups have no broadcast hint: Spark broadcasts a lookup table that is below the session's size threshold, and
otherwise uses a shuffle join with skew handling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.functions.json_text import with_string_members
from lanewise.functions.text import extract_first_ticket_id, null_to_empty
from lanewise.operators.skew import lookup_join

# Dimensions stored with every parsed event.
DIMENSIONS = (
    "service",
    "env",
    "host",
    "pod",
    "account_id",
    "region",
    "commit_sha",
    "ticket_id",
)
# Payload fields used to derive the dimensions.
DIMENSION_FIELDS = (*DIMENSIONS, "repo")

# Accepted aliases for each canonical environment name.
ENVIRONMENTS = {
    "prod": ("prod", "production"),
    "stage": ("stage", "staging"),
    "dev": ("dev", "development"),
}


def is_type(*event_types: str) -> Column:
    """Return a predicate that matches any of `event_types`."""
    return F.col("event_type").isin(*event_types)


def is_create_event(event_type: str) -> Column:
    """Return a predicate that matches create events of this type, such as a new alert, incident or ticket."""
    return is_type(event_type) & (F.col("op") == "c")


def is_error_log() -> Column:
    """Return a predicate that matches log events with error severity."""
    return is_type("log") & (F.lower("severity") == "error")


def with_payload_fields(events: DataFrame, *fields: str) -> DataFrame:
    """Extract string `fields` from the payload as columns. Fields that are already columns are not parsed again."""
    missing = [field for field in fields if field not in events.columns]
    return with_string_members(events, "payload_json", *missing) if missing else events


def with_required_payload_fields(events: DataFrame, *fields: str) -> DataFrame:
    """Extract payload `fields` as columns and keep only events where all of them are non-empty strings."""
    df = with_payload_fields(events, *fields)
    for field in fields:
        df = df.where(F.col(field) != "")
    return df


def canonicalize_severity(events: DataFrame, severity_map: DataFrame) -> DataFrame:
    """Lowercase severity and map vendor-specific values to standard levels using `severity_map`.

    The original value is kept as `raw_severity`, and `mapped` indicates whether a mapping was applied.
    """
    lowercased = events.withColumns(
        {
            "raw_severity": F.col("severity"),
            "severity": F.lower(null_to_empty("severity")),
        }
    )
    lookup = severity_map.select(
        F.col("vendor_severity").alias("severity"), "standard_severity"
    )
    standard = F.col("standard_severity")
    return (
        lowercased.join(lookup, "severity", "left")
        .withColumns(
            {
                "severity": F.coalesce(standard, "severity"),
                "mapped": standard.isNotNull(),
            }
        )
        .select(*lowercased.columns, "mapped")
    )


def canonical_dims(events: DataFrame, dim_service: DataFrame) -> DataFrame:
    """Add service, env, ticket_id, account_id and region to every event, using '' where one cannot be derived.

    The service comes from the payload, falling back to a lookup by repo and then by host prefix.
    """
    fields = ("service", "repo", "host", "env", "account_id", "region")
    df = _normalize_dimensions(
        with_string_members(events, "payload_json", *fields), dim_service, fields
    )
    ticket_id = extract_first_ticket_id("message").alias("ticket_id")
    return df.select(
        *events.columns, "service", "env", ticket_id, "account_id", "region"
    )


def with_dimensions(events: DataFrame, dim_service: DataFrame | None) -> DataFrame:
    """Add all `DIMENSIONS` for storage with the events, parsing the payload once. Missing values default to ''.

    Uses the same rules as `canonical_dims`, except that a ticket ID in the payload takes precedence over one in the
    message. Parsing is skipped if the `DIMENSION_FIELDS` are already columns.
    """
    fields_to_normalize = [field for field in DIMENSION_FIELDS if field != "ticket_id"]
    df = _normalize_dimensions(
        with_payload_fields(events, *DIMENSION_FIELDS), dim_service, fields_to_normalize
    )
    ticket_id = F.when(F.col("ticket_id") != "", F.col("ticket_id")).otherwise(
        extract_first_ticket_id("message")
    )
    return df.withColumn("ticket_id", ticket_id).select(
        *events.drop(*DIMENSION_FIELDS).columns, *DIMENSIONS
    )


def with_blank_dimensions(events: DataFrame) -> DataFrame:
    """Add any missing `DIMENSIONS` columns as empty strings."""
    return events.withColumns(
        {name: F.lit("") for name in DIMENSIONS if name not in events.columns}
    )


def _normalize_dimensions(
    df: DataFrame, dim_service: DataFrame | None, fields: Sequence[str]
) -> DataFrame:
    """Trim and lowercase `fields`, look up missing services by repo or host prefix, and canonicalize env."""
    df = df.withColumns({field: F.lower(F.trim(field)) for field in fields})
    service = F.col("service")
    service_missing = F.col("service") == ""
    if dim_service is not None:
        lookup_keys = {
            "repo": F.when(service_missing & (F.col("repo") != ""), F.col("repo")),
            "host_prefix": F.when(
                service_missing & (F.col("host") != ""),
                F.substring_index("host", "-", 1),
            ),
        }
        df = df.withColumns(lookup_keys)
        for key in lookup_keys:
            service_lookup = dim_service.groupBy(key).agg(
                F.min("service").alias(f"{key}_owner")
            )
            df = lookup_join(df, service_lookup, [key])
        service = F.when(
            service_missing, F.coalesce("repo_owner", "host_prefix_owner")
        ).otherwise(service)
    env = F.coalesce(
        *(
            F.when(F.col("env").isin(*aliases), name)
            for name, aliases in ENVIRONMENTS.items()
        )
    )
    return df.withColumns(
        {"service": null_to_empty(service), "env": null_to_empty(env)}
    )
