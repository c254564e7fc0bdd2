"""Run a spec's per-lane data quality checks and combine the results into one report."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.functions.clock import DAY, as_utc, date_of, timestamp_lit, utc_date
from lanewise.operators.percentiles import percentiles
from lanewise.session import truncate_lineage
from lanewise.specs.build import is_blank, selected_rows
from lanewise.specs.model import FactSpec


def audit_lanes(
    spec: FactSpec,
    fact: DataFrame,
    tables: Mapping[str, DataFrame],
    lanes: DataFrame,
    now: datetime,
) -> DataFrame:
    """Return check_name, observed and passed for each check and each `lane` in `lanes`, including lanes with no data.

    Checks run on `fact` and on the events in `tables` that pass the spec's filters. For empty input, counts are 0,
    while shares, percentiles and drift are null and fail their check.
    """
    checks = spec.lane_checks
    metrics = lanes.select("lane").join(
        _compute_fact_metrics(spec, fact, now), "lane", "left"
    )
    if checks.keys() & {"lateness", "latency", "drift"}:
        metrics = metrics.join(
            _compute_event_metrics(spec, selected_rows(spec, tables), as_utc(now)),
            "lane",
            "left",
        )

    def build_result(check: str, limits: Mapping) -> Column:
        observed = (
            F.coalesce(check, F.lit(0))
            if check in ("non_empty", "dim_hygiene", "cardinality")
            else F.col(check)
        )
        passed = F.coalesce(_pass_condition(check, observed, limits), F.lit(False))
        return F.struct(F.lit(check), observed.cast("double"), passed)

    results = F.array(
        *(build_result(check, limits) for check, limits in checks.items())
    )
    schema = "array<struct<check_name: string, observed: double, passed: boolean>>"
    return metrics.select("lane", F.inline(results.cast(schema)))


def _pass_condition(check: str, observed: Column, limits: Mapping) -> Column:
    match check:
        case "non_empty":
            return observed > limits["above"]
        case "dim_hygiene":
            return observed == 0
        case "lateness":
            return observed <= limits["max_share"]
        case "drift":
            return F.abs(observed) <= limits["tolerance"]
        case _:
            return observed < limits["below"]


def _compute_fact_metrics(spec: FactSpec, fact: DataFrame, now: datetime) -> DataFrame:
    metrics = [
        F.count_if(utc_date(spec.bucket_column) == date_of(now)).alias("non_empty")
    ]
    if hygiene := spec.lane_checks.get("dim_hygiene"):
        blank_flags = F.array(*map(is_blank, hygiene["dimensions"])).cast(
            "array<boolean>"
        )
        metrics.append(
            F.count_if(F.array_contains(blank_flags, True)).alias("dim_hygiene")
        )
    if cardinality := spec.lane_checks.get("cardinality"):
        metrics.append(F.count_distinct(cardinality["dimension"]).alias("cardinality"))
    return fact.groupBy("lane").agg(*metrics)


def _compute_event_metrics(
    spec: FactSpec, events: DataFrame, now: datetime
) -> DataFrame:
    """Compute lateness, latency and drift from a single pass that counts events by lane, lag and period."""
    checks, time = spec.lane_checks, F.col(spec.time)
    drift_window = checks.get("drift", {}).get("days", 0) * DAY
    period = F.when(time >= timestamp_lit(now), None).when(
        time >= timestamp_lit(now - drift_window), "last"
    )
    period = period.when(time >= timestamp_lit(now - 2 * drift_window), "prior")
    counts = truncate_lineage(
        events.groupBy("lane", "lag_ms", period.alias("period")).agg(
            F.count("*").alias("n")
        )
    )

    def count_events_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    last_count, prior_count = (
        count_events_where(F.col("period") == name) for name in ("last", "prior")
    )
    late_count = count_events_where(
        F.col("lag_ms") > checks.get("lateness", {}).get("max_lag_ms", 0)
    )
    metrics = counts.groupBy("lane").agg(
        (late_count / F.sum("n")).alias("lateness"),
        F.try_divide(last_count - prior_count, prior_count).alias("drift"),
    )
    if latency := checks.get("latency"):
        latencies = percentiles(
            counts.where("lag_ms >= 0"),
            ["lane"],
            "lag_ms",
            {"latency": latency["percentile"]},
        )
        metrics = metrics.join(latencies.drop("n"), "lane", "left")
    return metrics
