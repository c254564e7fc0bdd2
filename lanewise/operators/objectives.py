"""Service-level objectives (SLOs): error budget burn rates per service, based on log severity."""

from __future__ import annotations

from datetime import datetime
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.functions.clock import HOUR, bucket_start, floor_to_bucket
from lanewise.operators.dimensions import (
    canonicalize_severity,
    is_type,
    with_required_payload_fields,
)
from lanewise.operators.merging import merge_additive
from lanewise.operators.series import bucket_range, sum_between

ALLOWED_ERROR_RATIO = 0.05
BAD_SEVERITIES = ("error", "critical")
# Burn rate window lengths in hours. The SLO itself is evaluated over the last window.
BURN_WINDOWS = {"1h": 1, "24h": 24, "7d": 168}


def service_logs_hour(parsed: DataFrame, severity_map: DataFrame) -> DataFrame:
    """Build the additive SLO fact table: total (`logs`) and error (`bad`) log counts per event-time hour and service."""
    logs = canonicalize_severity(
        with_required_payload_fields(parsed.where(is_type("log")), "service"),
        severity_map,
    )
    return logs.groupBy(
        floor_to_bucket("ts_event", HOUR).alias("t_hour"), "service"
    ).agg(
        F.count("*").alias("logs"),
        F.count_if(F.col("severity").isin(*BAD_SEVERITIES)).alias("bad"),
    )


def error_budget(
    hourly: DataFrame,
    start: datetime,
    end: datetime,
    allowed_ratio: float = ALLOWED_ERROR_RATIO,
) -> DataFrame:
    """Compute burn rates for each service in `hourly` and each hour from `start` up to `end`, including empty hours.

    A burn rate is the error ratio in the trailing window ending with that hour, divided by `allowed_ratio`, or null if
    the window has no logs. `breached` flags whether the longest window is over budget, using exact integer arithmetic.
    """
    if not 0 < allowed_ratio <= 1 or not (hours := bucket_range(start, end, HOUR)):
        raise ValueError(
            "the allowed share must be above 0 and at most 1, and the range must not be empty"
        )
    spine = hourly.select("service").distinct()
    spine = spine.withColumn(
        "hour", F.explode(F.sequence(F.lit(hours[0]), F.lit(hours[-1])))
    )
    spine = spine.select(
        "service",
        bucket_start(F.col("hour"), HOUR).alias("t_hour"),
        F.lit(1).alias("wanted"),
    )
    counts = hourly.select("service", "t_hour", "logs", "bad").unionByName(
        spine, allowMissingColumns=True
    )

    def rolling_sum(column: str, window: str) -> Column:
        return sum_between(
            column, ["service"], "t_hour", (1 - BURN_WINDOWS[window]) * HOUR, 0 * HOUR
        )

    budget = Fraction(str(allowed_ratio))
    slo_window = list(BURN_WINDOWS)[-1]
    burn_rates = {
        f"burn_{name}": F.try_divide(
            rolling_sum("bad", name), rolling_sum("logs", name)
        )
        / allowed_ratio
        for name in BURN_WINDOWS
    }
    slo_metrics = merge_additive(counts, ["service", "t_hour"]).withColumns(
        {
            **{
                f"{column}_{slo_window}": rolling_sum(column, slo_window)
                for column in ("logs", "bad")
            },
            **burn_rates,
            "breached": rolling_sum("bad", slo_window) * budget.denominator
            > rolling_sum("logs", slo_window) * budget.numerator,
        }
    )
    return slo_metrics.where("wanted = 1").drop("logs", "bad", "wanted")
