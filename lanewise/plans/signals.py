"""Time series plans: source alignment, lag/lead features, lagged correlation and model training."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.functions.clock import Period
from lanewise.models import incident_forecast
from lanewise.models.lag_weights import fit_lag_weights
from lanewise.operators import series
from lanewise.operators.dimensions import is_error_log, is_create_event, is_type
from lanewise.plans.inputs import ORDER_LANE, PERIOD, events
from lanewise.sources.datasets import read_tables
from lanewise.warehouse import Warehouse

FEATURE_OFFSETS = (("errors", -5), ("deploys", -15), ("tickets", 30))
TRAINING_CUTOFF = datetime(2025, 3, 15, tzinfo=timezone.utc)


def align_series(
    spark: SparkSession, data_dir: str, period: Period = PERIOD
) -> DataFrame:
    """Align monitor errors, incidents, database events, tickets and deploys on a gap-filled one-minute grid."""
    signals = {
        "monitor_errors": (F.col("source") == "splunk_alerts")
        & (F.lower("severity") == "error"),
        "incidents": is_type("incident"),
        "db_events": F.col("source") == ORDER_LANE,
        "tickets": is_type("ticket_transition"),
        "deploys": is_type("deploy"),
    }
    return series.align(events(spark, data_dir), signals, *period).withColumnRenamed(
        "bucket", "t_min"
    )


def lag_lead_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save features per service and minute: errors (5-minute lag), deploys (15-minute lag), tickets (30-minute lead)."""
    activity_df = series.service_activity(
        *read_tables(spark, data_dir, "parsed_events", "parsed_tickets")
    )
    features_df = series.lag_lead_features(activity_df, ["service"], FEATURE_OFFSETS)
    return Warehouse.scratch(spark).save(
        "service_features", features_df, dated_by="t_min", sort_by=("service", "t_min")
    )


def lag_correlation(
    spark: SparkSession, data_dir: str, period: Period = PERIOD
) -> DataFrame:
    """Correlate errors with new tickets, and deploys with new incidents, at lags of up to one hour."""
    signals = {
        "errors": is_error_log(),
        "tickets": is_create_event("ticket_transition"),
        "deploys": is_type("deploy"),
        "incidents": is_create_event("incident"),
    }
    aligned_df = series.align(events(spark, data_dir), signals, *period)
    return series.lag_correlation(
        aligned_df, [("errors", "tickets"), ("deploys", "incidents")]
    )


def ticket_lag_weights(
    spark: SparkSession, data_dir: str, period: Period = PERIOD
) -> DataFrame:
    """Fit and save weights that predict new tickets from errors and deploys lagged by 5 to 30 minutes."""
    grain = timedelta(minutes=5)
    signals = {
        "errors": is_error_log(),
        "deploys": is_type("deploy"),
        "tickets": is_create_event("ticket_transition"),
    }
    aligned_df = series.align(events(spark, data_dir), signals, *period, grain)
    weights_df = fit_lag_weights(
        aligned_df, "tickets", ["errors", "deploys"], lags=6, grain=grain
    )
    return Warehouse.scratch(spark).save("ticket_lag_weights", weights_df)


def incident_forecast_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train the incident forecast model on events before `cutoff`, and score every later bucket that has signals."""
    return incident_forecast.train_and_score(
        Warehouse.scratch(spark), events(spark, data_dir), cutoff
    )
