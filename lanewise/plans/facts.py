"""Batch plans that build fact tables from parsed events."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.operators import rollups, sketches, views
from lanewise.operators.merging import union_all
from lanewise.plans.inputs import NOW, ORDER_LANE, events, registered_lanes
from lanewise.sources.datasets import read_table
from lanewise.sources.tables import TableSpec
from lanewise.specs import FactSpec, SpecError
from lanewise.warehouse import Warehouse, declared, facts, gates, layers
from lanewise.warehouse.catalog import Catalog


def fact_events_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the shared count rollup and query it through the event rate view."""
    warehouse = Warehouse.scratch(spark)
    warehouse.table(layers.COUNTS).replace(
        rollups.events_minute(events(spark, data_dir))
    )
    return warehouse.catalog().select("SELECT * EXCEPT (dt) FROM vw_events_rate_minute")


def fact_latency_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the shared latency rollup, register the p95 view, and return p50 and p95 per minute."""
    warehouse = Warehouse.scratch(spark)
    latency = (
        warehouse.table(layers.LATENCY)
        .replace(rollups.latency_minute(events(spark, data_dir)))
        .read()
    )
    views.latency_p95_minute(latency).createOrReplaceTempView("vw_latency_p95_minute")
    return latency.drop("n")


def vw_latency_p95_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return p95 ingest latency per minute, namespace and lane."""
    return views.latency_p95_minute(rollups.latency_minute(events(spark, data_dir)))


def fact_order_failures_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize failure event counts per minute, namespace and lane."""
    failure_counts = _materialize(
        layers.ORDER_FAILURES, rollups.order_failures_minute(events(spark, data_dir))
    )
    return failure_counts.select("t_min", "ns", "c", "lane")


def fact_ticket_starts_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize ticket start counts per hour, namespace and lane."""
    start_counts = _materialize(
        layers.TICKET_STARTS, rollups.ticket_starts_hour(events(spark, data_dir))
    )
    return start_counts.select("t_hour", "ns", "c", "lane")


def fact_errors_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return error and warning counts and their share of all events per minute and namespace."""
    return rollups.errors_minute(events(spark, data_dir))


def fact_orders_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the order database's creates, updates and deletes per minute and namespace."""
    return rollups.writes_minute(events(spark, data_dir, ORDER_LANE))


def fact_events_hour_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the stored per-minute counts into hourly and daily tables, and return their union."""
    warehouse = Warehouse.scratch(spark)
    warehouse.table(layers.COUNTS).replace(
        rollups.events_minute(events(spark, data_dir))
    )
    facts.roll_up_counts(warehouse)
    return union_all(
        warehouse.table(spec)
        .read()
        .select(F.lit(grain).alias("grain"), "*")
        .withColumnRenamed(spec.dated_by, "bucket")
        for grain, spec in (("hour", layers.COUNTS_HOUR), ("day", layers.COUNTS_DAY))
    )


def fact_latency_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize per-minute lag histograms and compute exact hourly percentiles from them alone."""
    histograms = rollups.pack_histograms(rollups.lag_histogram(events(spark, data_dir)))
    return rollups.latency_hour(_materialize(layers.LAG_HISTOGRAM, histograms))


def approx_latency_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize hourly latency sketches and use them to estimate uncapped daily percentiles per lane."""
    return sketches.daily_latency(
        _materialize(
            layers.LATENCY_SKETCHES, sketches.latency_sketches(events(spark, data_dir))
        )
    )


def approx_entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize daily entity sketches and estimate daily and trailing-week distinct counts per namespace."""
    return sketches.entity_counts(
        _materialize(
            layers.ENTITY_SKETCHES, sketches.entity_sketches(events(spark, data_dir))
        )
    )


def lane_fact_modules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize each registered lane's enabled fact modules and summarize them per module, lane and day."""
    warehouse = Warehouse.scratch(spark)
    facts.rebuild_modules(
        warehouse, events(spark, data_dir), registered_lanes(spark, data_dir)
    )

    def read_module_metric(module_name: str, spec: TableSpec) -> DataFrame:
        metric = F.col("p95_ms" if spec is layers.LATENCY else "c").alias("amount")
        rollup = warehouse.table(spec).scan()
        return rollup.select(
            F.lit(module_name).alias("module"), "lane", F.col("dt").alias("day"), metric
        )

    metrics = union_all(
        read_module_metric(name, module.table)
        for name, module in layers.FACT_MODULES.items()
    )
    return metrics.groupBy("module", "lane", "day").agg(
        F.count("*").alias("fact_rows"), F.sum("amount").alias("total")
    )


def fact_from_spec(
    spark: SparkSession, data_dir: str, spec: FactSpec | None = None
) -> DataFrame:
    """Build, write and validate a fact table from `spec`. Defaults to errors and warnings per team and hour."""
    spec = spec or FactSpec.bundled("fact_team_problems_hour")
    lookups = {
        name: read_table(spark, data_dir, name)
        for name in ("dim_service", "severity_map")
    }
    catalog = Catalog.over_events(events(spark, data_dir), **lookups)
    warehouse = Warehouse.scratch(spark)
    fact = declared.write(warehouse, spec, catalog)
    declared.check(
        warehouse,
        spec,
        catalog,
        [lane.name for lane in registered_lanes(spark, data_dir)],
        NOW,
    )
    return fact


def spec_feature_release(
    spark: SparkSession, data_dir: str, spec: FactSpec | None = None
) -> DataFrame:
    """Write a restricted fact table and return the features exposed to models. Defaults to cloud calls per region."""
    spec = spec or FactSpec.bundled("fact_cloud_calls_hour")
    warehouse = Warehouse.scratch(spark)
    if not spec.release:
        raise SpecError(f"{spec.name} has neither security settings nor ml_features")
    declared.write(warehouse, spec, Catalog.over_events(events(spark, data_dir)))
    return warehouse.table(spec.release.name).read()


def spec_quality_audit(
    spark: SparkSession,
    data_dir: str,
    spec: FactSpec | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Write a fact table from `spec`, run its quality checks for every registered lane, and return the report."""
    spec = spec or FactSpec.bundled("fact_audited_events_minute")
    warehouse = Warehouse.scratch(spark)
    catalog = Catalog.over_events(events(spark, data_dir))
    declared.store_fact(warehouse, spec, catalog)
    declared.check(
        warehouse,
        spec,
        catalog,
        [lane.name for lane in registered_lanes(spark, data_dir)],
        now,
    )
    return warehouse.table(f"{spec.name}_lane_checks").read()


def gated_fact_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the count rollup for each lane and day that passes the quality gates, and return the stored report."""
    lane_names = [lane.name for lane in registered_lanes(spark, data_dir)]
    return gates.publish_gated(
        Warehouse.scratch(spark),
        rollups.events_minute(events(spark, data_dir)),
        lane_names,
    )


def _materialize(spec: TableSpec, df: DataFrame) -> DataFrame:
    return Warehouse.scratch(df.sparkSession).table(spec).replace(df).read()
