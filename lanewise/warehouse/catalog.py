"""A catalog of named tables and views that supports read-only SQL queries."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.operators import (
    cdc,
    delivery,
    dimensions,
    entities,
    incidents,
    rollups,
    series,
    services,
    surprisal,
    tickets,
    views,
)
from lanewise.warehouse import layers

# Maps each view to its builder and input tables. Inputs that are not built in must be imported under these names.
# The per-service views read `parsed`, which stores the dimensions as columns, to avoid parsing JSON.
VIEWS: dict[str, tuple[Callable[..., DataFrame], tuple[str, ...]]] = {
    "vw_events": (views.events, ("parsed_all",)),
    "vw_alerts": (views.alerts, ("parsed_all",)),
    "vw_changes": (views.changes, ("parsed_all",)),
    "vw_changes_by_service": (views.changes_by_service, ("parsed",)),
    "vw_alerts_by_service": (views.alerts_by_service, ("parsed",)),
    "vw_comments": (views.comments, ("parsed_all",)),
    "vw_events_enriched": (views.events_enriched, ("parsed_all", layers.SCORES.name)),
    "vw_events_rate_minute": (views.events_rate_minute, (layers.COUNTS.name,)),
    "vw_latency_p95_minute": (views.latency_p95_minute, (layers.LATENCY.name,)),
    "vw_documents": (cdc.live_documents, (layers.DOCUMENTS.name,)),
    "vw_latency_hour": (rollups.latency_hour, (layers.LAG_HISTOGRAM.name,)),
    "vw_errors_minute": (rollups.errors_minute, ("parsed_all",)),
    "vw_entity_state": (entities.latest_state, ("parsed_all",)),
    "vw_order_retry_recovery": (entities.order_retry_recovery, ("parsed_all",)),
    "vw_event_entropy": (surprisal.event_entropy, ("parsed_all",)),
    "vw_rate_anomalies": (series.rate_anomalies, ("parsed_all",)),
    "vw_alerts_per_service": (services.alerts_per_service, ("parsed",)),
    "vw_mttd": (services.mean_time_to_detect, ("parsed",)),
    "vw_mttr": (incidents.mean_time_to_resolve, ("parsed",)),
    "vw_change_failure_rate": (incidents.change_failure_rate, ("parsed",)),
    "vw_deploys_before_incidents": (incidents.deploys_before_incidents, ("parsed",)),
    "vw_api_calls_before_outage": (incidents.api_calls_before_outage, ("parsed",)),
    "vw_event_dims": (dimensions.canonical_dims, ("parsed_all", "dim_service")),
    "vw_alerts_with_service": (services.alerts_with_service, ("parsed", "dim_service")),
    "vw_service_health_daily": (
        services.health_daily,
        ("parsed", "dim_service", "severity_map"),
    ),
    "vw_ticket_changes": (tickets.moves_into, ("parsed_tickets",)),
    "vw_ticket_resolution_time": (tickets.resolution_time, ("parsed_tickets",)),
    "vw_incidents_after_tickets": (
        incidents.incidents_after_tickets,
        ("parsed_tickets", "parsed_all"),
    ),
    "vw_comments_per_ticket": (
        tickets.comments_per_ticket,
        ("team_comments", "parsed_tickets"),
    ),
    "vw_ticket_commits": (delivery.commit_links, ("parsed_commits",)),
    "vw_lead_time": (delivery.lead_time, ("parsed_commits", "parsed_all")),
    "vw_ticket_delivery": (
        delivery.delivery_trace,
        ("parsed_tickets", "parsed_commits", "parsed_all"),
    ),
}


class Catalog(Mapping[str, DataFrame]):
    """The given tables plus every view whose inputs are available. Each lookup reads the current data."""

    def __init__(
        self, spark: SparkSession, tables: Mapping[str, Callable[[], DataFrame]]
    ) -> None:
        self.spark = spark
        self._readers = dict(tables)
        for name, (build_view, inputs) in VIEWS.items():
            if all(table in tables for table in inputs):
                self._readers[name] = partial(self._view, build_view, inputs)

    @classmethod
    def over_events(
        cls, parsed: DataFrame, lanes: Iterable[str] = (), **extra_tables: DataFrame
    ) -> Catalog:
        """Create a catalog without stored layers, computing lane tables and rollups from `parsed` on demand."""
        base_tables = {"parsed": parsed, "parsed_all": parsed, **extra_tables}
        tables = {name: partial(df.select, "*") for name, df in base_tables.items()}
        tables |= {
            f"parsed_{lane}": partial(parsed.where, F.col("source") == lane)
            for lane in lanes
        }
        tables |= {
            module.table.name: partial(module.build, parsed)
            for module in layers.FACT_MODULES.values()
        }
        return cls(parsed.sparkSession, tables)

    def __getitem__(self, name: str) -> DataFrame:
        return self._readers[name]()

    def __contains__(self, name: object) -> bool:
        return name in self._readers

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self._readers))

    def __len__(self) -> int:
        return len(self._readers)

    def register(self, names: Iterable[str] | None = None) -> None:
        """Register `names` (all by default) as temporary views over a snapshot of the current data."""
        for name in self if names is None else names:
            self[name].createOrReplaceTempView(f"`{name}`")

    def select(
        self, statement: str, parameters: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Query the current data. `parameters` are bound to `:name` markers as values, never interpolated as SQL."""
        query = statement.strip().rstrip(";").strip()
        if not query:
            raise ValueError("the statement is empty")
        self.register(
            name
            for name in self
            if re.search(rf"\b{re.escape(name)}\b", query, re.IGNORECASE)
        )
        try:
            # Only queries are valid inside parentheses, so Spark rejects any statement that would modify state.
            return self.spark.sql(f"({query}\n)", args=dict(parameters or {}))
        except ParseException as error:
            raise ValueError(
                f"not a valid SELECT statement: {error.getMessage()}"
            ) from error

    def _view(
        self, build_view: Callable[..., DataFrame], inputs: tuple[str, ...]
    ) -> DataFrame:
        return build_view(*(self[name] for name in inputs))
