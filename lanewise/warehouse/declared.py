"""Fact tables declared in YAML specs, built in one batch or updated incrementally as modules that lanes enable."""

from __future__ import annotations

import logging
from collections import ChainMap
from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.clock import Period
from lanewise.lanes import Lane, create_lanes_df
from lanewise.operators import views
from lanewise.sources.tables import ALL_PARTITIONS, PartitionFilter, Table, TableSpec
from lanewise.specs import FactSpec, SpecError, audit_lanes, build_fact, check_fact
from lanewise.specs.model import MERGE_FUNCTIONS
from lanewise.warehouse import layers
from lanewise.warehouse.store import Warehouse

log = logging.getLogger(__name__)


class AuditResult(NamedTuple):
    """A fact's failed table-level checks, and the lanes that failed any lane-level check."""

    failed_checks: list[str]
    failed_lanes: list[str]

    @property
    def passed(self) -> bool:
        """Whether all checks passed."""
        return not (self.failed_checks or self.failed_lanes)


def fact_table(warehouse: Warehouse, spec: FactSpec, fact: DataFrame) -> Table:
    """Return the table for a declared fact: the built-in table of the same name, or one configured from the spec."""
    table_spec = TableSpec.like(
        spec.name,
        fact,
        sort_by=spec.order_by or (spec.bucket_column, *spec.keys),
        dated_by=spec.bucket_column if spec.split_by_date else None,
        lane_column="lane" if "lane" in spec.keys else None,
        retention=spec.retention,
        partials=tuple(
            (name, merge_func)
            for name, merge_func in spec.partials
            if name in fact.columns
        ),
        restricted=spec.restricted,
    )
    return warehouse.table(layers.BUILT_IN.get(spec.name, table_spec))


def write(
    warehouse: Warehouse, spec: FactSpec, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run the initial load of a declared fact and return the stored rows. Use a backfill for later builds."""
    if (
        spec.name in warehouse.table_names()
        and not warehouse.table(spec.name).is_empty()
    ):
        raise FileExistsError(f"{spec.name} already has rows; backfill it instead")
    return store_fact(warehouse, spec, tables).read()


def store_fact(
    warehouse: Warehouse,
    spec: FactSpec,
    tables: Mapping[str, DataFrame],
    period: Period | None = None,
    partitions: PartitionFilter = ALL_PARTITIONS,
) -> Table:
    """Overwrite `partitions` of a fact table and of its released feature table, if any.

    `partitions` must correspond to `period`. If the spec is invalid, neither table is written.
    """
    if spec.restricted and spec.name in warehouse.catalog():
        raise SpecError(
            f"{spec.name} is already open to SQL and cannot be restricted; give the fact a new name"
        )
    fact = build_fact(spec, tables, period)
    table = fact_table(warehouse, spec, fact)
    outputs = {table.spec: fact}
    if release := spec.release:
        features = build_fact(release, tables, period).select(
            release.bucket_column, *release.keys, *release.features
        )
        outputs[fact_table(warehouse, release, features).spec] = features
    warehouse.replace_all(outputs, partitions)
    return table


def check(
    warehouse: Warehouse,
    spec: FactSpec,
    tables: Mapping[str, DataFrame],
    lanes: Sequence[str],
    now: datetime,
) -> AuditResult:
    """Run all quality checks declared for a stored fact, and save the full reports whether or not they pass.

    Table-level results go to `<fact>_checks`, and the results for each of `lanes` to `<fact>_lane_checks`.
    """
    fact = warehouse.table(spec.name).read()
    table_failures = (
        warehouse.save(f"{spec.name}_checks", check_fact(spec, fact))
        .where("NOT passed")
        .collect()
    )
    failed_lanes = []
    if spec.lane_checks:
        report = audit_lanes(
            spec, fact, tables, create_lanes_df(warehouse.spark, lanes), now
        )
        lane_failures = (
            warehouse.save(f"{spec.name}_lane_checks", report)
            .where("NOT passed")
            .collect()
        )
        failed_lanes = sorted({row.lane for row in lane_failures})
    result = AuditResult(
        [f"{row.check} of {row.subject}" for row in table_failures], failed_lanes
    )
    if not result.passed:
        log.warning("%s failed its quality checks: %s", spec.name, result)
    return result


def add_module(warehouse: Warehouse, spec_yaml: str) -> Table:
    """Register a declared fact as a module. Ingestion then updates it from each lane that lists it in `facts`.

    Run a backfill to include events that are already stored.
    """
    spec = FactSpec.from_yaml(spec_yaml)
    if spec.name in layers.BUILT_IN:
        raise SpecError(f"{spec.name} is a built-in table")
    if spec.release:
        raise SpecError(
            f"lanes cannot keep a release current, so {spec.name} cannot have security or ml_features"
        )
    if not spec.partials:
        raise SpecError(
            f"a module is built batch by batch, so {spec.name} can only use {', '.join(MERGE_FUNCTIONS)}"
        )
    if spec.inputs != ("parsed_all",) or "lane" not in spec.keys:
        raise SpecError(
            f"lanes share a module, so {spec.name} must read parsed_all alone and have the key lane"
        )
    table = fact_table(warehouse, spec, build_fact(spec, warehouse.catalog()))
    if not table.is_empty() and warehouse.table(spec.name).spec != table.spec:
        raise SpecError(
            f"{spec.name} is stored with other columns or settings; backfill it in full first"
        )
    table.create()
    warehouse.register_module(spec_yaml)
    return table


def build_module_rows(
    warehouse: Warehouse,
    parsed: DataFrame,
    lanes: Sequence[Lane],
    period: Period | None = None,
) -> dict[TableSpec, DataFrame]:
    """Build each declared module's rows from the `parsed` events of lanes enabling it, optionally within `period`."""
    outputs = {}
    for spec in warehouse.declared_modules():
        if enabled_lanes := [lane.name for lane in lanes if spec.name in lane.facts]:
            events = views.parsed_all(parsed).where(F.col("source").isin(enabled_lanes))
            fact = build_fact(
                spec, ChainMap({"parsed_all": events}, warehouse.catalog()), period
            )
            outputs[fact_table(warehouse, spec, fact).spec] = fact
    return outputs
