"""The warehouse: a root directory containing the lane registry, tables, stream checkpoints and outputs."""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import asdict, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lanewise.functions.clock import timestamp_lit
from lanewise.lanes import Lane, find_lane
from lanewise.operators import views
from lanewise.session import run_concurrently, new_scratch_dir
from lanewise.sources.files import Folder, validate_folder_name
from lanewise.sources.metadata import MetadataStore, AtomicOutput
from lanewise.sources.tables import (
    ALL_PARTITIONS,
    Batch,
    PartitionFilter,
    Table,
    TableSpec,
)
from lanewise.specs import FactSpec
from lanewise.warehouse import layers
from lanewise.warehouse.catalog import Catalog


class Warehouse:
    """A warehouse stored at `root`, which must be accessible from every executor."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, root)
        self._registry = MetadataStore(Folder(spark, self._folder.path("lanes")))
        self._modules = MetadataStore(Folder(spark, self._folder.path("modules")))

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the session's shared scratch directory."""
        return cls(spark, new_scratch_dir(spark))

    def path(self, name: str) -> str:
        """Return the full path of `name` under the warehouse root."""
        return self._folder.path(name)

    def table(self, spec: TableSpec | str) -> Table:
        """Return the table for a spec, or look up a built-in or stored table by name."""
        if isinstance(spec, str) and spec not in layers.BUILT_IN:
            return Table.open(
                self.spark, self._table_path(spec, spec in self._names("restricted"))
            )
        spec = layers.BUILT_IN[spec] if isinstance(spec, str) else spec
        return Table(self.spark, self._table_path(spec.name, spec.restricted), spec)

    def table_names(self) -> list[str]:
        """List the tables that have been declared or written, including restricted tables."""
        return self._names("tables") + self._names("restricted")

    def append_all(
        self,
        dfs_by_spec: Mapping[TableSpec, DataFrame],
        batch: Batch | None = None,
        last_arrival: int | None = None,
    ) -> None:
        """Append to multiple tables concurrently."""
        writes = [
            partial(self.table(spec).append, df, batch, last_arrival)
            for spec, df in dfs_by_spec.items()
        ]
        run_concurrently(self.spark, writes)

    def replace_all(
        self,
        dfs_by_spec: Mapping[TableSpec, DataFrame],
        partition_filter: PartitionFilter = ALL_PARTITIONS,
    ) -> None:
        """Overwrite the partitions matching `partition_filter` in multiple tables concurrently."""
        writes = [
            partial(self.table(spec).replace, df, partition_filter)
            for spec, df in dfs_by_spec.items()
        ]
        run_concurrently(self.spark, writes)

    def save(self, name: str, df: DataFrame, **table_options) -> DataFrame:
        """Create or overwrite the table `name` with `df` and read it back."""
        return (
            self.table(
                layers.BUILT_IN.get(name) or TableSpec.like(name, df, **table_options)
            )
            .replace(df)
            .read()
        )

    def output(self, kind: str, name: str) -> AtomicOutput:
        """Return the output `name` of the given `kind`: snapshots, panels or models."""
        return AtomicOutput(
            self.spark,
            self.path(
                f"outputs/{kind}/{validate_folder_name(name, kind.removesuffix('s'))}"
            ),
        )

    def set_up(self, lanes: Sequence[Lane] = ()) -> None:
        """Create the shared tables and register `lanes`. This operation is idempotent."""
        for spec in (*layers.LANE_TABLES, layers.SCORES):
            self.table(spec).create()
        self.add_lanes(lanes)

    def add_lanes(self, lanes: Sequence[Lane]) -> None:
        """Upsert `lanes` into the registry.

        Lanes added together share a reader: a single stream with a single checkpoint. A lane that is new, or whose
        version or topic has changed, gets a new reader and starts from the earliest offset. Rows from its previous
        version are first dropped from every table so that the replay replaces them; stop its stream beforehand.
        """
        if len({lane.name for lane in lanes}) < len(lanes):
            raise ValueError("each lane needs a name of its own")
        registered = self._registry.read().get("lanes", {})
        lanes_to_replay = [
            lane.name
            for lane in lanes
            if lane.name in registered
            and (registered[lane.name]["topic"], registered[lane.name]["version"])
            != (lane.topic, lane.version)
        ]
        if lanes_to_replay:
            for spec in (*layers.LANE_TABLES, *self.declared_modules()):
                self.table(spec.name).drop(PartitionFilter(lanes=lanes_to_replay))
        reader_ids = {
            name: entry["reader"]
            for name, entry in registered.items()
            if name not in lanes_to_replay
        }
        new_reader_id = _generate_reader_id()
        entries = {
            lane.name: {
                **asdict(lane),
                "facts": list(lane.facts),
                "reader": reader_ids.get(lane.name, new_reader_id),
            }
            for lane in lanes
        }
        new_topics = sorted(
            {lane.topic for lane in lanes if lane.name not in reader_ids}
        )
        updates = {
            "lanes": entries,
            "topics": {new_reader_id: new_topics} if new_topics else {},
        }
        self._registry.update(
            lambda registry: {
                key: registry.get(key, {}) | updates[key] for key in updates
            }
        )

    def readers(self) -> dict[str, list[Lane]]:
        """Return the registered lanes, grouped by the ID of the reader that tracks their offsets."""
        lanes_by_reader = defaultdict(list)
        for entry in self._registry.read().get("lanes", {}).values():
            lanes_by_reader[entry.pop("reader")].append(
                Lane(**{**entry, "facts": tuple(entry["facts"])})
            )
        return dict(lanes_by_reader)

    def own_reader(self, name: str) -> str:
        """Return the ID of a dedicated reader for the lane `name`, assigning one if needed.

        A lane can only be split from a shared reader that has not run yet, as it has no checkpoint of its own.
        """
        lane = find_lane(self.lanes(), name)
        reader_id, reader_lanes = next(
            (reader_id, lanes)
            for reader_id, lanes in self.readers().items()
            if lane in lanes
        )
        if len(reader_lanes) == 1:
            return reader_id
        other_lanes = [other for other in reader_lanes if other != lane]
        if self._folder.exists(f"positions/{reader_id}"):
            other_names = ", ".join(other.name for other in other_lanes)
            raise ValueError(
                f"{name} shares its read position with {other_names}; run them together, or replay {name}"
            )
        new_reader_id = _generate_reader_id()

        def reassign_lane(registry: dict) -> dict:
            topics = {
                new_reader_id: [lane.topic],
                reader_id: sorted({other.topic for other in other_lanes}),
            }
            entry = registry["lanes"][name] | {"reader": new_reader_id}
            return {
                "lanes": registry["lanes"] | {name: entry},
                "topics": registry["topics"] | topics,
            }

        self._registry.update(reassign_lane)
        return new_reader_id

    def subscription(self, reader_id: str) -> list[str]:
        """Return the reader's original topics, even if a lane has moved: a stream cannot resume with fewer topics."""
        return self._registry.read()["topics"][reader_id]

    def lanes(self) -> list[Lane]:
        """Return the registered lanes, sorted by name."""
        return sorted(
            (lane for group in self.readers().values() for lane in group),
            key=lambda lane: lane.name,
        )

    def register_module(self, spec_yaml: str) -> None:
        """Persist a declared fact module's spec for use by subsequent ingestion runs."""
        self._modules.update(
            lambda modules: modules | {FactSpec.from_yaml(spec_yaml).name: spec_yaml}
        )

    def declared_modules(self) -> list[FactSpec]:
        """Return the fact modules that lanes can enable in addition to the built-in ones."""
        return [
            FactSpec.from_yaml(spec_yaml) for spec_yaml in self._modules.read().values()
        ]

    def events(
        self,
        lane: str | None = None,
        arrived_since: datetime | None = None,
        days: PartitionFilter = ALL_PARTITIONS,
    ) -> DataFrame:
        """Read parsed events for one lane or all lanes, pruning partitions to the event dates in `days`.

        Late-arriving events can have any event date, so `arrived_since` prunes on arrival partitions.
        """
        events_df = self.table(layers.PARSED).scan(
            replace(days, lanes=None if lane is None else [lane]), arrived_since
        )
        if arrived_since:
            events_df = events_df.where(
                events_df["ts_ingest"] >= timestamp_lit(arrived_since)
            )
        return events_df.select(*views.EVENT_COLUMNS)

    def catalog(self, days: PartitionFilter = ALL_PARTITIONS) -> Catalog:
        """Build a catalog of all tables and views, including `parsed_<lane>` and `fact_<module>_<lane>` per lane.

        Date-partitioned tables are filtered to `days` and expose the `dt` column for partition pruning.
        Restricted tables are excluded.
        """

        def read_events(partition_filter: PartitionFilter) -> DataFrame:
            return views.parsed_all(self._read(layers.PARSED.name, partition_filter))

        loaders = {
            name: partial(self._read, name, days)
            for name in (*layers.BUILT_IN, *self._names("tables"))
        }
        for lane in self.lanes():
            lane_filter = replace(days, lanes=[lane.name])
            loaders[f"parsed_{lane.name}"] = partial(read_events, lane_filter)
            for module in layers.FACT_MODULES.keys() & lane.facts:
                table_name = layers.FACT_MODULES[module].table.name
                loaders[f"fact_{module}_{lane.name}"] = partial(
                    self._read, table_name, lane_filter
                )
        return Catalog(self.spark, loaders | {"parsed_all": partial(read_events, days)})

    def obsolete(self) -> list[str]:
        """List orphaned paths from earlier runs: expired data, superseded data and incomplete writes.

        Deleting them is left to an operator or a storage lifecycle rule. Call this only while no job is writing.
        """
        outputs = [
            self.output(*path.split("/")[1:3])
            for path in self._folder.glob("outputs/*/*")
        ]
        stores = [
            *map(self.table, self.table_names()),
            *outputs,
            self._registry,
            self._modules,
        ]
        return [path for store in stores for path in store.obsolete()]

    def _read(self, name: str, partition_filter: PartitionFilter) -> DataFrame:
        return self.table(name).read(partition_filter, with_dates=True)

    def _names(self, subdir: str) -> list[str]:
        return [path.split("/")[1] for path in self._folder.glob(f"{subdir}/*/_meta")]

    def _table_path(self, name: str, restricted: bool) -> str:
        return self.path(
            f"{'restricted' if restricted else 'tables'}/{validate_folder_name(name, 'table')}"
        )


def _generate_reader_id() -> str:
    return f"lanes-{uuid.uuid4().hex[:12]}"
