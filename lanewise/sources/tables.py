"""Tables stored as plain partitioned Parquet, readable by any Spark or SQL engine:

    <table>/[lane=<lane>/]dt=<date>/[arrival_dt=<date>/]batch_id=<write>/part-*.parquet

A table partitioned by key rather than by time has `key_bucket=<hash>` in place of lanes and dates.

Every write is staged first, and its directories are then renamed into place. A micro-batch has a deterministic
`batch_id`, so retries are idempotent. A rewrite records the directories it replaces in a manifest, so the next job to
open the table can complete an interrupted swap. Replaced directories written by an earlier run are never deleted;
they are archived in `_replaced`.
"""

from __future__ import annotations

import calendar
import re
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, replace
from datetime import date, datetime
from functools import cached_property
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lanewise.functions.clock import MINUTE, datetime_to_bucket, date_of, utc_date
from lanewise.functions.text import null_to_empty
from lanewise.operators.filters import tag_date_partition
from lanewise.operators.merging import merge_partials
from lanewise.operators.skew import repartition_for_write
from lanewise.session import RECOMMENDED_SETTINGS, setting
from lanewise.sources.files import Folder
from lanewise.sources.metadata import MetadataStore

_EMPTY_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
# A batch ID holds the writer, its batch number or UUID, and optionally the latest arrival minute of the rows.
_BATCH_ID = re.compile(
    r"batch_id=(?P<writer>[^@]+)-(?P<number>\w+)(?:@(?P<last_arrival>-?\d+))?"
)
_APPENDED, _MERGED = "appended", "merged"
_KEY_BUCKET = "key_bucket"
_LISTING_JOB_THRESHOLD = "spark.sql.sources.parallelPartitionDiscovery.threshold"
# Target size per task for large writes, in compressed bytes. Sorting needs about eight times as much memory.
_WRITE_TASK_BYTES = "32m"

_swap_locks: dict[str, threading.Lock] = {}


class RewriteConflict(RuntimeError):
    """Raised when a concurrent job replaced the rows being rewritten. The failed rewrite changes nothing."""


class Batch(NamedTuple):
    """One micro-batch of a named stream. A table commits each batch only once."""

    stream: str
    number: int


@dataclass(frozen=True)
class Retention:
    """The retention period for date partitions, in calendar years, days, or both."""

    days: int = 0
    years: int = 0

    def keeps(self, day: date, today: date) -> bool:
        """Return whether `day` plus the retention period is after `today`."""
        year = min(day.year + self.years, date.max.year)
        anniversary = date(
            year, day.month, min(day.day, calendar.monthrange(year, day.month)[1])
        )
        return (today - anniversary).days < self.days


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and storage layout.

    `dated_by` is the date or UTC timestamp column that partitions the table, and `arrived_by` is a second one that
    subpartitions each date. Each value of `lane_column` has its own partitions. Rows that share a key are merged,
    either by combining their `partials` (columns paired with 'sum', 'min' or 'max') or with a `merge` function. If
    `keys` is set, a read merges only the keys with appended rows. `key_buckets` hash-partitions the table by its
    `keys` and must not change once the table has data. A `restricted` table is stored separately and not exposed
    to SQL.
    """

    name: str
    schema: str
    sort_by: tuple[str, ...] = ()
    dated_by: str | None = None
    arrived_by: str | None = None
    lane_column: str | None = None
    retention: Retention | None = None
    partials: tuple[tuple[str, str], ...] = ()
    merge: Callable[[DataFrame], DataFrame] | None = None
    keys: tuple[str, ...] = ()
    key_buckets: int | None = None
    restricted: bool = False

    @classmethod
    def like(cls, name: str, rows: DataFrame, **layout) -> TableSpec:
        """Create a table spec with the schema of `rows`."""
        if reserved := [
            column
            for column in rows.columns
            if column.lower() in ("dt", "arrival_dt", "batch_id")
        ]:
            raise ValueError(
                f"rename {', '.join(reserved)} in {name}; tables use that name for their folders"
            )
        return cls(
            name,
            ", ".join(f"`{column}` {dtype}" for column, dtype in rows.dtypes),
            **layout,
        )

    @cached_property
    def struct(self) -> StructType:
        """The schema as a `StructType`."""
        return StructType.fromDDL(self.schema)

    @property
    def date_columns(self) -> dict[str, str]:
        """A mapping from each date partition column to its source column."""
        return {
            level: column
            for level, column in (
                ("dt", self.dated_by),
                ("arrival_dt", self.arrived_by),
            )
            if column
        }

    @property
    def partition_columns(self) -> list[str]:
        """The partition columns above `batch_id`, in directory order."""
        return [
            *filter(None, [self.lane_column, self.key_buckets and _KEY_BUCKET]),
            *self.date_columns,
        ]

    def with_dates(self, rows: DataFrame) -> DataFrame:
        """Select the table's columns from `rows` and append the `date_columns`."""
        dtypes = dict(rows.dtypes)
        dates = [
            tag_date_partition(
                F.col(column) if dtypes[column] == "date" else utc_date(column),
                level,
                column,
            )
            for level, column in self.date_columns.items()
        ]
        return rows.select(*self.struct.names, *dates)

    def merged(self, rows: DataFrame) -> DataFrame:
        """Select the table's columns from `rows`, merged to one row per key if `merge` or `partials` is set."""
        rows = rows.select(*self.struct.names)
        if self.merge:
            return self.merge(rows)
        return merge_partials(rows, dict(self.partials)) if self.partials else rows


@dataclass(frozen=True)
class PartitionFilter:
    """A filter on `lanes` and on dates from `start` to `end`, inclusive. None means unbounded."""

    start: date | None = None
    end: date | None = None
    lanes: Collection[str] | None = None

    def covers(self, lane: str | None, day: date | None) -> bool:
        """Return whether a partition matches. `lane` or `day` is None if the table is not partitioned by it."""
        in_lanes = lane is None or self.lanes is None or lane in self.lanes
        return in_lanes and (
            day is None or (self.start or date.min) <= day <= (self.end or date.max)
        )


ALL_PARTITIONS = PartitionFilter()


class _Part(NamedTuple):
    """The directory created by one write in one partition."""

    path: str
    lane: str | None
    day: date | None
    arrival_day: date | None
    write: re.Match

    @property
    def partition(self) -> str:
        return self.path.rpartition("/")[0]

    @property
    def merged(self) -> bool:
        return self.write["writer"] == _MERGED

    def arrived_before(self, cutoff: datetime) -> bool:
        earlier_minute = self.write["last_arrival"] and int(
            self.write["last_arrival"]
        ) < datetime_to_bucket(cutoff, MINUTE)
        return earlier_minute or (self.arrival_day or date.max) < date_of(cutoff)


class Table:
    """A stored Parquet table described by a `TableSpec`."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec) -> None:
        self.spark = spark
        self.spec = spec
        self._folder = Folder(spark, root)

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> Table:
        """Open the table at `root` using its stored schema and layout."""
        if not (metadata := MetadataStore(Folder(spark, root)).read()):
            raise FileNotFoundError(f"no table is stored in {root}")
        metadata |= {
            "sort_by": tuple(metadata["sort_by"]),
            "keys": tuple(metadata["keys"]),
            "retention": metadata["retention"] and Retention(**metadata["retention"]),
            "partials": tuple(metadata["partials"].items()),
        }
        return cls(spark, root, TableSpec(**metadata))

    def create(self) -> None:
        """Write the table metadata, preserving any existing rows."""
        metadata = asdict(replace(self.spec, merge=None))
        metadata |= {
            "sort_by": [*self.spec.sort_by],
            "keys": [*self.spec.keys],
            "partials": dict(self.spec.partials),
        }
        MetadataStore(self._folder).update(lambda _: metadata)

    def dates(self, scope: PartitionFilter = ALL_PARTITIONS) -> list[date]:
        """Return the partition dates that have rows, oldest first."""
        return sorted({part.day for part in self._parts(scope)} - {None})

    def lanes(self) -> list[str]:
        """Return the lanes that have rows, based on the partition paths."""
        return sorted({part.lane for part in self._parts()} - {None})

    def is_empty(self) -> bool:
        """Return whether the table has no committed parts."""
        return not self._parts()

    def has(self, batch: Batch | None) -> bool:
        """Return whether this micro-batch has already been committed."""
        return (
            batch is not None
            and self._last_batches().get(batch.stream, -1) >= batch.number
        )

    def read(
        self, scope: PartitionFilter = ALL_PARTITIONS, with_dates: bool = False
    ) -> DataFrame:
        """Read the table, with one row per key if it merges. `with_dates` adds the date columns for partition pruning.

        Only the partitions or keys appended to since their last compaction are shuffled.
        """
        parts, spec = self._parts(scope), self.spec
        uncompacted_parts = (
            _find_parts_to_compact(parts) if spec.merge or spec.partials else []
        )
        rows = self._scan(list(set(parts) - set(uncompacted_parts)))
        if uncompacted_parts:
            rows = self._merge(uncompacted_parts).unionByName(rows)
        return rows if with_dates else rows.drop(*spec.date_columns)

    def scan(
        self,
        scope: PartitionFilter = ALL_PARTITIONS,
        arrived_since: datetime | None = None,
    ) -> DataFrame:
        """Read the stored rows without merging, including their date partition columns.

        `arrived_since` prunes directories whose paths show only earlier arrivals. It does not filter individual rows.
        """
        parts = self._parts(scope)
        return self._scan(
            [
                part
                for part in parts
                if not (arrived_since and part.arrived_before(arrived_since))
            ]
        )

    def append(
        self,
        rows: DataFrame,
        batch: Batch | None = None,
        last_arrival: int | None = None,
    ) -> Table:
        """Append `rows`, unless `batch` has already been committed.

        `last_arrival` is the minute bucket of the latest arrival in `rows`, if known.
        """
        if not self.has(batch):
            batch_id = (
                f"{batch.stream}-{batch.number}"
                if batch
                else f"{_APPENDED}-{uuid.uuid4().hex}"
            )
            staging_dir = self._stage(rows)
            self._move_in(
                staging_dir,
                batch_id if last_arrival is None else f"{batch_id}@{last_arrival}",
            )
            if batch:
                self._folder.create_text(
                    f"_batches/{batch_id}", "", f"_batches/{uuid.uuid4().hex}"
                )
                self._folder.remove_if_made_here(
                    f"_batches/{batch.stream}-{batch.number - 1}"
                )
            self._folder.remove_if_made_here(staging_dir)
        return self

    def replace(
        self, rows: DataFrame, scope: PartitionFilter = ALL_PARTITIONS
    ) -> Table:
        """Overwrite the partitions in `scope` with `rows`, which must fall within `scope` and have unique keys."""
        self._swap(self._whole_parts(scope), rows)
        return self

    def drop(self, scope: PartitionFilter) -> list[str]:
        """Drop only the partitions in `scope`. Return the archive paths of those written by earlier runs."""
        return self._set_aside(
            [part.path for part in self._whole_parts(scope)], uuid.uuid4().hex
        )

    def compact(self, start: date | None = None, end: date | None = None) -> Table:
        """Compact partitions with appended rows into merged, sorted, well-sized files. Later appends are preserved."""
        if parts := _find_parts_to_compact(self._parts(PartitionFilter(start, end))):
            self._swap(parts, self.spec.merged(self._scan(parts)))
        return self

    def obsolete(self) -> list[str]:
        """Return the paths that are no longer part of the table. Call this only while no job is writing to it."""
        self._finish_swaps()
        unused_paths = self._folder.glob("_replaced/*") + self._folder.glob(
            "_staging/*"
        )
        return [
            *map(self._folder.path, unused_paths),
            *MetadataStore(self._folder).obsolete(),
        ]

    def _last_batches(self) -> dict[str, int]:
        commit_markers = (
            path.removeprefix("_batches/").rpartition("-")
            for path in self._folder.glob("_batches/*-*")
        )
        return dict(
            sorted((stream, int(number)) for stream, _, number in commit_markers)
        )

    def _list(self, scope: PartitionFilter) -> list[_Part]:
        self._finish_swaps()
        paths = self._folder.glob(
            "/".join(
                f"{level}=*" for level in (*self.spec.partition_columns, "batch_id")
            )
        )
        parts = (_parse_part_path(path, self.spec.lane_column) for path in paths)
        return [part for part in parts if scope.covers(part.lane, part.day)]

    def _parts(self, scope: PartitionFilter = ALL_PARTITIONS) -> list[_Part]:
        """List the parts in `scope`, excluding those of uncommitted micro-batches."""
        last_batches = self._last_batches()

        def is_committed(writer: str, number: str) -> bool:
            return writer in (_APPENDED, _MERGED) or int(number) <= last_batches.get(
                writer, -1
            )

        return [
            part
            for part in self._list(scope)
            if is_committed(*part.write.group("writer", "number"))
        ]

    def _whole_parts(self, scope: PartitionFilter) -> list[_Part]:
        """List all parts in `scope`, committed or not, using the stored partition layout."""
        if scope.lanes is not None and not self.spec.lane_column:
            raise ValueError(f"{self.spec.name} is not split by lane")
        stored_table = (
            self.open(self.spark, self._folder.root)
            if MetadataStore(self._folder).read()
            else self
        )
        if (
            scope != ALL_PARTITIONS
            and stored_table.spec.partition_columns != self.spec.partition_columns
        ):
            raise ValueError(
                f"{self.spec.name} is stored in another layout, so it can only be replaced in full"
            )
        return stored_table._list(scope)

    def _merge(self, parts: list[_Part]) -> DataFrame:
        """Merge `parts` to one row per key. If `keys` is set, compacted rows with no new appends bypass the merge."""
        spec, keys = self.spec, list(self.spec.keys)
        if not keys:
            return spec.with_dates(spec.merged(self._scan(parts)))
        compacted = self._scan([part for part in parts if part.merged])
        delta = self._scan([part for part in parts if not part.merged])
        unchanged, changed = (
            compacted.join(delta.select(keys), keys, how)
            for how in ("left_anti", "left_semi")
        )
        return unchanged.select(delta.columns).unionByName(
            spec.with_dates(spec.merged(delta.unionByName(changed)))
        )

    def _scan(self, parts: list[_Part]) -> DataFrame:
        schema = StructType(list(self.spec.struct))
        for level in self.spec.date_columns:
            schema.add(level, "date")
        if parts:
            reader = self.spark.read.schema(schema.add("batch_id", "string")).option(
                "basePath", self._folder.root
            )
            # Above this threshold Spark runs a listing job with one task per path, which only helps for very many paths.
            if self.spark.conf.get(_LISTING_JOB_THRESHOLD, None) is None:
                self.spark.conf.set(
                    _LISTING_JOB_THRESHOLD, RECOMMENDED_SETTINGS[_LISTING_JOB_THRESHOLD]
                )
            rows = reader.parquet(
                *sorted(self._folder.path(part.path) for part in parts)
            )
        else:
            rows = self.spark.createDataFrame([], schema).limit(0)
        if any(part.lane == "" for part in parts):
            rows = rows.withColumn(
                self.spec.lane_column, null_to_empty(self.spec.lane_column)
            )
        dates = [
            tag_date_partition(F.col(level), level, column)
            for level, column in self.spec.date_columns.items()
        ]
        return rows.select(*self.spec.struct.names, *dates)

    def _stage(self, rows: DataFrame) -> str:
        """Write `rows` to a staging directory in the table's layout and return its relative path."""
        dtypes = {
            column.name: column.dataType.simpleString() for column in self.spec.struct
        }
        casts = (
            f"cast(`{name}` as {dtype}) `{name}`" for name, dtype in dtypes.items()
        )
        partition_columns = self.spec.partition_columns
        rows = self.spec.with_dates(rows.selectExpr(*casts))
        if self.spec.key_buckets:
            rows = rows.withColumn(
                _KEY_BUCKET,
                F.pmod(F.xxhash64(*self.spec.keys), F.lit(self.spec.key_buckets)),
            )
        rows = repartition_for_write(rows, partition_columns)
        if sort_columns := [*partition_columns, *self.spec.sort_by]:
            rows = rows.sortWithinPartitions(*sort_columns)
        staging_dir = f"_staging/{uuid.uuid4().hex}"
        with setting(
            rows.sparkSession,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes",
            _WRITE_TASK_BYTES,
        ):
            rows.write.partitionBy(*partition_columns).parquet(
                f"{self._folder.reserve(staging_dir)}/rows"
            )
        self.create()
        return staging_dir

    def _move_in(self, staging_dir: str, batch_id: str) -> None:
        staged = self._folder.glob(
            "/".join(
                [
                    staging_dir,
                    "rows",
                    *(f"{level}=*" for level in self.spec.partition_columns),
                ]
            )
        )
        targets = (
            "/".join([*path.split("/")[3:], f"batch_id={batch_id}"]) for path in staged
        )
        self._folder.move_all(dict(zip(staged, targets)))

    def _swap(self, old_parts: list[_Part], rows: DataFrame) -> None:
        paths = [part.path for part in old_parts]
        try:
            staging_dir = self._stage(rows)
        finally:
            # Check on failure too: if `rows` reads from the old parts, a concurrent rewrite also fails the write.
            if not all(map(self._folder.exists, paths)):
                raise RewriteConflict(
                    f"{self.spec.name} was rewritten by another job meanwhile; run this one again"
                )
        self._folder.create_text(
            f"{staging_dir}/replaces", "\n".join(paths), f"{staging_dir}/draft"
        )
        self._finish_swaps()

    def _finish_swaps(self) -> None:
        with _swap_locks.setdefault(self._folder.root, threading.Lock()):
            for manifest in self._folder.glob("_staging/*/replaces"):
                _, swap_id, _ = manifest.split("/")
                self._set_aside(
                    list(filter(None, self._folder.read_text(manifest).split("\n"))),
                    swap_id,
                )
                self._move_in(f"_staging/{swap_id}", f"{_MERGED}-{swap_id}")
                self._set_aside([f"_staging/{swap_id}"], swap_id)

    def _set_aside(self, paths: list[str], swap_id: str) -> list[str]:
        """Delete the `paths` written by this run, archive the rest in `_replaced`, and return the archive paths."""
        moves = {
            path: f"_replaced/{swap_id}/{path}"
            for path in paths
            if not self._folder.remove_if_made_here(path)
        }
        self._folder.move_all(moves)
        return list(map(self._folder.path, moves.values()))


def _find_parts_to_compact(parts: list[_Part]) -> list[_Part]:
    """Return the parts of every partition that does not consist of a single merged write."""
    part_counts = Counter(part.partition for part in parts)
    return [
        part for part in parts if part_counts[part.partition] > 1 or not part.merged
    ]


def _parse_part_path(path: str, lane_column: str | None) -> _Part:
    *levels, batch_dir = path.split("/")
    values = dict(level.split("=", 1) for level in levels)
    lane = lane_column and unquote(
        values[lane_column].replace(_EMPTY_PARTITION_VALUE, "")
    )
    return _Part(
        path,
        lane,
        _parse_partition_date(values.get("dt")),
        _parse_partition_date(values.get("arrival_dt")),
        _BATCH_ID.fullmatch(batch_dir),
    )


def _parse_partition_date(value: str | None) -> date | None:
    if value is None:
        return None
    if value[0].isdigit() and not value.startswith("0000"):
        return date.fromisoformat(value)
    # Clamp the date: a bad producer clock can put an event outside Python's supported year range.
    return date.max if value.startswith("+") else date.min
