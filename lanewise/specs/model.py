"""The fact spec data model and its YAML parser."""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from importlib import resources

from lanewise.sources.tables import Retention

try:
    import yaml
except ImportError:
    yaml = None

BUCKET_COLUMNS = {"minute": "t_min", "hour": "t_hour", "day": "t_day"}
MEASURE_FUNCTIONS = (
    "count",
    "count_distinct",
    "sum",
    "min",
    "max",
    "avg",
    "last",
    "percentile",
    "ratio",
)
# Aggregates whose partial results can be merged across batches, mapped to the function that merges them.
MERGE_FUNCTIONS = {"count": "sum", "sum": "sum", "min": "min", "max": "max"}
# Supported per-lane quality checks and their required settings.
LANE_CHECKS = {
    "non_empty": ("above",),
    "dim_hygiene": ("dimensions",),
    "cardinality": ("dimension", "below"),
    "lateness": ("max_lag_ms", "max_share"),
    "latency": ("percentile", "below"),
    "drift": ("days", "tolerance"),
}

_MEASURE_PATTERN = re.compile(
    r"(?P<function>\w+)\(\s*(?:\*|(?P<column>\w+))?\s*(?:,\s*(?:(?P<percent>\d{1,2})|(?P<divisor>[A-Za-z_]\w*))\s*)?\)"
)
_CARDINALITY_CHECK_PATTERN = re.compile(r"max_(\w+)_cardinality")


class SpecError(ValueError):
    """Raised when a spec is invalid and cannot be built."""


@dataclass(frozen=True)
class MeasureSpec:
    """One aggregated column, written as `count()`, `sum(lag_ms)`, `percentile(lag_ms, 95)` or the like.

    With `where`, it sees only the rows for which that condition holds. `ratio(a, b)` divides two earlier measures.
    """

    name: str
    function: str
    column: str | None = None
    percent: int | None = None
    divisor: str | None = None
    where: str | None = None

    @classmethod
    def from_dict(cls, entry: Mapping) -> MeasureSpec:
        """Parse one `measures` entry."""
        match = _MEASURE_PATTERN.fullmatch(str(entry["expr"]).strip())
        if (
            not match
            or match["function"] not in MEASURE_FUNCTIONS
            or (match["function"] == "percentile") != bool(match["percent"])
            or (match["function"] == "ratio") != bool(match["divisor"])
            or (match["function"] == "ratio" and "where" in entry)
            or (match["function"] != "count" and not match["column"])
        ):
            raise SpecError(
                f"unknown measure {entry['expr']!r}; the functions are {', '.join(MEASURE_FUNCTIONS)}"
            )
        percent = match["percent"] and int(match["percent"])
        return cls(
            entry["name"],
            match["function"],
            match["column"],
            percent,
            match["divisor"],
            entry.get("where"),
        )


@dataclass(frozen=True)
class JoinSpec:
    """A lookup join that adds `columns` from `table`, which has one row per `using` join key."""

    table: str
    using: tuple[str, ...]
    columns: tuple[str, ...]
    how: str = "left"

    @classmethod
    def from_dict(cls, entry: Mapping) -> JoinSpec:
        """Parse one `inputs.joins` entry."""
        validate_known_names(
            "join settings", entry, ("table", "using", "columns", "how")
        )
        how = entry.get("how", "left")
        validate_known_names("join types", [how], ("left", "inner"))
        return cls(entry["table"], tuple(entry["using"]), tuple(entry["columns"]), how)


@dataclass(frozen=True)
class FactSpec:
    """A fact table's inputs, filters, grain, measures, storage layout and quality checks.

    `lanes`, if given, filters the inputs to those sources. `severity_map` is the name of a mapping table or an
    inline mapping. `dimensions` holds the SQL expressions for derived keys.

    A fact with `sensitive` columns or a `row_filter` is restricted. Unprivileged readers see only its `release`,
    which holds the `features` if any are listed. `lane_checks` maps the `LANE_CHECKS` that each lane must pass to
    their settings.
    """

    name: str
    bucket: str
    keys: tuple[str, ...]
    inputs: tuple[str, ...]
    measures: tuple[MeasureSpec, ...]
    purpose: str = ""
    time: str = "ts_ingest"
    lanes: tuple[str, ...] = ()
    payload_members: tuple[str, ...] = ()
    joins: tuple[JoinSpec, ...] = ()
    dimensions: Mapping[str, str] = field(default_factory=dict)
    severity_map: str | Mapping[str, str] | None = None
    include: tuple[str, ...] = ()
    exclude: tuple[str, ...] = ()
    retention: Retention | None = None
    split_by_date: bool = True
    order_by: tuple[str, ...] = ()
    require_non_empty: bool = False
    required_dimensions: tuple[str, ...] = ()
    cardinality_limits: Mapping[str, int] = field(default_factory=dict)
    lane_checks: Mapping[str, Mapping] = field(default_factory=dict)
    sensitive: tuple[str, ...] = ()
    row_filter: str | None = None
    features: tuple[str, ...] = ()
    backfill_allowed: bool = False
    panels: Mapping[str, str] = field(default_factory=dict)

    @property
    def bucket_column(self) -> str:
        """The name of the fact's time bucket column."""
        return BUCKET_COLUMNS[self.bucket]

    @property
    def columns(self) -> list[str]:
        """The fact's columns, in order."""
        return [
            self.bucket_column,
            *self.keys,
            *(measure.name for measure in self.measures),
        ]

    @property
    def partials(self) -> tuple[tuple[str, str], ...]:
        """Pairs of measure name and merge function; empty unless every measure can be merged across batches."""
        if any(measure.function not in MERGE_FUNCTIONS for measure in self.measures):
            return ()
        return tuple(
            (measure.name, MERGE_FUNCTIONS[measure.function])
            for measure in self.measures
        )

    @property
    def restricted(self) -> bool:
        """Whether the full fact has row-level or column-level access restrictions."""
        return bool(self.sensitive or self.row_filter)

    @property
    def hidden(self) -> set[str]:
        """The time, key and measure columns that are sensitive or derived from a sensitive column or payload."""
        hidden = {name.lower() for name in self.sensitive}
        if hidden & {member.lower() for member in self.payload_members}:
            hidden.add("payload_json")
        lineage = [
            (column, " ".join(join.using))
            for join in self.joins
            for column in join.columns
        ]
        lineage += [
            ("lane", "source"),
            ("lag_ms", "ts_event ts_ingest"),
            *self.dimensions.items(),
        ]
        lineage += [
            (measure.name, f"{measure.column} {measure.divisor} {measure.where}")
            for measure in self.measures
        ]
        for name, expression in lineage:
            if hidden & set(re.findall(r"\w+", expression.lower())):
                hidden.add(name.lower())
        return {
            column for column in (self.time, *self.columns) if column.lower() in hidden
        }

    @property
    def release(self) -> FactSpec | None:
        """The fact published to models and other consumers: visible rows only, re-aggregated without hidden keys."""
        if not (self.restricted or self.features):
            return None
        keys = tuple(key for key in self.keys if key not in self.hidden)
        features = self.features or tuple(
            measure.name for measure in self.measures if measure.name not in self.hidden
        )
        no_checks = {
            "required_dimensions": (),
            "cardinality_limits": {},
            "lane_checks": {},
            "order_by": (),
        }
        security = {
            "include": (*self.include, *filter(None, [self.row_filter])),
            "sensitive": (),
            "row_filter": None,
        }
        return replace(
            self,
            name=f"{self.name}_features",
            keys=keys,
            features=features,
            **no_checks,
            **security,
        )

    def __post_init__(self) -> None:
        validate_known_names("buckets", [self.bucket], BUCKET_COLUMNS)
        if not self.inputs or not self.measures:
            raise SpecError(f"{self.name} needs at least one input and one measure")
        if len(set(self.columns)) < len(self.columns):
            raise SpecError(f"{self.name} names a column twice")
        validate_known_names(
            "columns",
            [*self.order_by, *self.required_dimensions, *self.cardinality_limits],
            self.columns,
        )
        measure_names = [measure.name for measure in self.measures]
        for index, measure in enumerate(self.measures):
            if measure.divisor:
                validate_known_names(
                    "earlier measures",
                    [measure.column, measure.divisor],
                    measure_names[:index],
                )
        validate_known_names("features", self.features, measure_names)
        if exposed := sorted(
            self.hidden & {*self.features, self.time, self.bucket_column}
        ):
            raise SpecError(
                f"{self.name} would have to release the sensitive {', '.join(exposed)}"
            )
        self._validate_lane_checks()

    def _validate_lane_checks(self) -> None:
        validate_known_names("quality checks", self.lane_checks, LANE_CHECKS)
        if self.lane_checks and "lane" not in self.keys:
            raise SpecError(f"{self.name} needs the key lane to be checked per lane")
        for check, settings in self.lane_checks.items():
            if set(settings) != set(LANE_CHECKS[check]):
                raise SpecError(
                    f"the check {check} takes exactly the settings {', '.join(LANE_CHECKS[check])}"
                )
            validate_known_names(
                "keys",
                [*settings.get("dimensions", ()), settings.get("dimension", "lane")],
                self.keys,
            )

    @classmethod
    def bundled(cls, name: str) -> FactSpec:
        """Load a spec bundled with the library."""
        return cls.from_yaml(bundled_yaml(name))

    @classmethod
    def from_yaml(cls, text: str) -> FactSpec:
        """Parse a spec from a YAML document with the single top-level key `fact`."""
        if yaml is None:
            raise ImportError("reading fact specs from YAML needs PyYAML")
        try:
            return cls._from_dict(yaml.safe_load(text)["fact"])
        except KeyError as missing_key:
            raise SpecError(f"the spec lacks {missing_key}") from None
        except (TypeError, AttributeError, yaml.YAMLError) as error:
            raise SpecError(f"the spec is malformed: {error}") from error

    @classmethod
    def _from_dict(cls, fact: Mapping) -> FactSpec:
        sections = (
            "name",
            "grain",
            "inputs",
            "dimensions",
            "measures",
            "filters",
            "retention",
            "quality_checks",
        )
        validate_known_names(
            "sections",
            fact,
            (
                *sections,
                "backfill",
                "panels",
                "purpose",
                "security",
                "ml_features",
                "owners",
            ),
        )
        grain = _get_section(fact, "grain", "bucket", "keys", "time")
        inputs = _get_section(
            fact, "inputs", "parsed_tables", "lanes", "payload_members", "joins"
        )
        filters = _get_section(fact, "filters", "include", "exclude", "canonicalize")
        storage = _get_section(
            fact, "retention", "ttl_days", "ttl_years", "partition_by", "order_by"
        )
        dimensions = fact.get("dimensions") or []

        checks = dict(fact.get("quality_checks") or {})
        limits = {
            entry["name"]: entry["cardinality_max"]
            for entry in dimensions
            if "cardinality_max" in entry
        }
        for match in filter(
            None, map(_CARDINALITY_CHECK_PATTERN.fullmatch, list(checks))
        ):
            limits[match[1]] = checks.pop(match[0])
        validate_known_names(
            "quality checks",
            checks,
            ("require_non_empty", "required_dimensions", "per_lane"),
        )
        security = _get_section(
            fact, "security", "pii", "sensitive_columns", "row_filter"
        )
        if security.get("pii") and not security.get("sensitive_columns"):
            raise SpecError(
                "a fact with pii must name its sensitive_columns, or nothing could be hidden"
            )

        ttl = {"days": storage.get("ttl_days", 0), "years": storage.get("ttl_years", 0)}
        spec = cls(
            name=fact["name"],
            purpose=fact.get("purpose", ""),
            bucket=grain["bucket"],
            keys=tuple(grain.get("keys") or ()),
            time=grain.get("time", "ts_ingest"),
            inputs=tuple(inputs["parsed_tables"]),
            lanes=tuple(inputs.get("lanes") or ()),
            payload_members=tuple(inputs.get("payload_members") or ()),
            joins=tuple(map(JoinSpec.from_dict, inputs.get("joins") or ())),
            dimensions={
                entry["name"]: entry["expr"] for entry in dimensions if "expr" in entry
            },
            measures=tuple(map(MeasureSpec.from_dict, fact["measures"])),
            severity_map=_get_section(filters, "canonicalize", "severity_map").get(
                "severity_map"
            )
            or None,
            include=tuple(filters.get("include") or ()),
            exclude=tuple(filters.get("exclude") or ()),
            retention=Retention(**ttl) if any(ttl.values()) else None,
            split_by_date=storage.get("partition_by") != "none",
            order_by=tuple(storage.get("order_by") or ()),
            require_non_empty=bool(checks.get("require_non_empty")),
            required_dimensions=tuple(checks.get("required_dimensions") or ()),
            cardinality_limits=limits,
            lane_checks=dict(checks.get("per_lane") or {}),
            sensitive=tuple(security.get("sensitive_columns") or ()),
            row_filter=(
                None
                if security.get("row_filter") is None
                else str(security["row_filter"])
            ),
            features=tuple(fact.get("ml_features") or ()),
            backfill_allowed=_get_section(fact, "backfill", "allowed", "method").get(
                "allowed"
            )
            is True,
            panels={panel["title"]: panel["sql"] for panel in fact.get("panels") or ()},
        )
        partition_options = (
            f"to_date({spec.bucket_column})",
            f"toDate({spec.bucket_column})",
            "none",
        )
        validate_known_names(
            "ways to partition",
            [storage.get("partition_by", "none")],
            partition_options,
        )
        validate_known_names("keys", [entry["name"] for entry in dimensions], spec.keys)
        return spec


def bundled_yaml(name: str) -> str:
    """Return the YAML text of a spec bundled with the library."""
    return (resources.files(__package__) / f"{name}.yml").read_text("utf-8")


def validate_known_names(
    label: str, names: Collection[str], known: Collection[str]
) -> None:
    """Raise a `SpecError` if any of `names` is not in `known`."""
    if unknown := [str(name) for name in names if name not in known]:
        raise SpecError(
            f"unknown {label}: {', '.join(unknown)}; known are {', '.join(known)}"
        )


def _get_section(parent: Mapping, name: str, *allowed_keys: str) -> Mapping:
    section = parent.get(name) or {}
    validate_known_names(f"settings in {name}", section, allowed_keys)
    return section
