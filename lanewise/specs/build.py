"""Build and validate the fact table that a spec declares."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.functions.clock import GRAINS, Period, floor_to_bucket, ingest_lag
from lanewise.functions.json_text import with_string_members
from lanewise.operators.dimensions import canonicalize_severity
from lanewise.operators.filters import apply_rules, filter_half_open_range
from lanewise.operators.merging import union_all
from lanewise.operators.percentiles import percentiles
from lanewise.operators.rollups import lane
from lanewise.operators.skew import lookup_join
from lanewise.session import truncate_lineage
from lanewise.specs.model import (
    FactSpec,
    JoinSpec,
    MeasureSpec,
    SpecError,
    validate_known_names,
)

_AGGREGATES = {
    "count": F.count,
    "count_distinct": F.count_distinct,
    "sum": F.sum,
    "min": F.min,
    "max": F.max,
    "avg": F.avg,
    "last": F.max,
}


def build_fact(
    spec: FactSpec, tables: Mapping[str, DataFrame], period: Period | None = None
) -> DataFrame:
    """Build the fact from the `tables` that the spec references, limited to the half-open `period` if given.

    Besides the parsed columns, a spec can use `lane`, `lag_ms`, its payload members and its joined columns.
    """
    lookups = [join.table for join in spec.joins] + (
        [spec.severity_map] if isinstance(spec.severity_map, str) else []
    )
    validate_known_names("inputs", [*spec.inputs, *lookups], tables)
    try:
        rows = selected_rows(spec, tables)
        measure_columns = [
            measure.column
            for measure in spec.measures
            if measure.column and not measure.divisor
        ]
        validate_known_names(
            "columns", [spec.time, *spec.keys, *measure_columns], rows.columns
        )
        validate_known_names(
            "sensitive columns", spec.sensitive, [*rows.columns, *spec.columns]
        )
        if period:
            rows = filter_half_open_range(rows, spec.time, *period)
        return _aggregate(
            rows.withColumn(
                spec.bucket_column, floor_to_bucket(spec.time, GRAINS[spec.bucket])
            ),
            spec,
        )
    except AnalysisException as error:
        raise SpecError(f"{spec.name}: {error.getMessage()}") from error


def check_fact(spec: FactSpec, fact: DataFrame) -> DataFrame:
    """Run the spec's quality checks in one pass and return rows of check, subject, observed, threshold and passed."""

    def build_result(
        check: str, subject: str, observed: Column, threshold: int, passed: Column
    ) -> Column:
        return F.struct(
            F.lit(check), F.lit(subject), observed, F.lit(threshold), passed
        )

    results = []
    if spec.require_non_empty:
        results.append(
            build_result("non_empty", spec.name, F.count("*"), 0, F.count("*") > 0)
        )
    for dimension in spec.required_dimensions:
        blank_count = F.count_if(is_blank(dimension))
        results.append(
            build_result("not_blank", dimension, blank_count, 0, blank_count == 0)
        )
    for dimension, limit in spec.cardinality_limits.items():
        distinct_count = F.count_distinct(dimension)
        results.append(
            build_result(
                "cardinality", dimension, distinct_count, limit, distinct_count < limit
            )
        )
    schema = "array<struct<check: string, subject: string, observed: bigint, threshold: bigint, passed: boolean>>"
    return fact.agg(F.array(*results).cast(schema).alias("outcomes")).select(
        F.inline("outcomes")
    )


def is_blank(dimension: str) -> Column:
    """Return a condition that is true where `dimension` is null or an empty string."""
    return F.col(dimension).isNull() | (F.col(dimension).cast("string") == "")


def selected_rows(spec: FactSpec, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the events that pass the spec's filters, enriched with every column that the spec can use."""
    inputs = [tables[name] for name in spec.inputs]
    common_columns = [
        column
        for column in inputs[0].columns
        if all(column in df.columns for df in inputs)
    ]
    rows = union_all(df.select(*common_columns) for df in inputs).select(
        "*", lane(), ingest_lag().alias("lag_ms")
    )
    if spec.lanes:
        rows = rows.where(F.col("source").isin(*spec.lanes))
    if isinstance(spec.severity_map, str):
        rows = canonicalize_severity(rows, tables[spec.severity_map])
    elif spec.severity_map:
        levels = {
            str(vendor_severity).lower(): str(level)
            for vendor_severity, level in spec.severity_map.items()
        }
        mapping = pa.table(
            {
                "vendor_severity": list(levels),
                "standard_severity": list(levels.values()),
            }
        )
        rows = canonicalize_severity(rows, rows.sparkSession.createDataFrame(mapping))
    if spec.payload_members:
        rows = with_string_members(rows, "payload_json", *spec.payload_members)
    for join in spec.joins:
        rows = lookup_join(
            rows, _deduplicate_lookup(join, tables[join.table]), join.using, join.how
        )
    rows = rows.withColumns(
        {name: F.expr(expression) for name, expression in spec.dimensions.items()}
    )
    return apply_rules(rows, spec.include, spec.exclude)


def _deduplicate_lookup(join: JoinSpec, table: DataFrame) -> DataFrame:
    """The table of a join. A key with differing rows would multiply events, so it fails the job instead."""
    row = F.struct(*join.columns)
    conflict_error = F.raise_error(
        F.lit(
            f"{join.table} has differing rows for one value of {', '.join(join.using)}"
        )
    )
    unique_row = F.when(F.min(row) == F.max(row), F.min(row)).otherwise(conflict_error)
    return (
        table.groupBy(*join.using)
        .agg(unique_row.alias("row"))
        .select(*join.using, "row.*")
    )


def _aggregate(rows: DataFrame, spec: FactSpec) -> DataFrame:
    """Compute all measures in one pass over `rows`. Ratios are computed last to avoid averaging ratios."""
    keys = [spec.bucket_column, *spec.keys]
    measures = [measure for measure in spec.measures if not measure.divisor]
    values = rows.select(
        *keys, *(_measure_input(measure).alias(measure.name) for measure in measures)
    )
    if any(measure.function == "percentile" for measure in measures):
        fact = _aggregate_with_percentiles(values, keys, measures)
    else:
        fact = values.groupBy(*keys).agg(
            *(_AGGREGATES[m.function](m.name).alias(m.name) for m in measures)
        )
    for measure in spec.measures:
        if measure.function == "last":
            fact = fact.withColumn(measure.name, F.col(measure.name)["value"])
        elif measure.divisor:
            fact = fact.withColumn(
                measure.name, F.try_divide(measure.column, measure.divisor)
            )
    return fact.select(*spec.columns)


def _measure_input(measure: MeasureSpec) -> Column:
    value = F.col(measure.column) if measure.column else F.lit(1)
    if measure.function == "last":
        value = F.struct("ts_event", "ts_ingest", value.alias("value"))
    return F.when(F.expr(measure.where), value) if measure.where else value


def _aggregate_with_percentiles(
    values: DataFrame, keys: list[str], measures: list[MeasureSpec]
) -> DataFrame:
    """Pre-aggregate once by `keys` and the percentile and distinct-count inputs, then derive every measure."""
    pct_measures = [measure for measure in measures if measure.function == "percentile"]
    if invalid_columns := [
        m.column
        for m in pct_measures
        if dict(values.dtypes)[m.name] not in ("int", "bigint")
    ]:
        raise SpecError(
            f"percentiles need whole-number columns, unlike {', '.join(invalid_columns)}"
        )
    extra_keys = [
        measure.name
        for measure in measures
        if measure.function in ("percentile", "count_distinct")
    ]
    aggs = {
        m.name: _partial_and_final_aggregates(m)
        for m in measures
        if m.function != "percentile"
    }
    partials = [
        partial_agg.alias(name)
        for name, (partial_agg, _) in aggs.items()
        if name not in extra_keys
    ]
    grouped = truncate_lineage(
        values.groupBy(*keys, *extra_keys).agg(F.count("*").alias("_rows"), *partials)
    )

    results = (
        [
            grouped.groupBy(*keys).agg(
                *(final.alias(name) for name, (_, final) in aggs.items())
            )
        ]
        if aggs
        else []
    )
    for measure in pct_measures:
        counts = grouped.select(
            *keys, F.col(measure.name).alias("_value"), F.col("_rows").alias("n")
        )
        pct_values = percentiles(
            counts.where("_value IS NOT NULL"),
            keys,
            "_value",
            {"_picked": measure.percent},
        )
        results.append(pct_values.select(*keys, F.col("_picked").alias(measure.name)))
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), results)
    return combined.groupBy(*keys).agg(
        *(F.max(measure.name).alias(measure.name) for measure in measures)
    )


def _partial_and_final_aggregates(measure: MeasureSpec) -> tuple[Column, Column]:
    """Return a measure's partial aggregate and the final aggregate that combines the partial results."""
    name = measure.name
    if measure.function == "avg":
        partial_agg = F.struct(F.sum(name).alias("total"), F.count(name).alias("n"))
        return partial_agg, F.try_divide(
            F.sum(F.col(name)["total"]), F.sum(F.col(name)["n"])
        )
    partial_agg = _AGGREGATES[measure.function](name)
    return partial_agg, F.sum(name) if measure.function == "count" else partial_agg
