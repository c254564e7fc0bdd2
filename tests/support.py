"""Helpers for building test data and comparing Spark results against DuckDB."""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lanewise.sources.datasets import SCHEMAS

NOON = datetime(2025, 3, 21, 12, tzinfo=timezone.utc)


def data_dir(scale: str) -> str:
    """Return the directory containing the input tables for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def at(minutes: float = 0, **offsets: float) -> datetime:
    """Return the timestamp at the given offset from `NOON`."""
    return NOON + timedelta(minutes=minutes, **offsets)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Build a DataFrame from dicts (missing columns are null) or tuples. `schema` is DDL or an input table name."""
    struct = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_event(payload: Mapping | None = None, **overrides) -> dict:
    """Build a parsed event with default field values. Ingest time defaults to event time."""
    ts_event = overrides.get("ts_event", NOON)
    defaults = dict(
        source="app_logs",
        event_type="log",
        ns="shop",
        event_id="e-1",
        severity="info",
        op="c",
    )
    return (
        dict(
            defaults,
            ts_event=ts_event,
            ts_ingest=ts_event,
            payload_json=json.dumps(payload or {}),
        )
        | overrides
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving order, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset for order-independent comparison."""
    return Counter(collect_rows(df, *columns))


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session config, restoring it on exit."""
    original_conf = {name: spark.conf.get(name) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of `df`, or the final adaptive plan if `df` has been collected."""
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}):
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("== Initial Plan ==")[0]
        )


def list_data_files(directory: Path, containing: str = "") -> set[Path]:
    """Return the Parquet files under `directory` whose path contains the given substring."""
    return {path for path in directory.rglob("*.parquet") if containing in str(path)}


def run_sql(query: str, input_dir: str) -> pa.Table:
    """Run `query` in DuckDB against the input tables in `input_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = f"{input_dir}/{name}.parquet"
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return pa.table(connection.sql(query))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order. Floats are compared with a small tolerance."""
    actual = _normalize_for_comparison(actual)
    expected = _normalize_for_comparison(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                1e-9,
                1e-9,
                err_msg=name,
            )
        elif not actual[name].equals(expected[name]):
            pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                pair for pair in pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(
                f"{name} differs:\n  found  {actual_row}\n  wanted {expected_row}"
            )


def _normalize_for_comparison(table: pa.Table) -> pa.Table:
    def normalize_type(dtype: pa.DataType) -> pa.DataType:
        if pa.types.is_timestamp(dtype):
            return pa.timestamp("us")
        return (
            pa.list_(normalize_type(dtype.value_type))
            if pa.types.is_list(dtype)
            else dtype
        )

    table = table.cast(
        pa.schema(
            [(column.name, normalize_type(column.type)) for column in table.schema]
        )
    )
    sortable_columns = [
        column for column in table.schema if not pa.types.is_list(column.type)
    ]
    sort_keys = sorted(
        sortable_columns, key=lambda column: pa.types.is_floating(column.type)
    )
    return table.sort_by([(column.name, "ascending") for column in sort_keys])
