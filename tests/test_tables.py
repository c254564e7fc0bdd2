"""Tests for table storage: which rows and files each write operation changes or preserves."""

from dataclasses import replace
from datetime import date
from itertools import count
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lanewise import Warehouse
from lanewise.session import run_concurrently
from lanewise.sources.files import Folder
from lanewise.sources.tables import Batch, Retention, PartitionFilter
from lanewise.warehouse import layers
from tests.support import (
    NOON,
    at,
    collect_multiset,
    list_data_files,
    make_event,
    make_df,
    collect_rows,
)

TODAY, YESTERDAY = NOON.date(), at(days=-1).date()


def counts(spark, *rows):
    """Build a DataFrame with the COUNTS schema from (days_ago, lane, count) tuples."""
    return make_df(
        spark,
        layers.COUNTS.schema,
        [(at(days=-days_ago), "ns", "log", "c", lane, c) for days_ago, lane, c in rows],
    )


@pytest.fixture
def table(warehouse):
    return warehouse.table(layers.COUNTS)


def test_new_table_is_empty_with_expected_columns(table):
    assert table.read().columns == ["t_min", "ns", "event_type", "op", "lane", "c"]
    assert table.read().isEmpty()


def test_identical_partial_aggregates_are_summed_before_and_after_compaction(
    spark, table, tmp_path
):
    table.append(counts(spark, (0, "a", 2), (0, "a", 2))).append(
        counts(spark, (0, "a", 2), (1, "b", 1))
    )
    expected = {("a", 6): 1, ("b", 1): 1}
    assert collect_multiset(table.read(), "lane", "c") == expected
    assert collect_multiset(table.compact().scan(), "lane", "c") == expected
    files = list_data_files(tmp_path)
    assert len(files) == 2
    table.compact()
    assert list_data_files(tmp_path) == files


def test_compaction_rewrites_only_partitions_with_appends(spark, table, tmp_path):
    table.replace(counts(spark, (0, "a", 1), (1, "a", 1)))
    compacted_files = list_data_files(tmp_path, f"dt={YESTERDAY}")
    table.append(counts(spark, (0, "a", 1))).compact()
    assert list_data_files(tmp_path, f"dt={YESTERDAY}") == compacted_files
    assert collect_multiset(table.scan(), "dt", "c") == {
        (TODAY, 2): 1,
        (YESTERDAY, 1): 1,
    }


def test_read_merges_compacted_and_uncompacted_partitions(spark, table):
    table.replace(counts(spark, (0, "a", 1), (1, "a", 4))).append(
        counts(spark, (0, "a", 1), (2, "a", 3), (2, "a", 3))
    )
    assert sorted(collect_rows(table.read(), "t_min", "c")) == [
        (at(days=-2), 6),
        (at(days=-1), 4),
        (NOON, 2),
    ]


def test_batch_append_is_idempotent_even_after_compaction(spark, table):
    df = counts(spark, (0, "a", 1))
    table.append(df, Batch("s", 0)).append(df, Batch("s", 0)).compact().append(
        df, Batch("s", 0)
    )
    assert collect_rows(table.append(df, Batch("other", 0)).read(), "c") == [(2,)]


def crash_before_rename(fail_on_call):
    """Return a context manager that fails every rename from call number `fail_on_call` (1-based) onward."""
    original_move = Folder._move
    call_counter = count(1)

    def failing_move(folder, name, target):
        if next(call_counter) >= fail_on_call:
            raise OSError("stopped midway")
        original_move(folder, name, target)

    return mock.patch.object(Folder, "_move", failing_move)


def test_table_is_readable_as_plain_partitioned_parquet(spark, warehouse, table):
    table.append(counts(spark, (0, "a", 1)), Batch("s", 0)).append(
        counts(spark, (1, "b", 2)), Batch("s", 1)
    )
    parquet_df = spark.read.parquet(warehouse.path(f"tables/{layers.COUNTS.name}"))
    assert collect_multiset(parquet_df, "lane", "dt", "batch_id", "c") == {
        ("a", TODAY, "s-0", 1): 1,
        ("b", YESTERDAY, "s-1", 2): 1,
    }
    assert table.lanes() == ["a", "b"]


def test_partially_written_batch_is_invisible_until_retried(spark, table, earlier_run):
    df = counts(spark, (0, "a", 1), (1, "a", 2))
    with earlier_run(), crash_before_rename(2), pytest.raises(OSError, match="midway"):
        table.append(df, Batch("s", 0))
    assert table.compact().is_empty()
    assert collect_multiset(table.append(df, Batch("s", 0)).read(), "c") == {
        (1,): 1,
        (2,): 1,
    }


@pytest.mark.parametrize("rename", [2, 4])
def test_interrupted_compaction_swap_is_completed_on_next_read(
    spark, table, earlier_run, rename
):
    with earlier_run():
        table.append(counts(spark, (0, "a", 1), (0, "a", 1), (1, "a", 3)))
    with earlier_run(), crash_before_rename(rename), pytest.raises(
        OSError, match="midway"
    ):
        table.compact()
    assert collect_multiset(table.scan(), "c") == {(2,): 1, (3,): 1}


def test_concurrent_appends_are_all_committed(spark, table):
    run_concurrently(spark, [lambda: table.append(counts(spark, (0, "a", 1)))] * 6)
    assert collect_rows(table.read(), "c") == [(6,)]


def test_compaction_preserves_concurrent_append(spark, warehouse, table):
    def merge_with_concurrent_append(df):
        table.append(counts(spark, (0, "a", 10)))
        return layers.COUNTS.merge(df)

    table.append(counts(spark, (0, "a", 1), (0, "a", 1)))
    warehouse.table(
        replace(layers.COUNTS, merge=merge_with_concurrent_append)
    ).compact()
    assert collect_rows(table.read(), "c") == [(12,)]


def test_compaction_aborts_on_concurrent_backfill(spark, warehouse, table, earlier_run):
    def merge_with_concurrent_backfill(df):
        table.replace(counts(spark, (0, "a", 10)))
        return layers.COUNTS.merge(df)

    with earlier_run():
        table.append(counts(spark, (0, "a", 1)))
    with pytest.raises(RuntimeError, match="rewritten"):
        warehouse.table(
            replace(layers.COUNTS, merge=merge_with_concurrent_backfill)
        ).compact()
    assert collect_rows(table.read(), "c") == [(10,)]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(counts(spark, (0, "a", 1)))
    with pytest.raises(PySparkException, match="stopped midway"):
        table.replace(
            table.read().withColumn("c", F.raise_error(F.lit("stopped midway")))
        )
    assert collect_rows(table.read(), "c") == [(1,)]


def test_table_can_be_overwritten_from_its_own_rows(spark, table):
    table.replace(counts(spark, (0, "a", 1)))
    assert collect_rows(
        table.replace(table.read().withColumn("c", F.col("c") + 1)).read(), "c"
    ) == [(2,)]


def test_dropping_lane_preserves_other_lanes_and_allows_new_appends(
    spark, table, tmp_path
):
    table.append(counts(spark, (0, "a", 1), (0, "b", 2)))
    files = list_data_files(tmp_path, "lane=b")
    table.drop(PartitionFilter(lanes=["a"]))
    assert list_data_files(tmp_path) == files
    table.append(counts(spark, (0, "a", 5)))
    assert (
        collect_multiset(table.read(), "lane", "c")
        == collect_multiset(table.compact().scan(), "lane", "c")
        == {("a", 5): 1, ("b", 2): 1}
    )


def test_dropped_files_from_earlier_run_are_marked_obsolete_not_deleted(
    spark, warehouse, table, tmp_path, earlier_run
):
    with earlier_run():
        table.replace(counts(spark, (0, "a", 1), (1, "a", 2)))
    files = list_data_files(tmp_path)
    [retained_path] = table.drop(PartitionFilter(end=YESTERDAY))
    assert collect_rows(table.read(), "c") == [(1,)]
    assert sorted(file.name for file in list_data_files(tmp_path)) == sorted(
        file.name for file in files
    )
    [obsolete_path] = warehouse.obsolete()
    assert (
        list_data_files(Path(obsolete_path))
        == list_data_files(Path(retained_path))
        == list_data_files(tmp_path, f"dt={YESTERDAY}")
        != set()
    )


def test_special_lane_names_and_extreme_dates_work_as_partition_values(
    spark, warehouse
):
    lanes = ["", "007", "a/b=c %20", "*"]
    df = make_df(
        spark, layers.PARSED.schema, [make_event(source=lane) for lane in lanes]
    )
    far_future_df = df.limit(1).withColumn(
        "ts_event", F.timestamp_seconds(F.lit(253_402_318_799))
    )
    parsed_table = warehouse.table(layers.PARSED).append(df).append(far_future_df)
    assert parsed_table.dates() == [TODAY, date.max]
    for lane in lanes:
        assert collect_rows(
            parsed_table.read(PartitionFilter(TODAY, TODAY, [lane])), "source"
        ) == [(lane,)]


def test_saved_table_can_be_reopened_by_name(spark, warehouse):
    warehouse.save(
        "kept",
        counts(spark, (0, "a", 1)),
        dated_by="t_min",
        retention=Retention(days=3),
    )
    reopened = Warehouse(spark, warehouse.path("")).table("kept")
    assert reopened.spec.retention == Retention(days=3)
    assert collect_rows(reopened.read(), "lane", "c") == [("a", 1)]


def test_changing_partition_layout_requires_full_overwrite(spark, warehouse, tmp_path):
    warehouse.save("kept", counts(spark, (0, "a", 1), (1, "a", 1)), dated_by="t_min")
    lane_partitioned_table = warehouse.table(replace(layers.COUNTS, name="kept"))
    with pytest.raises(ValueError, match="another layout"):
        lane_partitioned_table.replace(counts(spark), PartitionFilter(TODAY, TODAY))
    lane_partitioned_table.replace(counts(spark, (0, "a", 2)))
    assert len(list_data_files(tmp_path)) == 1


def test_save_rejects_reserved_partition_column_name(spark, warehouse):
    with pytest.raises(ValueError, match="rename dt"):
        warehouse.save("imported", counts(spark).withColumnRenamed("t_min", "dt"))


@pytest.mark.parametrize("name", ["", "..", "a/b", "_hidden"])
def test_save_rejects_unsafe_table_names(spark, warehouse, name):
    with pytest.raises(ValueError):
        warehouse.save(name, counts(spark))


@pytest.mark.parametrize(
    "retention, day, last_kept_on",
    [
        (Retention(days=3), date(2025, 3, 18), date(2025, 3, 20)),
        (Retention(years=2), date(2023, 3, 1), date(2025, 2, 28)),
        (Retention(years=2), date(2024, 2, 29), date(2026, 2, 27)),
    ],
)
def test_date_expires_after_retention_period(retention, day, last_kept_on):
    assert retention.keeps(day, last_kept_on)
    assert not retention.keeps(day, date.fromordinal(last_kept_on.toordinal() + 1))
