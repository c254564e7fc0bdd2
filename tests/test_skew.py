"""Tests that work stays balanced across tasks with a skewed key (a third of the rows) or a single input split."""

import random
import re
from collections import Counter
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lanewise.lanes import Lane
from lanewise.operators import skew
from lanewise.operators.causes import rank_causes
from lanewise.operators.entities import flag_out_of_order
from lanewise.operators.rollups import latency_minute
from lanewise.operators.skew import lookup_join, split_hot_keys, ensure_parallelism
from lanewise.operators.temporal import count_where, aggregate_nearby_events
from lanewise.warehouse import ingest, snapshots
from tests.support import (
    at,
    collect_multiset,
    list_data_files,
    make_event,
    make_df,
    get_physical_plan,
    settings,
)

# Lower the size thresholds so Spark treats a few thousand rows as a large table.
SCALED_DOWN_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
}


@pytest.fixture
def skewed(spark):
    return spark.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )


def test_lookup_join_on_aggregated_table_splits_skewed_partition(spark, skewed):
    with settings(spark, SCALED_DOWN_CONF):
        result = lookup_join(skewed, skewed.groupBy("key").count(), ["key"]).withColumn(
            "task", F.spark_partition_id()
        )
        rows_per_task = Counter(result.toArrow()["task"].to_pylist())
    assert rows_per_task.total() == 60_000
    assert max(rows_per_task.values()) < 6_000


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, how):
    df = make_df(
        spark,
        "a string, b int",
        [("x", 0), ("x", 0), ("x", None), (None, 0), ("", 0), ("y", 1)],
    )
    lookup_df = make_df(
        spark,
        "a string, b int, value int",
        [("x", 0, 1), ("x", None, 2), (None, 0, 3), ("z", 1, 4)],
    )
    assert collect_multiset(
        lookup_join(df, lookup_df, ["a", "b"], how)
    ) == collect_multiset(df.join(lookup_df, ["a", "b"], how))


def test_split_hot_keys_isolates_all_rows_of_hot_key(skewed):
    regular_counts, hot_counts = (
        collect_multiset(df, "key") for df in split_hot_keys(skewed, ["key"])
    )
    assert hot_counts[(0,)] == 20_000
    assert hot_counts.total() < 21_000
    assert regular_counts + hot_counts == collect_multiset(skewed, "key")


def test_ensure_parallelism_repartitions_only_underpartitioned_input(spark):
    cores = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=cores)
    assert ensure_parallelism(partitioned_df) is partitioned_df
    assert (
        ensure_parallelism(spark.range(100, numPartitions=1)).rdd.getNumPartitions()
        == cores
    )


def test_out_of_order_flags_match_brute_force_for_hot_and_regular_keys(spark):
    rng = random.Random(8)
    ids = ["hot"] * 200 + [""] * 20 + [f"e-{rng.randrange(60)}" for _ in range(380)]
    events = [
        ("lane", "ns", event_id, at(rng.randrange(900)), at(20 * rng.randrange(40)))
        for event_id in ids
    ]

    def build_expected_row(source, ns, event_id, ts_event, ts_ingest):
        prior_event_times = [
            row[3]
            for row in events
            if event_id and row[2] == event_id and row[4] < ts_ingest
        ]
        lateness_ms = int(
            (max([ts_event, *prior_event_times]) - ts_event).total_seconds() * 1000
        )
        return source, ns, event_id, ts_event, ts_ingest, lateness_ms > 0, lateness_ms

    df = make_df(
        spark,
        "source string, ns string, event_id string, ts_event timestamp, ts_ingest timestamp",
        events,
    )
    assert collect_multiset(flag_out_of_order(df)) == Counter(
        build_expected_row(*row) for row in events
    )


def test_uncapped_latency_percentiles_are_exact_for_hot_and_regular_minutes(spark):
    rng = random.Random(9)
    lags = {
        minute: sorted(rng.randrange(10**9) for _ in range(20 if minute else 300))
        for minute in range(30)
    }
    events = [
        make_event(ts_event=at(key, milliseconds=-lag), ts_ingest=at(key))
        for key in lags
        for lag in lags[key]
    ]
    result = latency_minute(make_df(spark, "parsed_events", events), cap_ms=None)
    assert collect_multiset(result, "t_min", "p50_ms", "p95_ms") == Counter(
        (at(minute), values[len(values) // 2], values[95 * len(values) // 100])
        for minute, values in lags.items()
    )


def get_max_partition_size(df):
    return max(
        Counter(
            df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
        ).values()
    )


def test_rank_causes_scales_partitions_with_candidate_count(spark, monkeypatch):
    monkeypatch.setattr(skew, "TASK_ROWS", 100, raising=False)
    rows = [
        make_event(event_type="cdc", ns=f"db-{kind}", ts_event=at(seconds=-kind))
        for kind in range(20)
    ]
    rows += [
        make_event(event_type="incident", event_id=f"i-{n}", ts_event=at(seconds=n))
        for n in range(200)
    ]
    ranked_df = rank_causes(make_df(spark, "parsed_events", rows))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert get_max_partition_size(ranked_df) <= 300
    assert collect_multiset(
        ranked_df, "event_id", "cause_ns", "rank", "events"
    ) == Counter(
        (f"i-{n}", f"db-{kind}", kind + 1, 1) for n in range(200) for kind in range(20)
    )


def test_interval_join_scales_window_partitions_with_row_count(spark):
    df = make_df(spark, "parsed_events", [make_event()])
    measures = {"n": count_where()}
    result = aggregate_nearby_events(
        df,
        df,
        ["ns"],
        "ts_ingest",
        measures,
        timedelta(hours=1),
        row_count=500 * skew.TASK_ROWS,
    )
    assert re.search(
        r"hashpartitioning\(ns#\d+, _block#\d+L, 500\), REPARTITION_BY_NUM",
        get_physical_plan(result),
    )


def test_reparse_splits_large_date_partition_across_write_tasks(
    spark, warehouse, tmp_path, monkeypatch
):
    lanes = [Lane("app_logs", "logs", keep_payload=True)]
    records = [(n, "logs", at(), f'{{"event_id": "e-{n}"}}') for n in range(20_000)]
    ingest.land_raw(warehouse, make_df(spark, "lane_messages", records), lanes)
    [raw_file] = list_data_files(tmp_path)
    monkeypatch.setattr(skew, "_SMALL_WRITE_BYTES", raw_file.stat().st_size // 2)
    with settings(spark, SCALED_DOWN_CONF):
        ingest.reparse_raw(warehouse, lanes)
    rows_per_file = [
        pq.read_metadata(file).num_rows
        for file in list_data_files(tmp_path) - {raw_file}
    ]
    assert sum(rows_per_file) == 20_000
    assert max(rows_per_file) < 12_000


def test_snapshot_sort_and_compare_scale_partitions_with_row_count(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(skew, "TASK_ROWS", 100, raising=False)

    def make_snapshot_df(ids):
        return snapshots.parsed_rows(
            make_df(
                spark, "parsed_events", [make_event(event_id=f"e-{n}") for n in ids]
            )
        )

    baseline_df = make_snapshot_df(range(2000))
    assert get_max_partition_size(baseline_df) <= 200
    snapshots.export_snapshot(warehouse, "before", baseline_df)
    diff_df = snapshots.compare(
        warehouse, "before", make_snapshot_df(range(1900, 4000))
    ).differences
    assert get_max_partition_size(diff_df) <= 200
    assert collect_multiset(diff_df, "side", "copies") == {
        ("missing", 1): 1900,
        ("extra", 1): 2000,
    }
