"""Tests that streaming results match batch results regardless of micro-batch boundaries, failures and restarts."""

import json
from dataclasses import replace
from datetime import timedelta
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from lanewise.functions.clock import HOUR, datetime_to_bucket
from lanewise.lanes import Lane
from lanewise.operators import rollups, surprisal
from lanewise.plans.expected import expected_sql
from lanewise.plans.inputs import CAPTURED_COLLECTIONS
from lanewise.sources import jsonl
from lanewise.sources.datasets import read_table, stream_folder
from lanewise.sources.tables import Batch, Table
from lanewise.streaming import runner
from lanewise.streaming.deploy_watch import start_deploy_watch
from lanewise.streaming.documents import current_documents, start_upserts, upsert
from lanewise.streaming.lanes import start_event_log, start_lane, start_lanes
from lanewise.streaming.scoring import score_backlog, score_batch, start_scoring
from lanewise.warehouse import layers
from tests.support import (
    NOON,
    assert_same_rows,
    at,
    collect_multiset,
    data_dir,
    list_data_files,
    make_event,
    make_df,
    get_physical_plan,
    collect_rows,
    run_sql,
)

ORDERS_LANE = Lane("shop_orders", "orders", facts=("events_minute",))
LOGS_LANE = Lane("shop_logs", "logs", facts=("events_minute",))


class FileStreamHarness:
    """Writes test batches to a directory and reads it as a streaming file source."""

    def __init__(self, warehouse, schema_name):
        self._spark = warehouse.spark
        self._path = warehouse.path("inbox")
        self._like = schema_name
        self.subscriptions = []

    def deliver(self, df):
        df.write.mode("append").parquet(self._path)

    def stream(self, topics=()):
        self.subscriptions.append(list(topics))
        return stream_folder(self._spark, self._path, self._like)


def split_into_interleaved_batches(df, num_batches):
    """Split `df` into batches by row hash, so each minute's rows are spread across batches."""
    batch_index = F.pmod(F.xxhash64(*df.columns), F.lit(num_batches))
    return [df.where(batch_index == index) for index in range(num_batches)]


def crash_before_write(spec, run_stream):
    """Run a stream and inject a failure just before it appends to the table given by `spec`."""
    original_append = Table.append

    def failing_append(table, *args):
        if table.spec.name == spec.name:
            raise OSError("stopped midway")
        return original_append(table, *args)

    with mock.patch.object(Table, "append", failing_append), pytest.raises(
        StreamingQueryException, match="midway"
    ):
        run_stream()


def assert_equals_sql(result, plan_name, dataset_dir):
    assert_same_rows(result.toArrow(), run_sql(expected_sql(plan_name), dataset_dir))


def messages(spark, *topics):
    return make_df(
        spark,
        "lane_messages",
        [(1, topic, NOON, '{"payload":{"status":"paid"}}') for topic in topics],
    )


def test_version_bump_replays_only_the_changed_lane(spark, warehouse, tmp_path):
    harness = FileStreamHarness(warehouse, "lane_messages")
    warehouse.set_up([ORDERS_LANE, LOGS_LANE])
    harness.deliver(messages(spark, "orders", "orders", "logs"))
    runner.await_termination(start_lanes(warehouse, harness.stream))
    logs_lane_files = list_data_files(tmp_path, "source=shop_logs") | list_data_files(
        tmp_path, "lane=shop_logs"
    )

    warehouse.add_lanes([replace(ORDERS_LANE, version=2, keep_payload=True)])
    harness.deliver(messages(spark, "orders", "logs"))
    runner.await_termination(start_lanes(warehouse, harness.stream))
    assert collect_multiset(warehouse.events(), "source", "status") == {
        ("shop_orders", "paid"): 3,
        ("shop_logs", ""): 2,
    }
    assert dict(collect_rows(warehouse.table(layers.COUNTS).read(), "lane", "c")) == {
        "shop_orders": 3,
        "shop_logs": 2,
    }
    assert logs_lane_files <= list_data_files(tmp_path)
    assert sorted(harness.subscriptions) == [
        ["logs", "orders"],
        ["logs", "orders"],
        ["orders"],
    ]


def test_new_lane_catches_up_and_set_up_is_idempotent(spark, warehouse):
    harness = FileStreamHarness(warehouse, "lane_messages")
    harness.deliver(messages(spark, "orders", "logs"))
    for lanes in (
        [ORDERS_LANE],
        [ORDERS_LANE, LOGS_LANE, Lane("silent", "none")],
        [ORDERS_LANE, LOGS_LANE],
    ):
        warehouse.set_up(lanes)
        runner.await_termination(start_lanes(warehouse, harness.stream))
    catalog = warehouse.catalog()
    assert collect_multiset(catalog["vw_events_rate_minute"], "lane", "c") == {
        ("shop_orders", 1): 1,
        ("shop_logs", 1): 1,
    }
    assert catalog["vw_events"].count() == 2
    assert catalog["parsed_silent"].isEmpty()


def test_two_streams_can_write_to_the_same_tables(spark, warehouse):
    harness = FileStreamHarness(warehouse, "lane_messages")
    for lane in (ORDERS_LANE, LOGS_LANE):
        warehouse.set_up([lane])
    for _ in range(2):
        harness.deliver(messages(spark, "orders", "logs"))
        runner.await_termination(start_lanes(warehouse, harness.stream))
    assert collect_multiset(warehouse.events(), "source") == {
        ("shop_orders",): 2,
        ("shop_logs",): 2,
    }
    assert collect_multiset(warehouse.table(layers.COUNTS).read(), "lane", "c") == {
        ("shop_orders", 2): 1,
        ("shop_logs", 2): 1,
    }


def test_running_lane_ingests_new_files(spark, warehouse, tmp_path):
    input_dir = tmp_path / "drop"
    input_dir.mkdir()
    warehouse.set_up([ORDERS_LANE])
    records_df = jsonl.stream_records(spark, str(input_dir), ORDERS_LANE.topic)
    query = start_lane(
        warehouse, ORDERS_LANE.name, lambda _: records_df, every=timedelta(seconds=0.2)
    )
    try:
        for file_number in (1, 2):
            (tmp_path / "draft").write_text('{"ns":"orders"}\n')
            (tmp_path / "draft").rename(input_dir / f"{file_number}.jsonl")
            query.processAllAvailable()
            assert warehouse.events().count() == file_number
    finally:
        query.stop()


def test_late_events_are_partitioned_by_event_date_and_counted_by_ingest_time(
    spark, warehouse
):
    harness = FileStreamHarness(warehouse, "parsed_events")
    old_ts = at(days=-120)
    for batch in (
        [make_event(ts_event=old_ts)],
        [make_event(ts_event=ts, ts_ingest=NOON) for ts in (old_ts, at(days=9))],
    ):
        harness.deliver(make_df(spark, "parsed_events", batch))
        start_event_log(warehouse, harness.stream()).awaitTermination()
    assert collect_multiset(warehouse.table(layers.EVENT_LOG).scan(), "dt") == {
        (old_ts.date(),): 2,
        (at(days=9).date(),): 1,
    }
    assert dict(collect_rows(warehouse.table(layers.COUNTS).read(), "t_min", "c")) == {
        old_ts: 1,
        NOON: 2,
    }


def test_cdc_upsert_is_independent_of_arrival_order(spark, warehouse):
    dataset_dir = data_dir("sf0.01")
    harness = FileStreamHarness(warehouse, "cdc_records")
    for batch_df in split_into_interleaved_batches(
        read_table(spark, dataset_dir, "cdc_records"), 3
    ):
        harness.deliver(batch_df)
        start_upserts(
            warehouse, harness.stream(), CAPTURED_COLLECTIONS
        ).awaitTermination()
    upsert(warehouse, batch_df, CAPTURED_COLLECTIONS)
    assert_equals_sql(
        current_documents(warehouse).drop("db", "ns"), "stream_cdc_upsert", dataset_dir
    )


def test_deleted_document_is_restored_only_by_newer_change(spark, warehouse):
    def apply_change(op, ts_ms, after):
        body = {
            "op": op,
            "after": after,
            "source": {"db": "demo", "collection": "orders", "ts_ms": ts_ms},
        }
        record = (1, "t", NOON, '{"id":"a"}', json.dumps(body))
        upsert(warehouse, make_df(spark, "cdc_records", [record]), ["demo.orders"])
        warehouse.table(layers.DOCUMENTS).compact()
        return collect_rows(current_documents(warehouse), "status")

    assert apply_change("d", 20, None) == []
    assert apply_change("u", 10, '{"status":"older"}') == []
    assert apply_change("u", "40", '{"status":"time is text"}') == []
    assert apply_change("c", 30, '{"status":"newer"}') == [("newer",)]
    assert apply_change("u", 50, None) == [("newer",)]


def test_deploy_watch_joins_deploys_and_incidents_in_any_arrival_order(
    spark, warehouse, rough_dir
):
    harness = FileStreamHarness(warehouse, "parsed_events")

    def run_stream():
        start_deploy_watch(warehouse, harness.stream()).awaitTermination()

    for index, batch_df in enumerate(
        split_into_interleaved_batches(read_table(spark, rough_dir, "parsed_events"), 3)
    ):
        harness.deliver(batch_df)
        if index == 1:
            crash_before_write(layers.DEPLOY_INCIDENTS, run_stream)
        run_stream()
    assert_equals_sql(
        warehouse.table(layers.DEPLOY_INCIDENTS).read(),
        "stream_deploy_incidents",
        rough_dir,
    )


def test_scores_are_independent_of_micro_batch_boundaries(spark, warehouse, rough_dir):
    harness = FileStreamHarness(warehouse, "parsed_events")
    events_df = read_table(spark, rough_dir, "parsed_events")

    def run_stream():
        start_scoring(warehouse, harness.stream()).awaitTermination()

    boundaries = [
        at(days=-100),
        at(17, days=-9),
        at(19, days=-9),
        at(days=-1),
        at(days=100),
    ]
    for index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
        harness.deliver(
            events_df.where((F.col("ts_ingest") >= start) & (F.col("ts_ingest") < end))
        )
        if index == 2:
            crash_before_write(layers.SCORED_EVENTS, run_stream)
        run_stream()
    scored_df = warehouse.table(layers.SCORED_EVENTS).read()
    result = scored_df.groupBy(
        rollups.arrival_hour(), *surprisal.KIND_KEYS, "surprisal_24h"
    ).agg(F.count("*").alias("events"))
    assert_equals_sql(
        result.select("t_hour", *surprisal.KIND_KEYS, "events", "surprisal_24h"),
        "stream_surprisal",
        rough_dir,
    )


def test_unordered_backlog_is_scored_in_bounded_batches_and_resumes_after_failure(
    spark, warehouse
):
    rows = [
        make_event(ns=ns, ts_event=at(hours=hour))
        for hour, namespaces in [(2, "b"), (1, "b"), (0, "aaab")]
        for ns in namespaces
    ]
    events_df = make_df(spark, "parsed_events", rows)

    def run_stream():
        score_backlog(warehouse, events_df, max_span=timedelta(hours=1))

    crash_before_write(layers.SCORE_HISTORY, run_stream)
    run_stream()
    scored_table = warehouse.table(layers.SCORED_EVENTS)
    scores = dict(
        collect_rows(scored_table.read().where("ns = 'b'"), "ts_event", "surprisal_24h")
    )
    assert scores == pytest.approx({NOON: 0.0, at(hours=1): 2.0, at(hours=2): 1.321928})
    assert scored_table.read().count() == len(rows)
    assert scored_table.has(Batch("scoring", 2)) and not scored_table.has(
        Batch("scoring", 3)
    )


def test_scoring_scans_batch_once_to_count_and_once_to_write(spark, warehouse):
    harness = FileStreamHarness(warehouse, "parsed_events")
    harness.deliver(
        make_df(
            spark,
            "parsed_events",
            [make_event(ts_event=at(hours=hour)) for hour in range(10)],
        )
    )
    query = start_scoring(warehouse, harness.stream())
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 2 * 10


def test_hourly_counts_and_totals_share_one_scan(spark, warehouse):
    events_df = make_df(spark, "parsed_events", [make_event(ns=ns) for ns in "aabc"])
    counts_table = warehouse.table(layers.SCORE_EVIDENCE).append(
        surprisal.count_by_refresh_range(events_df)
    )
    hour = datetime_to_bucket(NOON, HOUR) + 1
    scores_df = surprisal.hourly_scores(counts_table.scan(), hour, hour)
    assert {row.ns: row.surprisal for row in scores_df.collect()} == {
        "a": 1.0,
        "b": 2.0,
        "c": 2.0,
    }
    assert get_physical_plan(scores_df).count("FileScan") == 1


def test_scoring_handles_late_early_duplicate_and_incomplete_events(spark, warehouse):
    def score_events(*rows):
        score_batch(warehouse, make_df(spark, "parsed_events", rows))

    score_events()
    score_events(make_event(ts_ingest=None))
    assert warehouse.table_names() == []

    early_events = [
        make_event(ns="early", ts_event=at(hours=2), ts_ingest=at(hours=hour))
        for hour in (-1, 0)
    ]
    score_events(
        *early_events,
        make_event(ns=None),
        make_event(ts_ingest=None),
        make_event(ts_event=None, ts_ingest=NOON),
    )
    # These two events are too late to count in any refresh, but their ingest time triggers three refreshes.
    score_events(*[make_event(ts_event=at(days=-5), ts_ingest=at(hours=3))] * 2)
    counts_df = warehouse.table(layers.SCORE_EVIDENCE).read()
    expected_counts = [
        ("", at(hours=1), 1),
        ("early", at(hours=2), 2),
        ("shop", NOON, 1),
    ]
    assert sorted(collect_rows(counts_df, "ns", "first_hour", "n")) == expected_counts
    scores = collect_multiset(
        warehouse.table(layers.SCORED_EVENTS).read(), "ns", "surprisal_24h"
    )
    assert scores == {
        ("early", 0.0): 2,
        (None, 0.0): 1,
        ("shop", 0.0): 2,
        ("shop", 2.0): 2,
    }


def test_start_lane_does_not_ingest_other_lanes(spark, warehouse):
    harness = FileStreamHarness(warehouse, "lane_messages")
    warehouse.set_up([ORDERS_LANE, LOGS_LANE, Lane("third", "third", facts=())])
    harness.deliver(messages(spark, "orders", "logs"))
    start_lane(warehouse, ORDERS_LANE.name, harness.stream).awaitTermination()
    assert collect_multiset(warehouse.events(), "source") == {(ORDERS_LANE.name,): 1}
    runner.await_termination(start_lanes(warehouse, harness.stream))
    assert collect_multiset(warehouse.events(), "source") == {
        (ORDERS_LANE.name,): 1,
        (LOGS_LANE.name,): 1,
    }
    with pytest.raises(ValueError, match="shares its read position with third"):
        start_lane(warehouse, LOGS_LANE.name, harness.stream)


def test_small_cdc_batch_does_not_shuffle_compacted_documents(spark, warehouse):
    def make_versions(minute, *ids):
        rows = [("db", "ns", doc_id, at(minute), 0, 0, f"v{minute}") for doc_id in ids]
        return make_df(spark, layers.DOCUMENTS.schema, rows)

    table = warehouse.table(layers.DOCUMENTS).replace(make_versions(1, "a", "b", "c"))
    current_df = table.append(
        make_versions(2, "b", "d").union(make_versions(0, "c"))
    ).read()
    assert dict(collect_rows(current_df, "event_id", "document")) == {
        "a": "v1",
        "b": "v2",
        "c": "v1",
        "d": "v2",
    }
    plan_above_compacted_scan = get_physical_plan(current_df).split("FileScan")[0]
    assert (
        "LeftAnti" in plan_above_compacted_scan
        and "Exchange" not in plan_above_compacted_scan
    )


def test_document_compaction_rewrites_only_changed_buckets(spark, warehouse):
    def make_versions(minute, ids):
        rows = [
            ("db", "ns", str(doc_id), at(minute), 0, 0, f"v{minute}") for doc_id in ids
        ]
        return make_df(spark, layers.DOCUMENTS.schema, rows)

    table = warehouse.table(layers.DOCUMENTS).replace(make_versions(1, range(200)))
    files_before = set(table.read().inputFiles())
    current_df = table.append(make_versions(2, [7])).compact().read()
    assert (
        len(files_before) > 1 and len(files_before - set(current_df.inputFiles())) == 1
    )
    assert collect_multiset(current_df, "document") == {("v1",): 199, ("v2",): 1}


def test_lag_histograms_merge_into_one_row_per_minute(spark, warehouse):
    def make_histograms(*lags_ms):
        rows = [
            make_event(ts_event=NOON - timedelta(milliseconds=lag), ts_ingest=NOON)
            for lag in lags_ms
        ]
        return rollups.pack_histograms(
            rollups.lag_histogram(make_df(spark, "parsed_events", rows))
        )

    table = (
        warehouse.table(layers.LAG_HISTOGRAM)
        .append(make_histograms(9, 5, 5, -1))
        .append(make_histograms(5, 30_000, 99_000))
    )
    expected = [
        ([{"lag_ms": 5, "n": 3}, {"lag_ms": 9, "n": 1}, {"lag_ms": 30_000, "n": 2}],)
    ]
    assert table.scan().count() == 2
    assert collect_rows(table.read(), "lags") == expected
    assert collect_rows(table.compact().scan(), "lags") == expected
    assert collect_rows(
        rollups.latency_hour(table.read()), "n", "p50_ms", "p99_ms"
    ) == [(6, 9, 30_000)]
