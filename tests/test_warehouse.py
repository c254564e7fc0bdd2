"""Test warehouse batch jobs: ingestion, reparsing, rollups, quality gates, retention, exports and queries."""

import csv
import json
import re
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lanewise.lanes import Lane
from lanewise.operators import rollups
from lanewise.operators.dimensions import DIMENSIONS, with_blank_dimensions
from lanewise.operators.filters import filter_lookback, filter_time_range
from lanewise.operators.incidents import count_by_stored_service_minute
from lanewise.plans.expected import expected_sql
from lanewise.plans.inputs import registered_lanes
from lanewise.sources.csv_files import read_csv, write_csv
from lanewise.sources.datasets import read_table
from lanewise.sources.tables import PartitionFilter
from lanewise.warehouse import (
    dashboard,
    enrichment,
    facts,
    gates,
    ingest,
    layers,
    maintenance,
    snapshots,
)
from lanewise.warehouse.catalog import VIEWS, Catalog
from tests.rough_tables import EDGE_CASE_STRINGS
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
    settings,
)

LANE = Lane("shop_orders", "orders")


def message(
    record_id, ingest_ts, body='{"ts_event":"2025-03-17","payload":{"status":"paid"}}'
):
    return record_id, LANE.topic, ingest_ts, body


def test_rebuild_parsed_is_idempotent_and_writes_partitioned_sorted_files(
    spark, warehouse, tmp_path
):
    dataset_dir = data_dir("sf0.001")
    records_df = read_table(spark, dataset_dir, "lane_messages")
    lanes = registered_lanes(spark, dataset_dir)
    ingest.rebuild_parsed(warehouse, records_df, lanes)
    first_run_rows = collect_multiset(warehouse.events())
    ingest.rebuild_parsed(warehouse, records_df, lanes)
    assert collect_multiset(warehouse.events()) == first_run_rows
    for path in list_data_files(tmp_path):
        rows = pq.ParquetFile(path).read().to_pylist()
        assert {f"dt={row['ts_event'].date()}" for row in rows} == {
            path.parents[2].name
        }
        assert rows == sorted(
            rows, key=lambda row: [row[key] for key in layers.PARSED.sort_by]
        )


def test_ingest_reports_line_counts_and_stores_raw_records_unchanged(spark, warehouse):
    # The malformed bodies are synthetic test data.
    bodies = ["{}\n{}\n \nnot json", None, ' {"ns":"é😀"}\r\n\0']
    records_df = make_df(
        spark,
        "lane_messages",
        [message(record_id, NOON, body) for record_id, body in enumerate(bodies)],
    )
    assert ingest.ingest(warehouse, records_df, [replace(LANE, keep_raw=True)]) == {
        LANE.name: (3, 2)
    }
    assert collect_multiset(
        warehouse.table(layers.RAW).read().drop("lane")
    ) == collect_multiset(records_df)


def test_reparsing_keeps_events_whose_raw_records_have_expired(spark, warehouse):
    lane = replace(LANE, facts=(), keep_raw=True)
    ingest.ingest(
        warehouse,
        make_df(spark, "lane_messages", [message(1, at(days=-4)), message(2, NOON)]),
        [lane],
    )
    maintenance.sweep(warehouse, NOON)
    for _ in range(2):
        ingest.reparse_raw(warehouse, [replace(lane, keep_payload=True)])
        assert collect_multiset(
            warehouse.table(layers.PARSED).read(), "record_id", "status"
        ) == {(1, ""): 1, (2, "paid"): 1}


def test_reparsing_can_move_event_to_another_date_partition(spark, warehouse):
    lane = replace(LANE, facts=(), keep_raw=True)
    ingest.ingest(
        warehouse, make_df(spark, "lane_messages", [message(1, NOON)]), [lane]
    )
    ingest.reparse_raw(warehouse, [replace(lane, mapping={"ts_event": "NULL"})])
    assert collect_rows(warehouse.events(), "ts_event") == [(NOON,)]


def test_newly_enabled_modules_are_backfilled_then_updated_incrementally(
    spark, warehouse
):
    def ingest_batch(*arrival_times):
        body = f'{{"ts_event":"{NOON.isoformat()}"}}'
        records_df = make_df(
            spark, "lane_messages", [message(1, ts, body) for ts in arrival_times]
        )
        ingest.ingest(warehouse, records_df, warehouse.lanes())

    warehouse.add_lanes(
        [replace(LANE, facts=()), replace(LANE, name="without", facts=())]
    )
    ingest_batch(at(seconds=8), at(seconds=9), at(days=1))
    warehouse.add_lanes([LANE])
    maintenance.backfill_modules(warehouse, NOON, NOON.date(), NOON.date())
    ingest_batch(at(seconds=1))
    assert collect_rows(
        warehouse.table(layers.COUNTS).read(), "t_min", "lane", "c"
    ) == [(NOON, LANE.name, 3)]
    assert collect_rows(warehouse.table(layers.LATENCY).read(), "p50_ms", "p95_ms") == [
        (8000, 9000)
    ]
    with pytest.raises(maintenance.BackfillRejectedError, match="expired"):
        maintenance.backfill_modules(warehouse, at(days=90), NOON.date(), NOON.date())


def test_arrival_time_and_date_filters_prune_files(spark, warehouse):
    lane = replace(LANE, facts=())
    for arrival_times in ([at(days=-2)], [at(-1), at(seconds=10), at(seconds=30)]):
        ingest.ingest(
            warehouse,
            make_df(spark, "lane_messages", [message(1, ts) for ts in arrival_times]),
            [lane],
        )
    recent_df = warehouse.events(arrived_since=at(seconds=30))
    assert len(recent_df.inputFiles()) == 1
    assert collect_rows(recent_df, "ts_ingest") == [(at(seconds=30),)]
    assert not warehouse.events(arrived_since=at(1)).inputFiles()
    maintenance.compact(warehouse)
    assert warehouse.events(arrived_since=NOON).count() == 2
    assert (
        len(warehouse.events(arrived_since=NOON).inputFiles())
        == 1
        < len(warehouse.events().inputFiles())
    )
    assert not warehouse.events(arrived_since=at(days=1)).inputFiles()
    assert (
        warehouse.catalog(PartitionFilter(end=date(2025, 3, 17)))["vw_events"].count()
        == 4
    )
    assert not warehouse.catalog(PartitionFilter(start=date(2025, 3, 18)))[
        "vw_events"
    ].inputFiles()


def test_feed_files_raises_on_missing_directory_or_unknown_lane(warehouse, tmp_path):
    warehouse.set_up([LANE])
    with pytest.raises(FileNotFoundError, match="nowhere"):
        ingest.feed_files(warehouse, str(tmp_path / "nowhere"), LANE.name, NOON)
    with pytest.raises(ValueError, match="unknown lane"):
        ingest.feed_files(warehouse, str(tmp_path), "other", NOON)


def test_retention_sweep_drops_only_expired_partitions_and_retains_facts(
    spark, warehouse, tmp_path
):
    events_df = make_df(
        spark,
        "parsed_events",
        [make_event(ts_event=at(days=-days_ago)) for days_ago in (0, 89, 90, 90)],
    )
    warehouse.table(layers.EVENT_LOG).append(events_df)
    warehouse.table(layers.COUNTS).append(rollups.events_minute(events_df))
    retained_files = list_data_files(tmp_path) - (
        list_data_files(tmp_path, "event_log")
        & list_data_files(tmp_path, "dt=2024-12-21")
    )
    for rows_dropped in (2, 0):
        assert maintenance.sweep(warehouse, NOON) == [
            ("event_log", rows_dropped, 2, date(2024, 12, 22), ()),
            ("fact_events_minute_all", 0, 3, date(2024, 12, 21), ()),
        ]
        assert list_data_files(tmp_path) == retained_files


def test_hourly_and_daily_rollups_are_retained_after_minute_counts_expire(
    spark, warehouse
):
    events_df = make_df(
        spark,
        "parsed_events",
        [make_event(ts_event=ts) for ts in (at(days=-400), at(0), at(59), at(60))],
    )
    warehouse.table(layers.COUNTS).append(rollups.events_minute(events_df))
    facts.roll_up_counts(warehouse)
    maintenance.sweep(warehouse, NOON)
    facts.roll_up_counts(warehouse)
    hourly_counts = dict(
        collect_rows(warehouse.table(layers.COUNTS_HOUR).read(), "t_hour", "c")
    )
    assert hourly_counts == {at(days=-400): 1, NOON: 2, at(60): 1}
    assert collect_multiset(warehouse.table(layers.COUNTS_DAY).read(), "c") == {
        (1,): 1,
        (3,): 1,
    }


def test_day_failing_quality_gates_is_quarantined_until_fixed(spark, warehouse):
    def publish(partition_filter, *events):
        gates.publish_gated(
            warehouse,
            rollups.events_minute(make_df(spark, "parsed_events", events)),
            ["app_logs"],
            partition_filter,
        )
        table_specs = (layers.COUNTS_PUBLISHED, layers.COUNTS_HELD)
        return [
            sorted(collect_rows(warehouse.table(spec).read(), "ns"))
            for spec in table_specs
        ]

    previous_day_event = make_event(ts_event=at(days=-1), ns="a")
    assert publish(
        PartitionFilter(), previous_day_event, make_event(ns="b"), make_event(ns="")
    ) == [[("a",)], [("",), ("b",)]]
    assert publish(PartitionFilter(NOON.date(), NOON.date()), make_event(ns="b")) == [
        [("a",), ("b",)],
        [],
    ]
    assert collect_multiset(
        warehouse.table(layers.GATE_REPORT).read(), "published", "published_events"
    ) == {(True, 1): 2}


def test_refresh_scores_is_idempotent(spark, warehouse):
    existing_rows = [
        (ns, "log", "c", "", asof, 9.0)
        for ns, asof in [("tied", NOON), ("newer", at(1)), ("idle", at(-1))]
    ]
    warehouse.table(layers.SCORES).append(
        make_df(spark, layers.SCORES.schema, existing_rows)
    )
    stale_event = make_event(ns="idle", ts_event=at(days=-1))
    events_df = make_df(
        spark,
        "parsed_events",
        [make_event(ns="tied"), make_event(ns="newer"), stale_event],
    )
    for _ in range(2):
        scores = dict(
            collect_rows(
                enrichment.refresh_scores(warehouse, events_df, NOON), "ns", "surprisal"
            )
        )
        assert scores == {"tied": 1.0, "newer": 9.0, "idle": 9.0}


def test_dashboard_includes_all_panels_for_empty_warehouse(warehouse):
    summary = collect_rows(
        dashboard.summarize_panels(
            dashboard.refresh(warehouse, warehouse.events(), NOON)
        )
    )
    assert len(summary) == 12
    assert [row for row in summary if row[1]] == [("events_last_hour", 1, 0.0)]


def test_snapshot_round_trips_edge_case_strings(spark, warehouse):
    texts = [
        *EDGE_CASE_STRINGS,
        None,
        '"',
        '""',
        "\\",
        "\\x5c",
        "\0",
        "﻿mark",
        "a b",
        "x" * 100_000,
    ]
    df = make_df(
        spark,
        "text string, time timestamp, n bigint",
        [(text, at(milliseconds=7), None) for text in texts],
    )
    assert collect_multiset(
        snapshots.export_snapshot(warehouse, "odd", df)
    ) == collect_multiset(df)
    assert collect_multiset(
        snapshots.export_snapshot(warehouse, "odd", df.select("text"))
    ) == collect_multiset(df, "text")


def test_snapshot_is_sorted_across_files_and_overwrites_previous_export(
    spark, warehouse, tmp_path
):
    events_df = read_table(spark, data_dir("sf0.001"), "parsed_events")
    snapshots.export_snapshot(warehouse, "parsed", events_df.limit(3))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        snapshots.export_snapshot(warehouse, "parsed", snapshots.parsed_rows(events_df))
    files = sorted(tmp_path.rglob("*.csv"))
    sort_keys = [
        (row[0], row[4])
        for file in files
        for row in csv.reader(file.read_text().splitlines())
    ]
    assert len(files) > 1
    assert len(sort_keys) == events_df.count()
    assert sort_keys == sorted(sort_keys)


def test_snapshot_comparison_counts_duplicates(spark, warehouse):
    snapshot_df = snapshots.export_snapshot(
        warehouse, "letters", "SELECT explode(array('a', 'a', 'a', 'b')) AS letter"
    )
    assert snapshots.compare(warehouse, "letters", snapshot_df).matches
    comparison = snapshots.compare(
        warehouse, "letters", make_df(spark, "letter string", [("a",), ("b",), (None,)])
    )
    assert not comparison.matches
    assert set(collect_rows(comparison.differences)) == {
        ("a", "missing", 2),
        (None, "extra", 1),
    }


def test_comparison_reads_snapshot_once(spark, warehouse, monkeypatch):
    df = spark.range(50)
    rows_read = spark.sparkContext.accumulator(0)
    snapshots.export_snapshot(warehouse, "numbers", df)

    def count_row(row):
        rows_read.add(1)
        return row

    monkeypatch.setattr(
        snapshots,
        "read_csv",
        lambda *args: read_csv(*args).rdd.map(count_row).toDF(df.schema),
    )
    assert snapshots.compare(warehouse, "numbers", df).matches
    assert rows_read.value == 50


@pytest.mark.parametrize("letters", [[], [None, None, "", "a", "a"]])
def test_snapshot_comparison_is_identical_with_and_without_row_count_metadata(
    spark, warehouse, letters
):
    baseline_df = make_df(spark, "letter string", zip(letters))
    output = warehouse.output("snapshots", "letters")
    current_df = baseline_df.union(make_df(spark, "letter string", [(None,)]))

    snapshots.export_snapshot(warehouse, "letters", baseline_df.orderBy("letter"))
    assert output.detail("rows") == len(letters)
    assert collect_rows(
        snapshots.compare(warehouse, "letters", current_df).differences
    ) == [(None, "extra", 1)]

    output.replace(lambda path: write_csv(baseline_df, path))
    assert output.detail("rows") is None
    assert collect_rows(
        snapshots.compare(warehouse, "letters", current_df).differences
    ) == [(None, "extra", 1)]


def test_snapshot_handles_empty_shuffle_output(spark, warehouse):
    empty_df = snapshots.parsed_rows(
        read_table(spark, data_dir("sf0.001"), "parsed_events").where("length(ns) < 0")
    )
    assert snapshots.export_snapshot(warehouse, "none", empty_df).isEmpty()
    assert warehouse.output("snapshots", "none").detail("rows") == 0
    assert snapshots.compare(warehouse, "none", empty_df).matches


def test_export_snapshot_rejects_empty_name(spark, warehouse):
    with pytest.raises(ValueError, match="snapshot name"):
        snapshots.export_snapshot(warehouse, "", spark.range(1))


def test_analysis_views_are_available_once_source_tables_are_imported(spark, warehouse):
    dataset_dir = data_dir("sf0.001")
    position_columns = {"record_id": F.lit(0), "line_no": F.lit(1)}
    events_df = with_blank_dimensions(
        read_table(spark, dataset_dir, "parsed_events").withColumns(position_columns)
    )
    warehouse.table(layers.PARSED).append(events_df)
    assert "vw_ticket_delivery" not in warehouse.catalog()
    for table_name in (
        "dim_service",
        "severity_map",
        "parsed_tickets",
        "parsed_commits",
        "team_comments",
    ):
        warehouse.save(table_name, read_table(spark, dataset_dir, table_name))
    catalog = warehouse.catalog()
    assert all(catalog[view].columns for view in VIEWS)
    result_table = catalog.select("SELECT * FROM vw_ticket_delivery").toArrow()
    assert_same_rows(
        result_table, run_sql(expected_sql("ticket_delivery_trace"), dataset_dir)
    )


def test_sql_parameters_are_bound_not_interpolated(spark):
    catalog = Catalog.over_events(
        make_df(spark, "parsed_events", [make_event(ns="it's"), make_event()])
    )
    statement = "WITH picked AS (SELECT ns FROM VW_EVENTS WHERE ns = :ns) SELECT * FROM picked ORDER BY ns -- note"
    assert collect_rows(catalog.select(statement, {"ns": "it's"})) == [("it's",)]
    assert collect_rows(catalog.select(statement, {"ns": "' OR true --"})) == []


@pytest.mark.parametrize(
    "statement",
    ["", " ; ", "DROP VIEW vw_events", "SELECT 1; SET a=b", "INSERT INTO raw SELECT 1"],
)
def test_select_rejects_non_query_statements(spark, statement):
    with pytest.raises(ValueError):
        Catalog.over_events(make_df(spark, "parsed_events", [])).select(statement)


def test_time_filters_prune_on_matching_partition_column(spark, warehouse):
    records_df = make_df(
        spark,
        "lane_messages",
        [message(1, NOON), message(2, NOON, "{}"), message(3, at(days=-2), "{}")],
    )
    ingest.ingest(warehouse, records_df, [replace(LANE, facts=())])
    events_df = warehouse.catalog()["vw_events"]
    by_event_time_df = filter_time_range(
        events_df, "ts_event", at(hours=-12), at(hours=11)
    )
    by_ingest_time_df = filter_lookback(
        events_df, "ts_ingest", timedelta(hours=1), NOON
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*\(dt#\d+ >= 2025-03-21",
        get_physical_plan(by_event_time_df),
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*\(arrival_dt#\d+ >= 2025-03-21",
        get_physical_plan(by_ingest_time_df),
    )
    assert collect_rows(by_event_time_df, "dt") == [(NOON.date(),)]
    assert sorted(collect_rows(by_ingest_time_df, "dt")) == [
        (date(2025, 3, 17),),
        (NOON.date(),),
    ]


def test_retention_sweep_in_later_run_reports_expired_data_still_on_storage(
    spark, warehouse, earlier_run
):
    with earlier_run():
        warehouse.table(layers.EVENT_LOG).append(
            make_df(spark, "parsed_events", [make_event(ts_event=at(days=-90))])
        )
    [result] = maintenance.sweep(warehouse, NOON)
    assert (result.rows_dropped, result.rows_kept) == (1, 0)
    assert [len(list_data_files(Path(path))) for path in result.still_on_storage] == [1]
    assert warehouse.table(layers.EVENT_LOG).is_empty()


def test_dimensions_are_materialized_at_ingest_and_not_reparsed(spark, warehouse):
    warehouse.save(
        "dim_service",
        make_df(
            spark,
            "dim_service",
            [{"service": "basket-api", "host_prefix": "basketapi"}],
        ),
    )
    payload = {
        "host": " BasketApi-01",
        "env": "Staging",
        "commit_sha": "AB12",
        "message": "ships PAY-7",
    }
    bodies = [
        json.dumps({"event_type": event_type, "payload": payload})
        for event_type in ("deploy", "alert")
    ]
    records_df = make_df(spark, "lane_messages", [message(1, NOON, "\n".join(bodies))])
    ingest.ingest(warehouse, records_df, [replace(LANE, facts=(), keep_payload=True)])
    facts.rebuild_service_facts(warehouse)
    catalog = warehouse.catalog()
    expected = ("basket-api", "stage", "basketapi-01", "", "", "", "ab12", "PAY-7")
    assert collect_multiset(catalog["parsed"], *DIMENSIONS) == {expected: 2}
    assert collect_rows(warehouse.table(layers.DEPLOYS).read()) == [
        (NOON, "basket-api", 1)
    ]
    service_views = [catalog["vw_changes_by_service"], catalog["vw_alerts_by_service"]]
    for df in [
        *service_views,
        count_by_stored_service_minute(catalog["parsed"], "deploy"),
    ]:
        assert collect_rows(df, "service") == [("basket-api",)]
        assert "_json" not in get_physical_plan(df)
    for view in (
        "vw_alerts_per_service",
        "vw_alerts_with_service",
        "vw_mttd",
        "vw_change_failure_rate",
    ):
        assert "_json" not in get_physical_plan(catalog[view])
    assert "EqualTo(service,basket-api)" in get_physical_plan(
        catalog["vw_mttd"].where("service = 'basket-api'")
    )
