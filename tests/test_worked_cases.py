"""Test each rule's boundary conditions against hand-calculated results. All events are synthetic."""

import json

import pytest

from lanewise.lanes import Lane, create_lanes_df
from lanewise.operators import (
    episodes,
    incidents,
    mapping,
    objectives,
    parsing,
    quality,
    series,
    services,
    surprisal,
    tickets,
)
from lanewise.sources.datasets import stream_folder
from lanewise.streaming.lanes import start_change_lane
from lanewise.warehouse import ingest, layers
from tests.support import NOON, at, collect_multiset, make_event, make_df, collect_rows

SHOP = {"service": "shop"}
EMPTY_PATHS = dict.fromkeys((f"{column}_path" for column in mapping.MAPPED_COLUMNS), [])
WEBHOOK_MAPPING = EMPTY_PATHS | {
    "topic": "hooks",
    "lane": "pager_hooks",
    "event_type": "alert",
    "items_path": ["batch", "hits"],
    "ts_event_path": ["at"],
    "event_id_path": ["a.b", "c d"],
    "severity_path": ["Level"],
    "op_path": ["phase"],
    "create_words": ["up"],
    "update_words": ["up", "still"],
    "delete_words": [],
}


def events(spark, *rows):
    return make_df(spark, "parsed_events", rows)


def counts(spark, *rows):
    """Build a DataFrame of per-minute counts from (minute, ns, lane, count) tuples."""
    return make_df(
        spark,
        layers.COUNTS.schema,
        [(minute, ns, "log", "c", lane, count) for minute, ns, lane, count in rows],
    )


def test_time_to_resolve_is_measured_from_first_create_to_next_close(spark):
    status_updates = [
        ("a", "u", "closed", -1),
        ("a", "c", "open", 0),
        ("a", "c", "open", 5),
        ("a", "u", "CLOSED", 10),
    ]
    status_updates += [
        ("a", "u", "closed", 50),
        ("b", "c", "closed", 0),
        ("c", "c", "open", 0),
        ("d", "u", "closed", 0),
    ]
    rows = [
        make_event(
            SHOP,
            event_type="incident",
            event_id=incident_id,
            op=op,
            status=status,
            ts_event=at(minute),
        )
        for incident_id, op, status, minute in status_updates
    ]
    assert collect_rows(incidents.mean_time_to_resolve(events(spark, *rows))) == [
        ("shop", 3, 2, 300.0)
    ]


def test_deploy_counts_as_failed_on_rollback_or_incident_within_30_minutes(spark):
    deploys = [
        ("edge", "live", at(-30)),
        ("early", "live", at(-30, seconds=-1)),
        ("after", "live", at(seconds=1)),
    ]
    deploys += [("undone", "live", at(60)), ("undone", "Reverted", at(70))]
    rows = [
        make_event(
            SHOP, event_type="deploy", event_id=deploy_id, status=status, ts_event=ts
        )
        for deploy_id, status, ts in deploys
    ]
    result_df = incidents.change_failure_rate(
        events(spark, *rows, make_event(SHOP, event_type="incident"))
    )
    assert collect_rows(result_df) == [("shop", 4, 1, 1, 0.5)]


def test_rows_differing_only_in_ingest_time_are_duplicates(spark):
    rows = [
        make_event(source=lane, event_id=str(n))
        for lane, size in [("a", 19), ("b", 18)]
        for n in range(size)
    ]
    rows += [make_event(source=lane, event_id="0", ts_ingest=at(9)) for lane in "ab"]
    result_rows = collect_rows(
        quality.check_duplicates(events(spark, *rows)),
        "lane",
        "events",
        "resent_events",
        "passed",
    )
    assert sorted(result_rows) == [("a", 20, 1, True), ("b", 19, 1, False)]


def test_ingest_gap_requires_30_empty_minutes_and_can_be_ongoing(spark):
    rollup_df = counts(spark, *((at(minute), "x", "a", 1) for minute in (0, 30, 61)))
    assert collect_rows(series.find_ingest_gaps(rollup_df, at(92))) == [
        ("a", at(31), at(61), 30),
        ("a", at(62), None, 30),
    ]


def test_drift_check_passes_within_25_percent(spark):
    last_week_counts = {"up": 125, "over": 126, "down": 75, "under": 74}
    rows = [(at(days=-7), ns, "a", count) for ns, count in last_week_counts.items()]
    rows += [(at(days=-14), ns, "a", 100) for ns in last_week_counts]
    rows += [
        (at(-1), "new", "a", 1),
        (NOON, "up", "a", 999),
        (at(-1, days=-14), "up", "a", 999),
    ]
    assert set(
        collect_rows(
            quality.check_drift(counts(spark, *rows), NOON), "ns", "drift", "passed"
        )
    ) == {
        ("up", 0.25, True),
        ("over", 0.26, False),
        ("down", -0.25, True),
        ("under", -0.26, False),
        ("new", None, False),
    }


def test_quality_checks_pass_and_fail_at_thresholds(spark):
    rollup_df = counts(spark, (at(-60), "x", "a", 1), (at(-61), "", "b", 2))
    non_empty_df = quality.check_non_empty(
        rollup_df, create_lanes_df(spark, "abc"), NOON
    ).where("passed")
    assert sorted(collect_rows(non_empty_df, "lane", "period")) == [
        ("a", "last_hour"),
        ("a", "today"),
        ("b", "today"),
    ]
    assert collect_rows(
        quality.check_blank_dimensions(rollup_df).where("NOT passed")
    ) == [("b", "ns", 1, 2, False)]
    cardinality_df = quality.check_cardinality(rollup_df, {"ns": 3, "lane": 2})
    assert collect_rows(cardinality_df) == [("ns", 2, 3, True), ("lane", 2, 2, False)]

    expected_by_lane = {"a": True, "b": False}
    latency_df = make_df(
        spark,
        "lane string, ns string, p95_ms long",
        [("a", "x", 29_999), ("b", "x", 30_000)],
    )
    assert (
        dict(collect_rows(quality.check_latency(latency_df), "lane", "passed"))
        == expected_by_lane
    )
    events_df = events(
        spark,
        make_event(source="a", ts_ingest=at(5)),
        make_event(source="b", ts_ingest=at(5, milliseconds=1)),
    )
    assert (
        dict(collect_rows(quality.check_lateness(events_df), "lane", "passed"))
        == expected_by_lane
    )
    lagging_rollup_df = counts(spark, (at(5), "x", "a", 1), (at(4), "x", "b", 1))
    assert (
        dict(
            collect_rows(
                quality.check_ingest_counts(events_df, lagging_rollup_df, at(15)),
                "lane",
                "passed",
            )
        )
        == expected_by_lane
    )


def test_rate_anomalies_flags_z_score_of_three_or_change_from_constant_baseline(spark):
    hourly_counts = {
        "edge": [1, 2, 3, 5],
        "inside": [1, 2, 3, 4],
        "stopped": [2, 2, 2, 0],
        "flat": [1, 1, 1, 1],
    }
    rows = [
        make_event(ns=ns, ts_event=at(hours=hour))
        for ns in hourly_counts
        for hour in range(4)
        for _ in range(hourly_counts[ns][hour])
    ]
    assert set(
        collect_rows(
            series.rate_anomalies(events(spark, *rows), history=3),
            "ns",
            "c",
            "z",
            "anomalous",
        )
    ) == {
        ("edge", 5, 3.0, True),
        ("inside", 4, 2.0, False),
        ("stopped", 0, None, True),
        ("flat", 1, None, False),
    }


def test_entropy_is_in_bits_and_treats_null_status_as_empty(spark):
    rows = [make_event(status=status) for status in (None, "", "a", "b")] + [
        make_event(ts_event=at(60))
    ] * 3
    result_rows = sorted(
        collect_rows(
            surprisal.event_entropy(events(spark, *rows)),
            "t_hour",
            "events",
            "kinds",
            "entropy_bits",
        )
    )
    assert result_rows == [(NOON, 4, 3, 1.5), (at(60), 3, 1, 0.0)]


def test_only_status_transitions_to_in_progress_are_counted(spark):
    history = [
        "Open",
        "In Progress",
        "in progress",
        None,
        "In Progress",
        "Blocked",
        "In Progress",
    ]
    rows = [
        ("T-1", at(n), at(n), "board", status, None) for n, status in enumerate(history)
    ]
    rows += [
        rows[1],
        ("T-2", NOON, NOON, "board", "In Progress", None),
        ("", NOON, NOON, "board", "In Progress", None),
    ]
    assert collect_rows(tickets.moves_into(make_df(spark, "parsed_tickets", rows))) == [
        (NOON, "board", 3, 2)
    ]


def test_alert_sources_are_compared_on_given_keys(spark):
    alerts = [
        ("a", "h1", "p1"),
        ("b", "h2", "p1"),
        ("b", "h2", "p2"),
        ("other", "h1", "p1"),
    ]
    alerts_df = events(
        spark,
        *(
            make_event(SHOP | dict(host=h, pod=p), source=lane, event_type="alert")
            for lane, h, p in alerts
        ),
    )
    by_host_df, by_pod_df = (
        services.alerts_cross_source(alerts_df, "a", "b", ["service", key])
        for key in ("host", "pod")
    )
    assert sorted(collect_rows(by_host_df.drop("day", "service"))) == [
        ("h1", 1, 0, "a"),
        ("h2", 0, 2, "b"),
    ]
    assert sorted(collect_rows(by_pod_df.drop("day", "service"))) == [
        ("p1", 1, 1, "both"),
        ("p2", 0, 1, "b"),
    ]


def test_field_profile_reports_fields_ignored_by_ingest(spark):
    lanes = [Lane("shop", "t")]
    records = [
        (1, "t", NOON, '{"ns":"a","payload":{"x":1}}\n{"broken'),
        (2, "t", at(1), '{"ns":null,"extra":2}'),
    ]
    profile_df = parsing.profile_fields(
        parsing.tag_lanes(make_df(spark, "lane_messages", records), lanes), lanes
    )
    assert sorted(collect_rows(profile_df.drop("lane"))) == [
        ("extra", 1, at(1), at(1), False),
        ("ns", 2, NOON, at(1), True),
        ("payload", 1, NOON, NOON, False),
        ("payload.x", 1, NOON, NOON, False),
    ]


def test_cdc_lane_counts_snapshot_reads_as_creates_and_skips_other_collections(
    spark, warehouse
):
    def make_cdc_record(op, collection="orders"):
        body = {
            "op": op,
            "after": "{}",
            "source": {"db": "demo", "collection": collection, "ts_ms": 0},
        }
        return 1, "t", NOON, '{"id":"a"}', json.dumps(body)

    records = [
        make_cdc_record("r"),
        make_cdc_record("c"),
        make_cdc_record("d"),
        make_cdc_record("c", "carts"),
        (2, "t", NOON, '{"id":"a"}', None),
    ]
    make_df(spark, "cdc_records", records).write.parquet(warehouse.path("inbox"))
    stream_df = stream_folder(spark, warehouse.path("inbox"), "cdc_records")
    start_change_lane(
        warehouse, stream_df, ["demo.orders"], Lane("db", "", facts=("events_minute",))
    ).awaitTermination()
    assert collect_multiset(
        warehouse.table(layers.COUNTS).read(), "t_min", "op", "c"
    ) == {(NOON, "c", 2): 1, (NOON, "d", 1): 1}


def test_mapping_matches_exact_field_names_and_extracts_only_strings_and_integers(
    spark, warehouse
):
    items = [
        {"at": 1741080600999, "a.b": {"c d": 2**70}, "Level": 'É"S', "phase": "up"},
        '{"phase": "up"}',
        {"a.b": '{"c d": "in a string"}', "level": "other case", "phase": "still"},
        {"a.b": [{"c d": "in a list"}], "Level": 1.5, "phase": True},
    ]
    body = json.dumps({"batch": {"hits": items}}, indent=1)
    bodies = [body, f"{body} more", None, "[]", '{"batch":{"hits":{"phase":"up"}}}']
    bodies += ['{"batch":{"hits":[{"x":1,"x":2,"a.b":{"c d":"7"}}]}}']
    records_df = make_df(
        spark,
        "vendor_messages",
        [(record_id, "hooks", NOON, text) for record_id, text in enumerate(bodies)],
    )
    for _ in range(2):
        ingest.rebuild_mapped(
            warehouse, records_df, make_df(spark, "lane_mappings", [WEBHOOK_MAPPING])
        )
    parsed_df = warehouse.table(layers.PARSED).read()
    assert sorted(
        collect_rows(
            parsed_df, "record_id", "line_no", "ts_event", "event_id", "severity", "op"
        )
    ) == [
        (0, 1, at(-150, days=-17), str(2**70), 'é"s', "c"),
        (0, 3, NOON, "", "", "u"),
        (0, 4, NOON, "", "", ""),
        (5, 1, NOON, "7", "", ""),
    ]
    assert json.loads(parsed_df.where("op = 'c'").first().payload_json) == items[0]
    assert collect_multiset(warehouse.catalog()["vw_alerts"], "source") == {
        ("pager_hooks",): 4
    }


def test_sessionize_alerts_splits_on_gaps_over_30_minutes(spark):
    alerts = [
        ("b", NOON, "WEB-1"),
        ("a", at(30), " web-1.north "),
        ("a", at(60), ""),
        ("a", at(90, seconds=1), ""),
    ]
    rows = [(lane, "c", ts, "Shop", host, "") for lane, ts, host in alerts] + [
        ("a", "u", at(75), "shop", "", "")
    ]
    alerts_df = make_df(
        spark,
        "source string, op string, ts_event timestamp, service string, host string, pod string",
        rows,
    )
    assert sorted(collect_rows(episodes.sessionize_alerts(alerts_df, "a", "b"))) == [
        ("host", "shop", "web-1", "", NOON, at(30), 1, 1, -1_800_000),
        ("service", "shop", "", "", NOON, at(60), 2, 1, -1_800_000),
        ("service", "shop", "", "", at(90, seconds=1), at(90, seconds=1), 1, 0, None),
    ]


def test_error_budget_is_breached_only_above_threshold_and_recovers_after_one_week(
    spark,
):
    hourly_df = make_df(
        spark,
        layers.SERVICE_LOGS.schema,
        [(at(hours=-167), "shop", 1, 1), (NOON, "shop", 20, 1)],
    )
    assert sorted(collect_rows(objectives.error_budget(hourly_df, NOON, at(120)))) == [
        ("shop", NOON, 21, 2, 1.0, 1.0, pytest.approx(40 / 21), True),
        ("shop", at(60), 20, 1, None, 1.0, 1.0, False),
    ]
