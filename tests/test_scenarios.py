"""End-to-end CLI tests on a small shop dataset, with manually calculated expected results.

All events are synthetic test data.
"""

import json
from unittest import mock

import pytest

from lanewise import Warehouse
from lanewise.cli import main
from lanewise.operators import entities, panels, rollups
from lanewise.sources import jsonl
from tests.support import NOON, at, collect_multiset, collect_rows

LANE = "shop_orders"
# Events per entity, in send order: (seconds before noon, operation, status).
ORDERS = {
    "smooth": [(25, "c", "placed"), (20, "u", "paid"), (15, "u", "dispatched")],
    "retried": [(24, "c", "placed"), (18, "u", "payment_failed"), (9, "u", "paid")],
    "deleted": [(12, "c", "placed"), (2, "d", "removed")],
    "shuffled": [(3, "u", "picked"), (8, "c", "placed"), (5, "u", "paid")],
    "late": [(2 * 86400, "c", "placed")],
}


def envelope(event_id, seconds_ago, op, status, **overrides):
    defaults = dict(
        ts_event=at(seconds=-seconds_ago).isoformat(),
        event_type="order",
        ns="orders",
        severity="info",
    )
    return json.dumps(
        defaults
        | {"event_id": event_id, "op": op, "payload": {"status": status, "noise": [1]}}
        | overrides
    )


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    return tmp_path_factory.mktemp("shop")


@pytest.fixture(scope="module")
def run(spark, root):
    return lambda *args: main(
        ["--root", str(root / "warehouse"), "--now", NOON.isoformat(), *map(str, args)]
    )


@pytest.fixture(scope="module", autouse=True)
def shop(spark, root, run):
    (root / "feed").mkdir()
    for order_id, events in ORDERS.items():
        (root / "feed" / f"{order_id}.jsonl").write_text(
            "\n".join(envelope(order_id, *event) for event in events)
        )
    mixed_lines = [
        envelope(
            "SHOP-1", 1, "u", "In Progress", event_type="ticket_transition", ns="board"
        ),
        envelope(
            "disk", 4, "c", "firing", event_type="alert", ns="watch", severity="ERROR"
        ),
        '{"cut":',
    ]
    (root / "feed" / "mixed.jsonl").write_text("\n".join(mixed_lines))
    lane_args = "--org acme --domain ops --source shop --stream orders --version 1 --keep-payload --facts"
    modules = "events_minute latency_minute order_failures_minute ticket_starts_hour"
    assert run("setup") == run("add-lane", *lane_args.split(), *modules.split()) == 0
    assert run("feed", LANE, root / "feed") == 0
    return Warehouse(spark, str(root / "warehouse"))


def test_event_counts_are_grouped_by_ingest_minute(shop):
    assert set(
        collect_rows(
            shop.catalog()[f"fact_events_minute_{LANE}"], "t_min", "ns", "op", "c"
        )
    ) == {
        (NOON, "orders", "c", 5),
        (NOON, "orders", "u", 6),
        (NOON, "orders", "d", 1),
        (NOON, "board", "u", 1),
        (NOON, "watch", "c", 1),
    }


def test_latency_is_capped_by_default(shop):
    unaffected_rows = {("board", 1000, 1000), ("watch", 4000, 4000)}
    capped = shop.catalog()["fact_latency_minute_all"]
    uncapped = rollups.latency_minute(shop.events(), cap_ms=None)
    assert set(collect_rows(capped, "ns", "p50_ms", "p95_ms")) == {
        ("orders", 15_000, 30_000),
        *unaffected_rows,
    }
    assert set(collect_rows(uncapped, "ns", "p50_ms", "p95_ms")) == {
        ("orders", 15_000, 172_800_000),
        *unaffected_rows,
    }


def test_domain_facts_views_and_quarantine(shop):
    catalog = shop.catalog()
    assert collect_rows(catalog["fact_order_failures_minute_all"], "ns", "c") == [
        ("orders", 1)
    ]
    assert collect_rows(catalog["fact_ticket_starts_hour_all"], "ns", "c") == [
        ("board", 1)
    ]
    assert collect_rows(catalog["vw_alerts"], "event_id", "severity") == [
        ("disk", "error")
    ]
    assert catalog["vw_changes"].isEmpty()
    assert collect_rows(catalog["quarantine"], "line", "reason") == [
        ('{"cut":', "not_json")
    ]
    top_namespaces_df = panels.top_namespaces(catalog["vw_events_rate_minute"], NOON)
    assert collect_rows(top_namespaces_df) == [
        ("orders", 12),
        ("board", 1),
        ("watch", 1),
    ]


def test_latest_state_is_selected_by_event_time(shop):
    states = dict(
        collect_rows(
            entities.latest_state(shop.events().where("ns = 'orders'")),
            "event_id",
            "status",
        )
    )
    assert states == {
        "smooth": "dispatched",
        "retried": "paid",
        "shuffled": "picked",
        "late": "placed",
    }


def test_enriched_view_includes_refreshed_scores(shop, run):
    assert run("enrich", "scores") == 0
    scores = dict(
        collect_rows(shop.catalog()["vw_events_enriched"], "status", "surprisal_24h")
    )
    assert (scores["placed"], scores["firing"]) == pytest.approx((1.700440, 3.700440))


def test_sql_command_binds_named_parameter(run, capsys):
    sql = "SELECT concat(ns, '/', op) FROM vw_events_rate_minute WHERE c > :floor"
    assert run("sql", sql, "--param", "floor=5") == 0
    stdout = capsys.readouterr().out
    assert "orders/u" in stdout and "orders/c" not in stdout


def test_quality_checks_fail_on_late_arriving_order(run, capsys):
    assert run("check") == 1
    failures = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("failed")
    ]
    assert failures == ["failed: latency", "failed: lateness"]


def test_snapshot_comparison_fails_only_when_rows_differ(run):
    assert (
        run("snapshot", "counts", "--table", "fact_events_minute_all")
        == run("compact")
        == 0
    )
    assert run("compare", "counts", "--table", "fact_events_minute_all") == 0
    assert (
        run(
            "compare",
            "counts",
            "--sql",
            "SELECT t_min, c + 1 AS c FROM fact_events_minute_all",
        )
        == 1
    )


def test_count_rollup_backfill_matches_ingest_output(shop, run):
    before = collect_multiset(shop.catalog()["vw_events_rate_minute"])
    assert (
        run(
            "backfill",
            "fact_events_minute_all",
            "--start",
            NOON.date(),
            "--end",
            NOON.date(),
        )
        == 0
    )
    assert collect_multiset(shop.catalog()["vw_events_rate_minute"]) == before


def test_rollup_release_and_publish_preserve_event_count(spark, shop, run, root):
    assert (
        run("roll-up")
        == run("release")
        == run("publish", "--folder", root / "topics")
        == run("sweep")
        == 0
    )
    for table in ("fact_events_day_all", "fact_events_minute_published"):
        assert collect_rows(shop.catalog().select(f"SELECT sum(c) FROM {table}")) == [
            (14,)
        ]
    assert collect_multiset(
        jsonl.read_published(spark, str(root / "topics")), "topic"
    ) == {("acme.ops.shop.orders.v1",): 14}


@pytest.mark.parametrize(
    "words",
    [
        ("sql", ""),
        ("snapshot", ""),
        ("compare", "never"),
        ("feed", LANE, "/no/such/folder"),
        ("stream",),
        ("plan", "x"),
        ("add-module", "fact_team_problems_hour"),
        "add-lane --org a --domain b --source c --stream d --version 1 --facts unknown".split(),
    ],
)
def test_invalid_command_exits_with_error_message(run, capsys, words):
    assert run(*words) == 2
    assert "lanewise: " in capsys.readouterr().err


def test_dashboard_refresh_advances_reference_time(run):
    with mock.patch(
        "lanewise.cli._show_panels", side_effect=[None, KeyboardInterrupt]
    ) as mock_show_panels:
        with pytest.raises(KeyboardInterrupt):
            run("dashboard", "--every", 0.2)
    first_ts, second_ts = (call.args[2] for call in mock_show_panels.call_args_list)
    assert first_ts == NOON < second_ts < at(1)


def test_fact_spec_with_failed_quality_check_exits_with_code_one(run, root, capsys):
    spec_path = root / "narrow.yml"
    spec_path.write_text("""
        fact:
          name: fact_by_entity
          grain: {bucket: day, keys: [event_id]}
          inputs: {parsed_tables: [parsed_all]}
          measures: [{name: c, expr: count()}]
          quality_checks: {max_event_id_cardinality: 2}
          security: {pii: true, sensitive_columns: [event_id]}
        """)
    assert run("fact", spec_path) == 1
    stdout = capsys.readouterr().out
    assert "failed: cardinality of event_id" in stdout and "retried" not in stdout
