"""Tests for declarative fact specs: parsing, validation, building, quality checks and backfills."""

from dataclasses import replace
from datetime import date, timedelta

import pytest
import yaml

from lanewise.lanes import Lane
from lanewise.sources.tables import Batch
from lanewise.specs import FactSpec, SpecError, build_fact, check_fact
from lanewise.warehouse import dashboard, declared, ingest
from lanewise.warehouse.catalog import Catalog
from lanewise.warehouse.maintenance import BackfillRejectedError, backfill
from tests.support import (
    NOON,
    at,
    collect_multiset,
    list_data_files,
    make_event,
    make_df,
    collect_rows,
)

BASE_SPEC = {
    "name": "fact_logs_day",
    "grain": {"bucket": "day", "keys": ["ns"]},
    "inputs": {"parsed_tables": ["parsed_app_logs"]},
    "measures": [{"name": "c", "expr": "count()"}],
    "backfill": {"allowed": True},
}
MODULE_OVERRIDES = {
    "grain": {"bucket": "day", "keys": ["lane"]},
    "inputs": {"parsed_tables": ["parsed_all"]},
}


def make_spec_yaml(**overrides):
    return yaml.safe_dump({"fact": BASE_SPEC | overrides})


def make_fact_spec(**overrides):
    return FactSpec.from_yaml(make_spec_yaml(**overrides))


def measures(*expressions):
    return [
        {"name": f"m{index}", "expr": expression}
        for index, expression in enumerate(expressions)
    ]


def tables(spark, *events, **extra_tables):
    return Catalog.over_events(
        make_df(spark, "parsed_events", events), ["app_logs"], **extra_tables
    )


def test_build_fact_computes_each_measure_type(spark):
    spec = make_fact_spec(
        measures=measures(
            *(
                "count(*)",
                "count(status)",
                "count_distinct(event_id)",
                "sum(lag_ms)",
                "min(lag_ms)",
                "max(lag_ms)",
            ),
            *(
                "avg(lag_ms)",
                "percentile(lag_ms, 50)",
                "percentile(lag_ms, 0)",
                "last(event_id)",
            ),
        )
    )
    lags = {"a": -10, "b": 20, "c": 30, "d": 40}
    events = [
        make_event(event_id=key, ts_event=at(milliseconds=-lag), ts_ingest=NOON)
        for key, lag in lags.items()
    ]
    fact_df = build_fact(spec, tables(spark, *events, make_event(source="other")))
    assert collect_rows(fact_df) == [
        (at(hours=-12), "shop", 4, 0, 4, 80, -10, 40, 20.0, 30, -10, "a")
    ]


def test_filters_treat_null_as_false_and_null_keys_form_one_group(spark):
    spec = make_fact_spec(
        grain={"bucket": "hour", "keys": ["status"]},
        measures=measures("count()", "percentile(lag_ms, 95)"),
        filters={
            "canonicalize": {"severity_map": {"SEV1": "error"}},
            "include": ["severity = 'error'"],
            "exclude": ["status = 'muted'"],
        },
    )
    events = [make_event(severity=level) for level in ("Sev1", "ERROR", None)] + [
        make_event(severity="error", status="muted")
    ]
    assert collect_rows(build_fact(spec, tables(spark, *events))) == [
        (NOON, None, 2, 0)
    ]


@pytest.mark.parametrize(
    "sections, named",
    [
        ({"inputs": {"parsed_tables": ["parsed_nowhere"]}}, "parsed_nowhere"),
        ({"inputs": {}}, "parsed_tables"),
        ({"grain": {"bucket": "day", "keys": ["colour"]}}, "colour"),
        ({"grain": {"bucket": "fortnight"}}, "fortnight"),
        ({"measures": measures("mode(ns)")}, "mode"),
        ({"measures": measures("sum(weight)")}, "weight"),
        ({"measures": measures("percentile(ns, 5)")}, "whole-number"),
        ({"filters": {"include": ["colour = 'red'"]}}, "colour"),
        ({"filters": {"exclud": ["ns = ''"]}}, "exclud"),
        ({"retention": {"order_by": ["colour"]}}, "colour"),
        ({"retention": {"partition_by": "ns"}}, "partition"),
        ({"quality_checks": {"be_nice": True}}, "be_nice"),
        ({"quality_checks": {"per_lane": {"be_quick": {}}}}, "be_quick"),
        (
            MODULE_OVERRIDES | {"quality_checks": {"per_lane": {"drift": {"days": 7}}}},
            "tolerance",
        ),
        ({"measures": measures("ratio(m1, m1)", "count()")}, "earlier measures"),
        ({"security": {"pii": True}}, "sensitive_columns"),
        ({"security": {"encrypt": True}}, "encrypt"),
        ({"security": {"sensitive_columns": ["colour"]}}, "colour"),
        ({"security": {"sensitive_columns": ["ts_ingest"]}}, "sensitive ts_ingest"),
        ({"ml_features": ["luck"]}, "luck"),
        (
            {
                "measures": measures("last(ns)"),
                "security": {"sensitive_columns": ["ns"]},
                "ml_features": ["m0"],
            },
            "m0",
        ),
    ],
)
def test_invalid_spec_raises_descriptive_error(spark, sections, named):
    with pytest.raises(SpecError, match=named):
        build_fact(make_fact_spec(**sections), tables(spark))


def test_lookup_join_does_not_fan_out_events(spark):
    join = {"table": "owners", "using": ["ns"], "columns": ["team"]}
    spec = make_fact_spec(
        grain={"bucket": "day", "keys": ["team"]},
        inputs=BASE_SPEC["inputs"] | {"joins": [join]},
    )

    def build_with_owners(*teams):
        owners_df = make_df(
            spark, "ns string, team string", [("shop", team) for team in teams]
        )
        return collect_rows(
            build_fact(spec, tables(spark, make_event(), owners=owners_df)), "team", "c"
        )

    assert build_with_owners("red", "red") == [("red", 1)]
    with pytest.raises(Exception, match="differing rows"):
        build_with_owners("red", "blue")


def test_quality_checks_pass_and_fail(spark):
    spec = make_fact_spec(
        quality_checks={
            "require_non_empty": True,
            "required_dimensions": ["ns"],
            "max_ns_cardinality": 2,
        }
    )

    def get_failed_checks(*namespaces):
        fact_df = build_fact(
            spec, tables(spark, *(make_event(ns=ns) for ns in namespaces))
        )
        return [
            check
            for check, passed in collect_rows(
                check_fact(spec, fact_df), "check", "passed"
            )
            if not passed
        ]

    assert get_failed_checks("shop") == []
    assert get_failed_checks() == ["non_empty"]
    assert get_failed_checks("shop", "") == ["not_blank", "cardinality"]


def test_stored_fact_serves_panels_and_cannot_be_overwritten(spark, warehouse):
    statement = "SELECT sum(c) FROM fact_logs_day WHERE t_day BETWEEN :start AND :end"
    spec = make_fact_spec(panels=[{"title": "Logs", "sql": statement}])
    declared.write(
        warehouse, spec, tables(spark, make_event(), make_event(ts_event=at(days=-5)))
    )
    assert collect_rows(
        dashboard.declared_panels(warehouse, spec, at(days=-1), NOON)["Logs"]
    ) == [(1,)]
    with pytest.raises(FileExistsError):
        declared.write(warehouse, spec, tables(spark))


def test_backfill_drops_emptied_partitions_and_preserves_those_outside_window(
    spark, warehouse, tmp_path
):
    inputs = tables(
        spark,
        *(
            make_event(ts_event=at(days=-days_ago), ns=ns)
            for days_ago, ns in [(0, ""), (1, ""), (2, ""), (2, "a")]
        ),
    )
    backfill(warehouse, make_fact_spec(), inputs, NOON)
    files_outside_window = list_data_files(tmp_path, "dt=2025-03-21")
    for _ in range(2):
        stricter_spec = replace(make_fact_spec(), exclude=("ns = ''",))
        table = backfill(
            warehouse,
            stricter_spec,
            inputs,
            NOON,
            (date(2025, 3, 19), date(2025, 3, 20)),
        )
        assert collect_multiset(table.scan(), "dt", "ns") == {
            (date(2025, 3, 21), ""): 1,
            (date(2025, 3, 19), "a"): 1,
        }
    assert list_data_files(tmp_path, "dt=2025-03-21") == files_outside_window
    assert not list_data_files(tmp_path, "dt=2025-03-20")


def test_backfill_is_rejected_unless_spec_allows_it(spark, warehouse):
    with pytest.raises(BackfillRejectedError, match="does not allow"):
        backfill(
            warehouse,
            make_fact_spec(backfill={"allowed": False}),
            tables(spark, make_event()),
            NOON,
        )


@pytest.mark.parametrize(
    "sections, window",
    [
        ({}, None),
        ({}, (NOON.date(), NOON.date())),
        ({"retention": {"partition_by": "none"}}, None),
    ],
)
def test_backfill_preserves_facts_when_input_has_expired(
    spark, warehouse, sections, window
):
    table = backfill(
        warehouse, make_fact_spec(**sections), tables(spark, make_event()), NOON
    )
    with pytest.raises(BackfillRejectedError, match="expired"):
        backfill(
            warehouse, make_fact_spec(**sections), tables(spark), at(days=90), window
        )
    assert collect_rows(table.read(), "c") == [(1,)]


def test_module_updates_enabled_lanes_incrementally_and_resets_on_replay(
    spark, warehouse
):
    mergeable_measures = measures(
        "count()", "sum(lag_ms)", "min(lag_ms)", "max(lag_ms)"
    )
    declared.add_module(
        warehouse, make_spec_yaml(**MODULE_OVERRIDES, measures=mergeable_measures)
    )
    lanes = [Lane(name, "logs", facts=(BASE_SPEC["name"],)) for name in "ab"] + [
        Lane("without", "logs", facts=())
    ]
    warehouse.add_lanes(lanes)
    for batch_id, lag in [(0, 3), (1, 5), (1, 5)]:
        record = (
            batch_id,
            "logs",
            at(seconds=lag),
            f'{{"ts_event":"{NOON.isoformat()}"}}',
        )
        ingest.ingest(
            warehouse,
            make_df(spark, "lane_messages", [record]),
            lanes,
            Batch("logs", batch_id),
        )

    def read_fact_rows():
        return sorted(
            collect_rows(warehouse.catalog()[BASE_SPEC["name"]].drop("t_day", "dt"))
        )

    assert read_fact_rows() == [(lane, 2, 8000, 3000, 5000) for lane in "ab"]
    warehouse.add_lanes([replace(lanes[0], version=2)])
    declared.add_module(
        warehouse, make_spec_yaml(**MODULE_OVERRIDES, measures=mergeable_measures)
    )
    assert read_fact_rows() == [("b", 2, 8000, 3000, 5000)]
    with pytest.raises(SpecError, match="backfill"):
        declared.add_module(warehouse, make_spec_yaml(**MODULE_OVERRIDES))


@pytest.mark.parametrize(
    "sections, named",
    [
        ({"measures": measures("count()", "avg(lag_ms)")}, "batch by batch"),
        ({"grain": BASE_SPEC["grain"]}, "key lane"),
        ({"inputs": {"parsed_tables": ["event_log"]}}, "parsed_all"),
        ({"name": "fact_events_minute_all"}, "built-in"),
    ],
)
def test_add_module_rejects_facts_that_cannot_be_updated_incrementally(
    warehouse, sections, named
):
    with pytest.raises(SpecError, match=named):
        declared.add_module(warehouse, make_spec_yaml(**MODULE_OVERRIDES | sections))


def test_backfill_rejects_window_with_expired_input_even_without_stored_rows(
    spark, warehouse
):
    window = (at(days=-90).date(), NOON.date())
    with pytest.raises(BackfillRejectedError, match="expired"):
        backfill(warehouse, make_fact_spec(), tables(spark, make_event()), NOON, window)
    assert backfill(
        warehouse, make_fact_spec(), tables(spark, make_event()), at(days=-1), window
    ).dates() == [NOON.date()]


def test_release_reaggregates_visible_rows_and_full_fact_is_hidden_from_catalog(
    spark, warehouse
):
    calls = [
        ("a", "north-1", "denied", 10),
        *[("b", "north-1", "ok", 20)] * 3,
        ("a", "secret-9", "denied", 99),
    ]
    events = [
        make_event(
            {"account_id": account, "region": region},
            source="cloud_audit",
            status=status,
            ts_ingest=at(seconds=lag),
        )
        for account, region, status, lag in calls
    ]
    bundled_spec = FactSpec.bundled("fact_cloud_calls_hour")
    spec = replace(
        bundled_spec,
        keys=(*bundled_spec.keys, "owner"),
        dimensions={"owner": "upper(account_id)"},
    )
    assert declared.write(warehouse, spec, tables(spark, *events)).count() == 3
    assert spec.name not in warehouse.catalog()
    release_df = warehouse.catalog()[spec.release.name].drop("dt")
    assert release_df.columns == [
        "t_hour",
        "ns",
        "region",
        "c",
        "denied_rate",
        "p95_ms",
    ]
    assert collect_rows(release_df) == [(NOON, "shop", "north-1", 4, 0.25, 20_000)]


def test_per_lane_quality_checks_at_threshold_boundaries(spark, warehouse):
    def make_lane_events(lane, count, days_ago=0, lag_ms=0, **overrides):
        ts_ingest = at(-1, days=-days_ago)
        ts_event = ts_ingest - timedelta(milliseconds=lag_ms)
        return [
            make_event(source=lane, ts_event=ts_event, ts_ingest=ts_ingest, **overrides)
        ] * count

    events = (
        make_lane_events("fit", 200, 7)
        + make_lane_events("fit", 241, lag_ms=29_999)
        + make_lane_events("fit", 9, lag_ms=300_001)
    )
    events += make_lane_events("fit", 50, ns="", severity="DEBUG") + make_lane_events(
        "unfit", 1, ns="", lag_ms=300_001
    )
    spec = FactSpec.bundled("fact_audited_events_minute")
    inputs = tables(spark, *events)
    declared.write(warehouse, spec, inputs)
    result = declared.check(warehouse, spec, inputs, ["fit", "unfit", "silent"], NOON)
    assert (result.passed, result.failed_lanes) == (False, ["silent", "unfit"])
    report = collect_rows(warehouse.table(f"{spec.name}_lane_checks").read())
    check_results = {
        (lane, check): (observed, passed) for lane, check, observed, passed in report
    }
    assert [
        [check_results[lane, check] for check in spec.lane_checks]
        for lane in ("fit", "unfit", "silent")
    ] == [
        [(1, True), (0, True), (1, True), (0.02, True), (29_999, True), (0.25, True)],
        [(1, True), (1, False), (1, True), (1, False), (300_001, False), (None, False)],
        [(0, False), (0, True), (0, True), (None, False), (None, False), (None, False)],
    ]


def test_fact_with_percentiles_reads_each_event_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    events_df = make_df(spark, "parsed_events", [make_event()] * 5)
    inputs = {"parsed_app_logs": events_df.mapInArrow(count_rows, events_df.schema)}
    fact_df = build_fact(
        make_fact_spec(
            measures=measures("count()", "percentile(lag_ms, 95)", "last(event_id)")
        ),
        inputs,
    )
    assert (collect_rows(fact_df, "m0", "m1", "m2"), rows_read.value) == (
        [(5, 0, "e-1")],
        5,
    )
