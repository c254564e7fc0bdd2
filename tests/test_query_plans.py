"""Regression tests for the physical plan properties that jobs need in order to scale."""

import re

import pytest

from lanewise.plans import all_plans
from tests.support import data_dir, get_physical_plan, settings

PLANS = all_plans()
PLANS_WITH_JOINS = """
    vw_events_enriched canonical_dims flag_out_of_order commits_join_tickets fact_mttd ticket_delivery_trace
    deploys_before_incidents db_events_before_tickets comments_per_ticket lag_correlation rate_anomalies check_latency
""".split()


def get_physical_plan_by_name(spark, name, run=False):
    df = PLANS[name](spark, data_dir("sf0.001"))
    if run:
        df.collect()
    return get_physical_plan(df)


@pytest.mark.parametrize("name", PLANS_WITH_JOINS)
def test_no_cartesian_products_forced_broadcasts_or_python_udfs(spark, name):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not re.search(
            "Cartesian|Broadcast|Python", get_physical_plan_by_name(spark, name)
        )


@pytest.mark.parametrize(
    "name",
    ["normalize_event_time", "vw_changes", "canonical_dims", "service_health_daily"],
)
def test_json_is_parsed_once_per_row(spark, name):
    assert get_physical_plan_by_name(spark, name).count("from_json") == 1


@pytest.mark.parametrize(
    "name", ["fact_mttd", "order_retry_recovery", "check_latency", "lag_correlation"]
)
def test_branches_share_one_scan(spark, name):
    assert get_physical_plan_by_name(spark, name, run=True).count("FileScan") == 1


@pytest.mark.parametrize(
    "name",
    ["events_by_lane", "latency_trend", "op_mix", "top_namespaces", "check_drift"],
)
def test_scan_uses_time_filter_pushdown_and_column_pruning(spark, name):
    plan = get_physical_plan_by_name(spark, name)
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(ts_ingest", plan)
    assert not re.search(r"ReadSchema: .*(message|payload_json)", plan)


@pytest.mark.parametrize(
    "name, most",
    [
        ("commits_join_tickets", 2),
        ("fact_lead_time", 5),
        ("fact_mttr", 6),
        ("fact_ticket_resolution_time", 4),
    ],
)
def test_shuffle_count_is_bounded_with_auto_broadcast_disabled(spark, name, most):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            len(
                re.findall(
                    r"- Exchange", get_physical_plan_by_name(spark, name, run=True)
                )
            )
            <= most
        )
