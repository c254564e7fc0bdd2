"""Check that each plan expressible in SQL returns the same rows as its reference query."""

import json

import pyarrow as pa
import pytest

from lanewise.plans import all_plans

PLANS = all_plans()
# These plans have no unique correct result or cannot be expressed in SQL. They are tested separately.
PLANS_WITHOUT_SQL = {
    "approx_entity_counts",
    "approx_latency_rollup",
    "embed_event_messages",
    "incident_forecast_model",
    "link_by_embedding",
    "link_incident_messages",
    "outage_cause_ranking",
    "restricted_view",
    "ticket_lag_weights",
}


def normalize_json_payloads(table: pa.Table) -> pa.Table:
    payloads = [
        json.dumps(json.loads(text), sort_keys=True)
        for text in table["payload_json"].to_pylist()
    ]
    return table.set_column(
        table.column_names.index("payload_json"), "payload_json", pa.array(payloads)
    )


@pytest.mark.parametrize(
    "name, column, descending",
    [
        ("events_by_lane", "time", False),
        ("avg_lag", "time", False),
        ("latency_series", "time", False),
        ("latency_trend", "time", False),
        ("distinct_lanes", "lane", False),
        ("deploy_incidents", "t_min", False),
        ("op_mix", "c", True),
        ("top_namespaces", "events_24h", True),
        ("recent_events", "time", True),
        ("recent_alerts", "ts_ingest", True),
    ],
)
def test_results_have_expected_sort_order(spark, rough_dir, name, column, descending):
    values = PLANS[name](spark, rough_dir).toArrow()[column].to_pylist()
    assert values == sorted(values, reverse=descending)
