"""Tests for decoding broker records. All malformed lines are synthetic test data."""

import json
from datetime import datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lanewise.functions.event_time import parse_event_time
from lanewise.functions.json_text import with_string_members
from lanewise.lanes import Lane, lanes_from_registry
from lanewise.operators import dimensions, parsing
from lanewise.warehouse import ingest, layers
from tests.support import NOON, at, collect_multiset, make_event, make_df, collect_rows

LANE = Lane("shop_orders", "acme.ops.shop.orders.v1")
PAYLOAD_LANE = Lane(LANE.name, LANE.topic, keep_payload=True)
MORNING = datetime(2025, 3, 4, 9, 30, tzinfo=timezone.utc)

EDGE_CASE_LINES = [
    "{}",
    " { } \r",
    '{"ns":"a"}\r',
    '{"ns":"a","ns":"b"}',
    '{"x":{"y":1,"y":2}}',
    '{"ns":"a"} tail',
    '{"ns":"a"}{"ns":"b"}',
    '{"ns":"a"},{"ns":"b"}',
    '{"ns":"a"}}',
    '{"event_id":"spoof","_lanewise_end":""} junk}',
    '{"ns":{"x":1}',
    '{"ns":"a",}',
    '{"ns":"a}',
    '{"ns":"tab\there"}',
    '{"ns":"a\t}',
    '{"other":"\\q"}',
    "{'ns':'a'}",
    '{ns:"a"}',
    '{"ns":NaN}',
    '{"ns":01}',
    '{"ns":"a"} // note',
    '﻿{"ns":"a"}',
    "[]",
    '[{"ns":"a"}]',
    "[1,]",
    "[1] [2]",
    "1,2",
    '1],"items":[2',
    '1],"other":[2',
    "null",
    "true",
    "truex",
    "-1.5e3",
    "1 2",
    '""',
    '"{}"',
    "NaN",
    "relay restarted",
    "\x0c",
]

# Synthetic payloads that are intentionally unusual or malformed.
EDGE_CASE_PAYLOADS = [
    '{"status":"paid","message":"see PAY-7","service":" Shop ","env":"Production","account_id":"007"}',
    '{ "status" : "a\\n\\"b\\"" , "message" : "\\u00e9 \\ud800 😀", "repo" : "Shop-Repo" }',
    '{"status":200,"message":true,"service":null,"host":"web-1","pod":["a"],"account_id":7,"region":1.50}',
    '{"status":1e999,"message":"Infinity","region":-1e999}',
    '{"status":"a","status":7,"message":7,"message":"b","pod":"a","pod":[],"host":"a","host":null}',
    '{"status":"a","status":{},"service":"a","service":{"b":1,"b":2}}',
    '{"status":{"x":{"a":1,"a":2}},"message":"m","service":"a"}',
    '{"\\u0073tatus":{"x":{"a":1,"a":2}},"message":"m","\\u0070od":7}',
    '{"status":{"x":{"a":1,"a":2}}},"payload":{"status":"second"}',
    '{"more":{"status":"x","service":7},"message":"\\"service\\":7","\\"host":1,"":2,"Service":"x"}',
    '{"status":"first"},"payload":"{\\"status\\":\\"second\\",\\"pod\\":7}"',
    '7,"payload":{"status":"second"}',
    '"{\\"status\\":\\"paid\\",\\"service\\":\\"a\\"}"',
    '"\\u007b\\u0022service\\":\\"a\\"}"',
    *("{}", '"{}"', '"{"', "null", '[{"service":"a"}]', '{"service":"a"'),
]


def decode(spark, bodies, lanes=(LANE,), payload_fields=()):
    records_df = make_df(
        spark,
        "lane_messages",
        [(i, LANE.topic, NOON, body) for i, body in enumerate(bodies)],
    )
    return parsing.decode_lanes(
        parsing.tag_lanes(records_df, lanes), lanes, payload_fields
    )


def get_strict_json_error(line):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return (
            None
            if isinstance(json.loads(line, parse_constant=reject_constant), dict)
            else "not_object"
        )
    except ValueError:
        return "not_json"


def assert_classification_matches_strict_json(spark, lines):
    decoded_df = decode(spark, lines)
    rejected = dict(
        collect_rows(parsing.rejected_lines(decoded_df), "record_id", "reason")
    )
    accepted = {
        record_id: None
        for (record_id,) in collect_rows(parsing.parsed_events(decoded_df), "record_id")
    }
    assert not accepted.keys() & rejected.keys()
    actual = {
        lines[record_id]: reason for record_id, reason in (rejected | accepted).items()
    }
    assert actual == {
        line: get_strict_json_error(line) for line in lines if line.strip(" \t\r")
    }


def test_edge_case_line_classification_matches_strict_json(spark):
    assert_classification_matches_strict_json(spark, EDGE_CASE_LINES)


json_values = st.recursive(
    st.none() | st.booleans() | st.integers() | st.text('ab"\\{}é😀 ', max_size=4),
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(st.sampled_from(["ns", "op", "x"]), children),
    max_leaves=5,
)


@st.composite
def edited_json(draw):
    text = json.dumps(
        draw(
            st.dictionaries(st.sampled_from(["ns", "op", "x"]), json_values)
            | json_values
        )
    )
    start = draw(st.integers(0, len(text)))
    return (
        text[:start]
        + draw(st.text('{}[]",: \\1', max_size=2))
        + text[start + draw(st.integers(0, 2)) :]
    )


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(lines=st.lists(edited_json(), min_size=20, max_size=60))
def test_fuzzed_line_classification_matches_strict_json(spark, lines):
    assert_classification_matches_strict_json(spark, lines)


def test_malformed_line_does_not_affect_other_lines_in_record(spark):
    decoded_df = decode(spark, ['{"ns":"a"}\n{"ns":\n\n \t\r\n{"ns":"b"}\n', None])
    assert collect_rows(parsing.parsed_events(decoded_df), "line_no", "ns") == [
        (1, "a"),
        (5, "b"),
    ]
    assert collect_rows(parsing.rejected_lines(decoded_df), "line_no", "line") == [
        (2, '{"ns":')
    ]


def test_fields_are_parsed_as_strings_and_source_is_lane_name(spark):
    body = '{"source":"other","event_type":null,"ns":" Shop ","event_id":42,"severity":"ÉLEVÉ","op":[1, true],"x":1}'
    columns = (
        "ts_event",
        "source",
        "event_type",
        "ns",
        "event_id",
        "severity",
        "op",
        "status",
        "payload_json",
    )
    expected = (NOON, LANE.name, "", " Shop ", "42", "élevé", "[1,true]", "", "{}")
    assert collect_rows(decode(spark, [body]), *columns) == [expected]


def test_non_object_payloads_are_treated_as_empty(spark):
    payloads = [
        {"status": "paid", "message": 7, "more": {"status": "x"}},
        {},
        '{"status":"paid"}',
        [1],
        None,
    ]
    decoded_df = decode(
        spark,
        [json.dumps({"payload": payload}) for payload in payloads],
        [PAYLOAD_LANE],
    )
    rows = collect_rows(decoded_df, "status", "message", "payload_json")
    actual = [
        (status, message, json.loads(payload_json))
        for status, message, payload_json in rows
    ]
    assert actual == [("paid", "", payloads[0])] + [("", "", {})] * 4


def test_lanes_sharing_a_topic_apply_their_own_parsing_config(spark):
    mapping = {
        "ts_event": "get_json_object(line, '$.issue.updated')",
        "event_id": "get_json_object(line, '$.issue.key')",
        "severity": "'INFO'",
    }
    lanes = [
        PAYLOAD_LANE,
        Lane("plain", LANE.topic),
        Lane("mapped", LANE.topic, mapping=mapping),
        Lane("other", "x"),
    ]
    body = '{"issue":{"key":"PAY-1","updated":"20250304093000"},"payload":{"status":"Open"}}'
    assert set(
        collect_rows(
            decode(spark, [body], lanes),
            "source",
            "ts_event",
            "event_id",
            "severity",
            "status",
        )
    ) == {
        (LANE.name, NOON, "", "", "Open"),
        ("plain", NOON, "", "", ""),
        ("mapped", MORNING, "PAY-1", "info", ""),
    }


def test_parse_event_time_formats(spark):
    valid_timestamps = [
        "2025-03-04T09:30:00Z",
        "2025-03-04T09:30:00.999999999999Z",
        " 2025-03-04 09:30:00 ",
        "2025-03-04T11:30:00.5+02:00",
        "2025-03-03 23:45:00-09:45",
        "1741080600",
        "20250304093000",
        "04/03/2025 09:30:00",
        "Tue, 04 Mar 2025 09:30:00 GMT",
        "Sun, 04 Mar 2025 09:30:00 GMT",
    ]
    invalid_timestamps = [
        *(
            None,
            "",
            "soon",
            "now",
            "09:30:00",
            "2025",
            "2025-03",
            "2025-3-4",
            "2025-03-04T09:30",
            "2025-03-04Z",
        ),
        *(
            "2025-02-29",
            "0000-01-01",
            "2025-03-04T24:00:00",
            "2025-03-04T09:30:60",
            "20251304093000",
            "1741080600000",
        ),
        *(
            "31/04/2025 09:30:00",
            "Tue, 04 Mrz 2025 09:30:00 GMT",
            "2025-03-04\n",
            "\t2025-03-04",
            "٢٠٢٥-٠٣-٠٤",
        ),
    ]
    expected = dict.fromkeys(valid_timestamps, MORNING) | dict.fromkeys(
        invalid_timestamps
    )
    expected["2024-02-29"] = datetime(2024, 2, 29, tzinfo=timezone.utc)
    expected["1969-12-31T23:59:59.9Z"] = datetime(
        1969, 12, 31, 23, 59, 59, tzinfo=timezone.utc
    )
    df = make_df(spark, "text string", [(text,) for text in expected])
    assert dict(collect_rows(df.select("text", parse_event_time("text")))) == expected


def test_with_string_members_extracts_only_top_level_strings_from_valid_objects(spark):
    expected = {
        '{"id":"7"}': "7",
        '{"\\u0069d":"a\\n\\u00e9"}': "a\né",
        '{"id":"a","other":{"x":1,"x":2}}': "a",
        **dict.fromkeys(
            [
                '{"id":7}',
                '{"id":null}',
                '{"id":["a"]}',
                '{"ID":"a"}',
                '{"x":{"id":"a"}}',
            ],
            "",
        ),
        **dict.fromkeys(
            ['{"id":"a"', '{"id":"a"} x', '[{"id":"a"}]', "{}", "", None], ""
        ),
    }
    df = make_df(spark, "text string", [(text,) for text in expected])
    assert dict(collect_rows(with_string_members(df, "text", "id"))) == expected


def test_event_serialization_round_trip(spark):
    events_df = make_df(
        spark,
        "parsed_events",
        [make_event(source=LANE.name, status=' "a"\\ ', message="line\nbreak 😀")] * 2,
    )
    messages_df = parsing.serialize_events(
        events_df.union(events_df.withColumn("source", F.lit("unregistered"))), [LANE]
    )
    decoded_df = decode(
        spark,
        [value for (value,) in collect_rows(messages_df, "value")],
        [PAYLOAD_LANE],
    )
    columns = [column for column in events_df.columns if column != "payload_json"]
    assert collect_multiset(decoded_df, *columns) == collect_multiset(
        events_df, *columns
    )


def test_lane_derives_name_and_topic_from_parameters():
    assert Lane.define("acme", "ops", "shop", "orders", 1) == LANE


@pytest.mark.parametrize("lacking", ["org", "domain", "source", "stream", "version"])
def test_lane_rejects_missing_parameter(lacking):
    parameters = dict(
        org="acme", domain="ops", source="shop", stream="orders", version=1
    ) | {lacking: None}
    with pytest.raises(ValueError, match=lacking):
        Lane.define(**parameters)


def test_lane_rejects_mapping_for_source_column():
    with pytest.raises(ValueError, match="source"):
        Lane("a", "b", mapping={"source": "'other'"})


def test_lanes_from_registry_parses_version_and_deduplicates_modules(spark):
    registry_df = make_df(
        spark,
        "lane_registry",
        [("a_b", "o.d.a.b.v12", ["events_minute", None, "events_minute"])],
    )
    assert lanes_from_registry(registry_df) == [
        Lane("a_b", "o.d.a.b.v12", 12, ("events_minute",))
    ]


def test_milliseconds_are_preserved_only_with_keep_millis(spark):
    lanes = [Lane("precise", "orders", keep_millis=True), Lane("plain", "orders")]
    expected_millis = {
        "2025-03-21T12:00:00.98765Z": 987,
        "2025-03-21 13:00:00.5+01:00": 500,
        "20250321120000": 0,
    }
    records_df = make_df(
        spark,
        "lane_messages",
        [
            (1, "orders", at(5), json.dumps({"ts_event": text}))
            for text in expected_millis
        ],
    )
    actual = collect_rows(
        parsing.decode_lanes(parsing.tag_lanes(records_df, lanes), lanes),
        "source",
        "ts_event",
    )
    precise_rows = [
        ("precise", at(milliseconds=millis)) for millis in expected_millis.values()
    ]
    assert sorted(actual) == sorted([("plain", NOON)] * 3 + precise_rows)


def test_numeric_literals_are_preserved_verbatim(spark):
    numbers = [
        "1.50",
        "20000000.5",
        "1e999",
        "-1E+2",
        "12345678901234567890.123",
        "12345678901234567890123",
    ]
    bodies = [
        f'{{"ns":"1.50 \\"7","x":[-2.0],"event_id": {number},"op":"2.50"}}'
        for number in numbers
    ]
    assert collect_rows(decode(spark, bodies), "event_id", "ns", "op") == [
        (number, '1.50 "7', "2.50") for number in numbers
    ]


def test_nested_duplicate_keys_do_not_affect_other_fields(spark):
    texts = [
        '{"commit_sha":"abc","ticket_id":{"a":1,"a":2}}',
        '{"ticket_id" : [{"a":1,"a":2}],"commit_sha":"abc"}',
    ]
    df = with_string_members(
        make_df(spark, "text string", zip(texts)), "text", "commit_sha", "ticket_id"
    )
    assert collect_rows(df, "commit_sha", "ticket_id") == [("abc", "")] * 2


@pytest.mark.parametrize("mapped", ["status", "payload_json"])
def test_reusing_parsed_payload_does_not_change_events(spark, mapped):
    mapping = {mapped: "get_json_object(line, '$.payload')"}
    lanes = [
        PAYLOAD_LANE,
        Lane("plain", LANE.topic),
        Lane("mapped", LANE.topic, keep_payload=True, mapping=mapping),
    ]
    bodies = [
        None,
        "",
        "{}",
        *(f'{{"payload":{payload}}}' for payload in EDGE_CASE_PAYLOADS),
    ] * 2
    services_df = make_df(
        spark,
        "dim_service",
        [dict(service="shop", repo="shop-repo"), dict(service="w", host_prefix="web")],
    )

    def parse_and_enrich(payload_fields):
        events_df = parsing.parsed_events(decode(spark, bodies, lanes, payload_fields))
        return collect_multiset(dimensions.with_dimensions(events_df, services_df))

    assert parse_and_enrich(dimensions.DIMENSION_FIELDS) == parse_and_enrich(())


def test_typical_line_is_not_reparsed_to_extract_status(spark, warehouse, monkeypatch):
    original_from_json = F.from_json

    def fail_on_reparse(col, schema, *options):
        is_reparse = schema.startswith("payload struct")
        return original_from_json(
            F.raise_error("parsed again").cast("string") if is_reparse else col,
            schema,
            *options,
        )

    monkeypatch.setattr(F, "from_json", fail_on_reparse)
    body = json.dumps(
        {
            "payload": dict(
                status="paid", message='see "PAY-7"', service="Shop", more={"pod": "a"}
            )
        }
    )
    ingest.rebuild_parsed(
        warehouse,
        make_df(spark, "lane_messages", [(1, LANE.topic, NOON, body)]),
        [PAYLOAD_LANE],
    )
    actual = collect_rows(
        warehouse.table(layers.PARSED).read(),
        "status",
        "message",
        "service",
        "pod",
        "ticket_id",
    )
    assert actual == [("paid", 'see "PAY-7"', "shop", "", "PAY-7")]
