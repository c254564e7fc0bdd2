SELECT ts_event, ts_ingest, source, event_type, ns, event_id, severity, op,
    '' AS status, '' AS message, '{}' AS payload_json
FROM {{lane_events}}
