SELECT ts_event, ts_ingest, source, ns, event_type, op, coalesce(status, '') AS status,
    coalesce(severity, '') AS severity, event_id, message
FROM {{events}}
