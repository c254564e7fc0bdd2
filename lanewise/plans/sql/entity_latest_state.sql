SELECT * FROM (
    SELECT source, ns, event_id, ts_event, ts_ingest, op, coalesce(status, '') AS status,
        coalesce(severity, '') AS severity, coalesce(message, '') AS message
    FROM {{events}} WHERE event_id <> ''
)
QUALIFY op <> 'd' AND 1 = row_number() OVER (
    PARTITION BY source, ns, event_id
    ORDER BY ts_event DESC, ts_ingest DESC, op DESC, status DESC, severity DESC, message DESC
)
