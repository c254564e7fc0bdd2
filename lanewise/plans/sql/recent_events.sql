SELECT * FROM (
    SELECT ts_ingest AS time, ns, event_type, op, coalesce(severity, '') AS severity, coalesce(status, '') AS status,
        coalesce(message, '')[:200] AS message
    FROM {{events}} WHERE ts_ingest >= '2025-03-21 17:00:00'
)
ORDER BY time DESC, ns, event_type, op, severity, status, message
LIMIT 200
