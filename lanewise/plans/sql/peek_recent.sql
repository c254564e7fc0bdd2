SELECT ts_event, event_type, ns, event_id, severity, op
FROM {{vw_events}}
WHERE source = 'mongodb_cdc' AND ts_ingest >= '2025-03-21 17:50:00'
ORDER BY ts_ingest DESC, ts_event, event_type, ns, event_id, severity, op
LIMIT 10
