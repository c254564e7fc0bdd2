SELECT ts_event, ts_ingest, source, ns, event_id, event_type, severity, status, message FROM {{alerts}}
