SELECT ts_event, source, event_type, ns, event_id, severity, op, status FROM {{vw_events}}
