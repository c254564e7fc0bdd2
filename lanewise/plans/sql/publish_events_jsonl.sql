SELECT topic, strftime(ts_event, '%Y-%m-%dT%H:%M:%S.%gZ') AS ts_event, source, event_type, ns, event_id,
    coalesce(severity, '') AS severity, op, coalesce(status, '') AS status, coalesce(message, '') AS message
FROM {{events}} JOIN lane_registry ON lane = source
