SELECT ts_event, source, ns, event_id, severity AS raw_severity, coalesce(standard_severity, level) AS severity,
    standard_severity IS NOT NULL AS mapped
FROM {{events}} LEFT JOIN severity_map ON vendor_severity = level
