SELECT service, ts_event::DATE AS day, team,
    count(*) FILTER (event_type = 'log') AS logs,
    count(*) FILTER (event_type = 'log' AND coalesce(standard_severity, level) IN ('error', 'critical')) AS error_logs,
    error_logs / nullif(logs, 0) AS error_rate,
    count(*) FILTER (event_type = 'alert') AS alerts,
    count(DISTINCT event_id) FILTER (event_type = 'incident') AS incidents,
    count(*) FILTER (event_type = 'deploy') AS deploys
FROM {{events}} LEFT JOIN dim_service USING (service) LEFT JOIN severity_map ON vendor_severity = level
WHERE event_type IN ('log', 'alert', 'incident', 'deploy') AND service <> ''
GROUP BY service, day, team
