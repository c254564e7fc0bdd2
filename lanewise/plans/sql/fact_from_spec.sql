WITH kept AS (
    SELECT t_hour, coalesce(team, '') AS team, coalesce(standard_severity, level) AS severity,
        lag_ms, ts_event, ts_ingest, event_id
    FROM {{events}} e
    LEFT JOIN severity_map ON vendor_severity = level
    LEFT JOIN dim_service d ON d.service = nullif(e.service, '')
    WHERE source IN ('app_logs', 'splunk_alerts', 'dynatrace_alerts') AND status IS DISTINCT FROM 'muted'
)
SELECT t_hour, team, severity, count(*) AS c, sum(lag_ms)::BIGINT AS lag_sum_ms,
    list_sort(list(lag_ms))[95 * count(*) // 100 + 1] AS p95_ms,
    last(event_id ORDER BY ts_event, ts_ingest, event_id) AS last_event_id
FROM kept
WHERE severity IN ('error', 'warn')
GROUP BY t_hour, team, severity
