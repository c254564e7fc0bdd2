WITH arrivals AS (
    SELECT *, (epoch_us(ts_ingest) - epoch_us(ts_event)) // 1000 AS lag_ms,
        if(json_type(payload_json, '$.service') = 'VARCHAR', payload_json ->> '$.service', '') AS named_service
    FROM {{lane_events}}
)
SELECT date_trunc('minute', ts_ingest) AS t_min, source AS lane, coalesce(team, '') AS team,
    coalesce(standard_severity, severity) AS severity,
    count(*) AS c, sum(lag_ms)::BIGINT AS lag_sum_ms, max(lag_ms) AS lag_max_ms
FROM arrivals
LEFT JOIN severity_map ON vendor_severity = severity
LEFT JOIN dim_service ON service = nullif(named_service, '')
GROUP BY ALL
