WITH activity AS (
    SELECT service, minute AS t_min, count(*) FILTER (kind = 'log') AS errors,
        count(*) FILTER (kind = 'deploy') AS deploys, count(*) FILTER (kind = 'ticket') AS tickets
    FROM (
        SELECT service, event_min AS minute, event_type AS kind FROM {{events}}
        WHERE event_type = 'deploy' OR event_type = 'log' AND level = 'error'
        UNION ALL SELECT service, date_trunc('minute', ts_event), 'ticket' FROM {{tickets}} WHERE status = 'open'
    )
    WHERE service <> ''
    GROUP BY ALL
)
SELECT a.*, coalesce(e.errors, 0) AS errors_before_5m, coalesce(d.deploys, 0) AS deploys_before_15m,
    coalesce(t.tickets, 0) AS tickets_after_30m
FROM activity a
LEFT JOIN activity e ON e.service = a.service AND e.t_min = a.t_min - INTERVAL 5 MINUTE
LEFT JOIN activity d ON d.service = a.service AND d.t_min = a.t_min - INTERVAL 15 MINUTE
LEFT JOIN activity t ON t.service = a.service AND t.t_min = a.t_min + INTERVAL 30 MINUTE
