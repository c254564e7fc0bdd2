WITH hourly AS (
    SELECT service, date_trunc('hour', ts_event) AS hour, count(*) AS logs,
        count(*) FILTER (coalesce(standard_severity, level) IN ('error', 'critical')) AS bad
    FROM {{events}} LEFT JOIN severity_map ON vendor_severity = lower(severity)
    WHERE event_type = 'log' AND service <> ''
    GROUP BY ALL
),
wanted AS (
    SELECT service, unnest(range(TIMESTAMP '2025-03-08', TIMESTAMP '2025-03-21 18:00:00', INTERVAL 1 HOUR)) AS t_hour
    FROM (SELECT DISTINCT service FROM hourly)
)
SELECT w.service, t_hour, coalesce(sum(logs), 0)::BIGINT AS logs_7d, coalesce(sum(bad), 0)::BIGINT AS bad_7d,
    sum(bad) FILTER (hour = t_hour) / sum(logs) FILTER (hour = t_hour) / 0.05 AS burn_1h,
    sum(bad) FILTER (hour > t_hour - INTERVAL 24 HOUR) / sum(logs) FILTER (hour > t_hour - INTERVAL 24 HOUR) / 0.05
        AS burn_24h,
    sum(bad) / sum(logs) / 0.05 AS burn_7d,
    20 * bad_7d > logs_7d AS breached
FROM wanted w LEFT JOIN hourly h ON h.service = w.service AND hour <= t_hour AND hour > t_hour - INTERVAL 168 HOUR
GROUP BY w.service, t_hour
