WITH alerts AS (
    SELECT ts_event, source = 'splunk_hooks' AS is_a, lower(trim(service, ' ')) AS service,
        string_split(lower(trim(host, ' ')), '.')[1] AS host, lower(trim(pod, ' ')) AS pod
    FROM {{lane_mapping_ingest}}
    WHERE op = 'c' AND source IN ('splunk_hooks', 'dynatrace_hooks') AND trim(service, ' ') <> ''
),
matched AS (
    SELECT 'service' AS match_on, service, '' AS host, '' AS pod, ts_event, is_a FROM alerts
    UNION ALL SELECT 'host', service, host, '', ts_event, is_a FROM alerts WHERE host <> ''
    UNION ALL SELECT 'pod', service, '', pod, ts_event, is_a FROM alerts WHERE pod <> ''
),
gaps AS (
    SELECT *, ts_event - lag(ts_event) OVER (PARTITION BY match_on, service, host, pod ORDER BY ts_event) AS gap
    FROM matched
),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE)
        OVER (PARTITION BY match_on, service, host, pod ORDER BY ts_event) AS episode
    FROM gaps
)
SELECT match_on, service, host, pod, min(ts_event) AS started_ts, max(ts_event) AS ended_ts,
    count(*) FILTER (is_a) AS alerts_a, count(*) FILTER (NOT is_a) AS alerts_b,
    (epoch_us(min(ts_event) FILTER (NOT is_a)) - epoch_us(min(ts_event) FILTER (is_a))) // 1000 AS a_lead_ms
FROM numbered
GROUP BY match_on, service, host, pod, episode
