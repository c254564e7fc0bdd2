SELECT source AS lane, ts_ingest::DATE AS day, count(*) AS events, count(*) FILTER (lag_ms > 300000) AS late_events,
    count(*) FILTER (lag_ms < 0) AS early_events, max(lag_ms) AS max_lag_ms, late_events = 0 AS passed
FROM {{events}}
GROUP BY lane, day
