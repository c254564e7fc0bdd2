WITH figures AS (
    SELECT lane,
        count(DISTINCT (t_min, ns, event_type, op)) FILTER (t_min::DATE = '2025-03-21') AS today,
        count(DISTINCT (t_min, ns, event_type, op)) FILTER (ns = '' OR event_type = '') AS blank,
        count(DISTINCT ns) AS namespaces,
        count(*) FILTER (lag_ms > 300000) / nullif(count(lag_ms), 0) AS late,
        list_sort(list(lag_ms) FILTER (lag_ms >= 0))[95 * count(*) FILTER (lag_ms >= 0) // 100 + 1] AS p95,
        count(*) FILTER (ts_ingest >= '2025-03-14 18:00:00' AND ts_ingest < '2025-03-21 18:00:00') AS last_7d,
        count(*) FILTER (ts_ingest >= '2025-03-07 18:00:00' AND ts_ingest < '2025-03-14 18:00:00') AS prior_7d,
        (last_7d - prior_7d) / nullif(prior_7d, 0) AS drift
    FROM lane_registry LEFT JOIN (FROM {{events}} WHERE level <> 'debug') ON source = lane
    GROUP BY lane
)
SELECT lane,
    unnest(['non_empty', 'dim_hygiene', 'cardinality', 'lateness', 'latency', 'drift']) AS check_name,
    unnest([today, blank, namespaces, late, p95, drift])::DOUBLE AS observed,
    unnest([today > 0, blank = 0, namespaces < 10000, late <= 0.02, p95 < 30000, abs(drift) <= 0.25]) IS TRUE AS passed
FROM figures
