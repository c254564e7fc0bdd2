SELECT t_min AS time, unnest(['p50', 'p95']) AS series, unnest([p50_ms, p95_ms]) AS value FROM {{latency}}
WHERE t_min BETWEEN '2025-03-21 12:00:00' AND '2025-03-21 18:00:00'
ORDER BY ALL
