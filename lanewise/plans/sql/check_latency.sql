SELECT lane, ns, count(*) AS minutes, count(*) FILTER (p95_ms >= 30000) AS slow_minutes, max(p95_ms) AS worst_p95_ms,
    slow_minutes = 0 AS passed
FROM (
    SELECT source AS lane, ns, list_sort(list(lag_ms))[95 * count(*) // 100 + 1] AS p95_ms
    FROM {{events}} WHERE lag_ms >= 0 GROUP BY source, ns, t_min
)
GROUP BY lane, ns
