SELECT t_hour, ns, lane, len(lags) AS n,
    lags[50 * n // 100 + 1] AS p50_ms, lags[95 * n // 100 + 1] AS p95_ms, lags[99 * n // 100 + 1] AS p99_ms
FROM (
    SELECT t_hour, ns, source AS lane, list_sort(list(least(lag_ms, 30000))) AS lags
    FROM {{events}} WHERE lag_ms >= 0 GROUP BY ALL
)
