SELECT t_min, ns, lags[50 * len(lags) // 100 + 1] AS p50_ms, lags[95 * len(lags) // 100 + 1] AS p95_ms, lane
FROM (
    SELECT t_min, ns, source AS lane, list_sort(list(least(lag_ms, 30000))) AS lags
    FROM {{events}} WHERE lag_ms >= 0 GROUP BY ALL
)
