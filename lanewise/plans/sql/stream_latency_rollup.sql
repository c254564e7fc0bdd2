SELECT t_min, ns, lane, lags[50 * len(lags) // 100 + 1] AS p50_ms, lags[95 * len(lags) // 100 + 1] AS p95_ms
FROM (
    SELECT date_trunc('minute', ts_ingest) AS t_min, ns, source AS lane,
        list_sort(list(least((epoch_us(ts_ingest) - epoch_us(ts_event)) // 1000, 30000))) AS lags
    FROM {{lane_events}} WHERE ts_event <= ts_ingest GROUP BY ALL
)
