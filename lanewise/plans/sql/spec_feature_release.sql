SELECT t_hour, ns, region, count(*) AS c, count(*) FILTER (status = 'denied') / count(*) AS denied_rate,
    list_sort(list(lag_ms))[95 * count(*) // 100 + 1] AS p95_ms
FROM {{events}}
WHERE source = 'cloud_audit' AND region IN ('north-1', 'coast-2')
GROUP BY t_hour, ns, region
