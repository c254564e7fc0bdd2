SELECT t_min, ns, count(*) AS events, count(*) FILTER (level IN ('error', 'warn')) AS errors,
    errors / events AS error_rate
FROM {{events}}
GROUP BY t_min, ns
