SELECT ns, count(*) AS events_24h FROM {{events}}
WHERE t_min >= '2025-03-20 18:00:00'
GROUP BY ns ORDER BY events_24h DESC, ns LIMIT 10
