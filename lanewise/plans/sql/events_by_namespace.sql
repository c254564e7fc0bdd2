SELECT t_min AS time, ns, count(*) AS c FROM {{last_minutes}} GROUP BY ALL ORDER BY ALL
