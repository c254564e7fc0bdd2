SELECT t_min AS time, avg(lag_ms) AS avg_ms FROM {{last_hours}} GROUP BY ALL ORDER BY ALL
