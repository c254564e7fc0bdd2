SELECT t_min AS time, event_type, count(*) AS c FROM {{last_minutes}} GROUP BY ALL ORDER BY ALL
