SELECT t_min AS time, source AS lane, count(*) AS c FROM {{last_minutes}} GROUP BY ALL ORDER BY ALL
