SELECT t_min, ns, event_type, op, count(*) AS c, source AS lane FROM {{events}} GROUP BY ALL
