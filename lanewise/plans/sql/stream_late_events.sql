SELECT ts_event::DATE AS event_day, t_min, source AS lane, count(*) AS c FROM {{events}} GROUP BY ALL
