SELECT count(*) AS events_last_hour FROM {{events}} WHERE t_min >= '2025-03-21 17:00:00'
