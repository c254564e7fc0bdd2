SELECT *, (
    SELECT count(*) FROM {{events}} e
    WHERE event_type = 'incident' AND e.service = d.service AND date_diff('minute', d.t_min, event_min) BETWEEN 0 AND 30
) AS incidents_next_30m
FROM (
    SELECT event_min AS t_min, service, count(*) AS deploys FROM {{events}}
    WHERE event_type = 'deploy' AND service <> '' GROUP BY event_min, service
) d
ORDER BY t_min, service
