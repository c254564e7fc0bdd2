WITH minutes AS (SELECT event_type, service, event_min, count(*) AS c FROM {{events}} WHERE service <> '' GROUP BY ALL)
SELECT d.service, d.event_min AS deploy_min, i.event_min AS incident_min, d.c AS deploys, i.c AS incidents
FROM minutes d
JOIN minutes i ON i.service = d.service AND date_diff('minute', d.event_min, i.event_min) BETWEEN 0 AND 30
WHERE d.event_type = 'deploy' AND i.event_type = 'incident'
