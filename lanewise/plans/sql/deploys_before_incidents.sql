SELECT i.event_id, i.service, started_ts, count(d.ts_event) AS deploys, max(d.ts_event) AS last_deploy_ts,
    last(d.event_id ORDER BY d.ts_event, d.event_id) AS last_deploy_id
FROM {{incidents}} i
LEFT JOIN {{events}} d ON d.event_type = 'deploy' AND d.service = i.service
    AND d.ts_event BETWEEN started_ts - INTERVAL 30 MINUTE AND started_ts
GROUP BY ALL
