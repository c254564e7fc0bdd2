SELECT ts_event, source, event_id, severity, a.service, d.service IS NOT NULL AS known_service, team, tier
FROM {{alerts}} a LEFT JOIN dim_service d ON d.service = nullif(a.service, '')
