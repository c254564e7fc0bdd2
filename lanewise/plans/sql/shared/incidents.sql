SELECT event_id, service, min(ts_event) AS started_ts FROM {{events}}
WHERE event_type = 'incident' AND service <> ''
GROUP BY ALL
