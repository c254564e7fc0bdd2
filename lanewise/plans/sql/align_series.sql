SELECT minute AS t_min,
    count(*) FILTER (source = 'splunk_alerts' AND level = 'error') AS monitor_errors,
    count(*) FILTER (event_type = 'incident') AS incidents,
    count(*) FILTER (source = 'mongodb_cdc') AS db_events,
    count(*) FILTER (event_type = 'ticket_transition') AS tickets,
    count(*) FILTER (event_type = 'deploy') AS deploys
FROM range(TIMESTAMP '2025-03-01', TIMESTAMP '2025-03-22', INTERVAL 1 MINUTE) AS axis(minute)
LEFT JOIN {{events}} ON event_min = minute
GROUP BY minute
