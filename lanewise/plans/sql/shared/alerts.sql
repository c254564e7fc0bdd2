SELECT * FROM {{events}}
WHERE event_type IN ('alert', 'incident')
    OR (source IN ('splunk', 'dynatrace', 'splunk_alerts', 'dynatrace_alerts')
        AND level IN ('warn', 'error', 'critical'))
