SELECT ts_event::DATE AS day, service, host,
    count(*) FILTER (source = 'splunk_alerts') AS alerts_a, count(*) FILTER (source = 'dynatrace_alerts') AS alerts_b,
    CASE WHEN alerts_a > 0 AND alerts_b > 0 THEN 'both' WHEN alerts_a > 0 THEN 'a' ELSE 'b' END AS seen_by
FROM {{events}}
WHERE event_type = 'alert' AND source IN ('splunk_alerts', 'dynatrace_alerts') AND service <> ''
GROUP BY day, service, host
