SELECT source AS lane, ts_event::DATE AS day, count(*) AS events,
    events - count(DISTINCT (ts_event, event_type, ns, event_id, severity, op, status, message, payload_json))
        AS resent_events,
    resent_events / events AS resent_share,
    resent_share <= 0.05 AS passed
FROM {{events}}
GROUP BY lane, day
