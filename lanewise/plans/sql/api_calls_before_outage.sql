SELECT o.event_id, o.service, o.account_id, started_ts, count(c.ts_event) AS calls,
    count(*) FILTER (c.status = 'denied') AS denied_calls
FROM (
    SELECT event_id, service, account_id, min(ts_event) AS started_ts FROM {{events}}
    WHERE event_type = 'incident' AND service <> '' AND account_id <> '' GROUP BY ALL
) o
LEFT JOIN {{events}} c ON c.event_type = 'api_call' AND c.service = o.service AND c.account_id = o.account_id
    AND c.ts_event >= started_ts - INTERVAL 30 MINUTE AND c.ts_event < started_ts
GROUP BY ALL
