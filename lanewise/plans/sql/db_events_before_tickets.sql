SELECT ticket_id, opened_ts, count(ts_event) AS db_events,
    count(*) FILTER (status IN ('failed', 'payment_failed')) AS failures
FROM {{openings}}
LEFT JOIN (SELECT ts_event, status FROM {{events}} WHERE source = 'mongodb_cdc')
    ON ts_event >= opened_ts - INTERVAL 30 MINUTE AND ts_event < opened_ts
GROUP BY ALL
