SELECT module, lane, bucket::DATE AS day, count(*) AS fact_rows, sum(amount)::BIGINT AS total
FROM (
    SELECT 'events_minute' AS module, lane, t_min AS bucket, c AS amount FROM {{counts}}
    UNION ALL SELECT 'latency_minute', lane, t_min, p95_ms FROM {{latency}}
    UNION ALL SELECT 'order_failures_minute', lane, t_min, c FROM {{order_failures}}
    UNION ALL SELECT 'ticket_starts_hour', lane, t_hour, c FROM {{ticket_starts}}
) JOIN lane_registry USING (lane)
WHERE list_contains(facts, module)
GROUP BY ALL
