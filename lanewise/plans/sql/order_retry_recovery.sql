WITH orders AS (
    SELECT * REPLACE (lower(status) AS status) FROM {{events}} WHERE event_type = 'order' AND event_id <> ''
),
failed AS (
    SELECT source, ns, event_id, min(ts_event) AS failed_ts FROM orders WHERE status = 'payment_failed' GROUP BY ALL
),
outcomes AS (
    SELECT *, (
        SELECT min(ts_event) FROM orders p
        WHERE (p.source, p.ns, p.event_id) = (f.source, f.ns, f.event_id) AND status = 'paid' AND ts_event > failed_ts
    ) AS paid_ts
    FROM failed f
)
SELECT ns, failed_ts::DATE AS day, count(*) AS failed_orders, count(paid_ts) AS recovered_orders,
    avg(epoch_us(paid_ts) - epoch_us(failed_ts)) / 1e6 AS mean_recovery_seconds
FROM outcomes
GROUP BY ALL
