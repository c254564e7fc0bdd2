WITH reports AS (SELECT * FROM {{events}} WHERE event_type = 'incident' AND service <> ''),
declared AS (SELECT service, event_id, min(ts_event) AS declared_ts FROM reports WHERE op = 'c' GROUP BY ALL),
lives AS (
    SELECT *, (
        SELECT min(ts_event) FROM reports r
        WHERE r.service = d.service AND r.event_id = d.event_id AND lower(status) = 'closed' AND ts_event >= declared_ts
    ) AS closed_ts
    FROM declared d
)
SELECT service, count(*) AS incidents, count(closed_ts) AS resolved,
    avg(epoch_us(closed_ts) - epoch_us(declared_ts)) / 1e6 AS mttr_seconds
FROM lives
GROUP BY service
