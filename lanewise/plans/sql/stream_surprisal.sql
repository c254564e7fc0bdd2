WITH e AS (SELECT ts_event, ts_ingest, t_hour, ns, event_type, op, coalesce(status, '') AS status FROM {{events}}),
evidence AS (
    SELECT h.t_hour, ns, event_type, op, status, count(*) AS n
    FROM (SELECT DISTINCT t_hour, t_hour - INTERVAL 24 HOUR AS since FROM e) h
    JOIN e ON ts_event > since AND ts_event <= h.t_hour AND ts_ingest < h.t_hour
    GROUP BY ALL
),
scores AS (SELECT *, log2(sum(n) OVER (PARTITION BY t_hour) / n) AS bits FROM evidence)
SELECT t_hour, ns, event_type, op, status, count(*) AS events, coalesce(bits, 0.0) AS surprisal_24h
FROM e LEFT JOIN scores USING (t_hour, ns, event_type, op, status)
GROUP BY ALL
