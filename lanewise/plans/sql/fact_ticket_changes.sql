SELECT date_trunc('hour', ts_ingest) AS t_hour, ns, count(*) AS moves, count(DISTINCT ticket_id) AS tickets
FROM (
    SELECT *, lag(status) OVER (PARTITION BY ticket_id ORDER BY ts_event, ts_ingest, status, ns) AS previous
    FROM {{tickets}} WHERE ticket_id <> '' AND status IS NOT NULL
)
WHERE status = 'in progress' AND previous IS DISTINCT FROM status
GROUP BY ALL
