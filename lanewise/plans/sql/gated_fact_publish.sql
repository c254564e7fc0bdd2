WITH lane_days AS (
    SELECT day, unnest((SELECT list(lane) FROM lane_registry)) AS lane
    FROM (SELECT DISTINCT ts_ingest::DATE AS day FROM {{events}})
)
SELECT lane, day, count(c) AS fact_rows, count(*) FILTER (ns = '' OR event_type = '') AS blank_rows,
    count(DISTINCT ns) AS namespaces, fact_rows > 0 AND blank_rows = 0 AND namespaces < 10000 AS published,
    if(published, sum(c), 0)::BIGINT AS published_events
FROM lane_days LEFT JOIN (SELECT *, t_min::DATE AS day FROM {{counts}}) USING (lane, day)
GROUP BY lane, day
