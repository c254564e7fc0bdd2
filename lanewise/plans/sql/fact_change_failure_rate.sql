WITH deploys AS (
    SELECT service, event_id, min(ts_event) AS deployed_ts,
        count(*) FILTER (lower(status) IN ('failed', 'reverted')) > 0 AS undone
    FROM {{events}}
    WHERE event_type = 'deploy' AND service <> ''
    GROUP BY service, event_id
),
watched AS (
    SELECT *, EXISTS (
        FROM {{incidents}} i
        WHERE i.service = d.service AND started_ts BETWEEN deployed_ts AND deployed_ts + INTERVAL 30 MINUTE
    ) AS followed
    FROM deploys d
)
SELECT service, count(*) AS deploys, count(*) FILTER (undone) AS undone_deploys,
    count(*) FILTER (followed) AS deploys_with_incident, count(*) FILTER (undone OR followed) / count(*) AS failure_rate
FROM watched
GROUP BY service
