WITH opened AS (
    SELECT ticket_id, opened_ts, coalesce(min(nullif(service, '')), '') AS ticket_service
    FROM {{openings}} JOIN {{tickets}} USING (ticket_id)
    WHERE status = 'open' AND ts_event = opened_ts
    GROUP BY ALL
)
SELECT ticket_id, opened_ts, ticket_service, count(started_ts) AS incidents, min(started_ts) AS first_incident_ts
FROM opened LEFT JOIN {{incidents}}
    ON service = ticket_service AND started_ts BETWEEN opened_ts AND opened_ts + INTERVAL 30 MINUTE
GROUP BY ALL
