WITH series AS (
    SELECT minute,
        count(*) FILTER (event_type = 'log' AND level = 'error') AS errors,
        count(*) FILTER (event_type = 'ticket_transition' AND op = 'c') AS tickets,
        count(*) FILTER (event_type = 'deploy') AS deploys,
        count(*) FILTER (event_type = 'incident' AND op = 'c') AS incidents
    FROM range(TIMESTAMP '2025-03-01', TIMESTAMP '2025-03-22', INTERVAL 1 MINUTE) AS axis(minute)
    LEFT JOIN {{events}} ON event_min = minute
    GROUP BY minute
),
by_lag AS (
    SELECT lag_minutes, [corr(a.errors, b.tickets), corr(a.deploys, b.incidents)] AS correlations
    FROM (SELECT *, unnest(range(-60, 61))::INTEGER AS lag_minutes FROM series) a
    JOIN series b ON b.minute = a.minute + to_minutes(lag_minutes)
    GROUP BY ALL
)
SELECT unnest(['errors_tickets', 'deploys_incidents']) AS pair, lag_minutes,
    nullif(unnest(correlations), 'NaN'::DOUBLE) AS correlation
FROM by_lag
