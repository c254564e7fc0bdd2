WITH active AS (SELECT DISTINCT lane, t_min FROM {{counts}} WHERE t_min < '2025-03-21 18:00:00')
SELECT a.lane, a.t_min + INTERVAL 1 MINUTE AS silent_from, b.t_min AS silent_until,
    date_diff('minute', silent_from, coalesce(b.t_min, TIMESTAMP '2025-03-21 18:00:00')) AS minutes
FROM active a ASOF LEFT JOIN active b ON a.lane = b.lane AND a.t_min < b.t_min
WHERE minutes >= 30
