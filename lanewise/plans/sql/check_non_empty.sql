SELECT lane, unnest(['today', 'last_hour']) AS period, unnest([today, last_hour]) AS fact_rows,
    unnest([today > 0, last_hour > 0]) AS passed
FROM (
    SELECT lane, count(*) FILTER (t_min::DATE = '2025-03-21') AS today,
        count(*) FILTER (t_min >= '2025-03-21 17:00:00') AS last_hour
    FROM lane_registry LEFT JOIN {{counts}} USING (lane)
    GROUP BY lane
)
