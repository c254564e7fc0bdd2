SELECT lane, dimension, count(*) FILTER (value = '') AS blank_rows,
    coalesce(sum(c) FILTER (value = ''), 0)::BIGINT AS blank_events, blank_rows = 0 AS passed
FROM (
    SELECT lane, c, unnest(['ns', 'event_type', 'op']) AS dimension, unnest([ns, event_type, op]) AS value
    FROM {{counts}}
)
GROUP BY lane, dimension
