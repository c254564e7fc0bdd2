SELECT source AS lane, ns, count(*) AS parsed_rows,
    count(*) FILTER (source = 'mongodb_cdc' AND status <> '') AS rows_with_status, count(*) AS fact_events
FROM {{lane_events}}
GROUP BY ALL
