SELECT source AS lane, ns,
    count(*) FILTER (ts_ingest >= '2025-03-14 18:00:00') AS last_7d,
    count(*) FILTER (ts_ingest < '2025-03-14 18:00:00') AS prior_7d,
    (last_7d - prior_7d) / nullif(prior_7d, 0) AS drift,
    coalesce(drift BETWEEN -0.25 AND 0.25, false) AS passed
FROM {{events}}
WHERE ts_ingest >= '2025-03-07 18:00:00' AND ts_ingest < '2025-03-21 18:00:00'
GROUP BY source, ns
