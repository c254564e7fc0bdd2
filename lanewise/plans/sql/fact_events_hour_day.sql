SELECT grain, date_trunc(grain, ts_ingest)::TIMESTAMP AS bucket, ns, event_type, op, source AS lane, count(*) AS c
FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM {{events}})
GROUP BY ALL
