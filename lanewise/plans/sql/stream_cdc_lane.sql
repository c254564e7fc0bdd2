SELECT date_trunc('minute', ts_ingest) AS t_min, ns, event_type, op, source AS lane, count(*) AS c
FROM {{cdc_unwrap}}
GROUP BY ALL
