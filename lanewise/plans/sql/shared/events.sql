-- Parsed events with times in plain UTC, their buckets and lag, and the string members of their payload.
SELECT *,
    date_trunc('minute', ts_ingest) AS t_min,
    date_trunc('hour', ts_ingest) AS t_hour,
    date_trunc('minute', ts_event) AS event_min,
    (epoch_us(ts_ingest) - epoch_us(ts_event)) // 1000 AS lag_ms,
    coalesce(lower(severity), '') AS level,
    if(json_type(payload, '$.service') = 'VARCHAR', payload ->> '$.service', '') AS service,
    if(json_type(payload, '$.host') = 'VARCHAR', payload ->> '$.host', '') AS host,
    if(json_type(payload, '$.env') = 'VARCHAR', payload ->> '$.env', '') AS env,
    if(json_type(payload, '$.repo') = 'VARCHAR', payload ->> '$.repo', '') AS repo,
    if(json_type(payload, '$.commit_sha') = 'VARCHAR', payload ->> '$.commit_sha', '') AS commit_sha,
    if(json_type(payload, '$.ticket_id') = 'VARCHAR', payload ->> '$.ticket_id', '') AS ticket_id,
    if(json_type(payload, '$.account_id') = 'VARCHAR', payload ->> '$.account_id', '') AS account_id,
    if(json_type(payload, '$.region') = 'VARCHAR', payload ->> '$.region', '') AS region
FROM (
    SELECT * REPLACE (make_timestamp(epoch_us(ts_event)) AS ts_event, make_timestamp(epoch_us(ts_ingest)) AS ts_ingest),
        if(json_valid(payload_json), payload_json, '{}') AS payload
    FROM parsed_events
)
