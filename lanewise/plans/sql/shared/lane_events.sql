-- The events of the registered lanes, with their payload.
SELECT record_id, line_no, coalesce(stated, ts_ingest) AS ts_event, ts_ingest, lane AS source,
    coalesce(envelope ->> '$.event_type', '') AS event_type,
    coalesce(envelope ->> '$.ns', '') AS ns,
    coalesce(envelope ->> '$.event_id', '') AS event_id,
    lower(coalesce(envelope ->> '$.severity', '')) AS severity,
    coalesce(envelope ->> '$.op', '') AS op,
    if(json_type(envelope, '$.payload.status') = 'VARCHAR', envelope ->> '$.payload.status', '') AS status,
    if(json_type(envelope, '$.payload.message') = 'VARCHAR', envelope ->> '$.payload.message', '') AS message,
    if(json_type(envelope, '$.payload') = 'OBJECT', envelope ->> '$.payload', '{}') AS payload_json,
    stated
FROM {{envelopes}} JOIN lane_registry USING (topic)
