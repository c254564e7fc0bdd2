SELECT record_id, ts_event, ts_ingest, 'mongodb_cdc' AS source, 'cdc' AS event_type, 'orders' AS ns, event_id,
    if(op = 'r', 'c', op) AS op, status, message, coalesce(document, '{}') AS payload_json
FROM {{changes}}
