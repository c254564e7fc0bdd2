-- The change records of the captured collection.
SELECT record_id, make_timestamp(epoch_us(ts_ingest)) AS ts_ingest,
    make_timestamp(try_cast(b ->> '$.source.ts_ms' AS BIGINT) * 1000) AS ts_event,
    coalesce(try_cast(b ->> '$.source.ord' AS BIGINT), 0) AS ord,
    k ->> '$.id' AS event_id,
    b ->> '$.op' AS op,
    if(json_type(b, '$.after') = 'VARCHAR', b ->> '$.after', NULL) AS document,
    if(json_valid(document), document, '{}') AS d,
    if(json_type(d, '$.status') = 'VARCHAR', d ->> '$.status', '') AS status,
    if(json_type(d, '$.message') = 'VARCHAR', d ->> '$.message', '') AS message
FROM (
    SELECT *, if(json_valid(body), body, '{}') AS b, if(json_valid(record_key), record_key, '{}') AS k
    FROM cdc_records
)
WHERE (b ->> '$.source.db') = 'demo' AND (b ->> '$.source.collection') = 'orders'
    AND json_type(b, '$.source.ts_ms') IN ('BIGINT', 'UBIGINT') AND (b ->> '$.op') IN ('c', 'r', 'u', 'd')
    AND json_type(k, '$.id') = 'VARCHAR' AND (k ->> '$.id') <> ''
