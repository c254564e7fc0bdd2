SELECT record_id, line_no, lane, ts_ingest, line, if(kind IS NULL, 'not_json', 'not_object') AS reason
FROM {{lines}} JOIN lane_registry USING (topic)
WHERE kind IS DISTINCT FROM 'OBJECT' AND NOT regexp_full_match(line, '[ \t\r]*')
