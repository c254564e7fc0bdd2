SELECT record_id, line_no, coalesce(stated, ts_ingest) AS ts_event, stated IS NULL AS fell_back FROM {{envelopes}}
