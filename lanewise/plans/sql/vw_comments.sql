SELECT ts_event, ts_ingest, source, ns, event_id,
    coalesce(regexp_extract(message, '[A-Z]{2,}-[0-9]+'), '') AS ticket_id, message
FROM {{events}}
WHERE event_type = 'comment'
