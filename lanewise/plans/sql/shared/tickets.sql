SELECT ticket_id, make_timestamp(epoch_us(ts_event)) AS ts_event, make_timestamp(epoch_us(ts_ingest)) AS ts_ingest, ns,
    lower(status) AS status, service
FROM parsed_tickets
