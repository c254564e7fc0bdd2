SELECT DISTINCT * FROM (
    SELECT comment_id, author, make_timestamp(epoch_us(ts_event)) AS ts_event,
        unnest(regexp_extract_all(body, '[A-Z]{2,}-[0-9]+')) AS ticket_id
    FROM team_comments
)
WHERE ticket_id IN (SELECT ticket_id FROM parsed_tickets)
