WITH RECURSIVE links AS (
    SELECT DISTINCT a.ticket_id, b.ticket_id AS other_id FROM {{mentions}} a JOIN {{mentions}} b USING (comment_id)
),
reached(ticket_id, origin) AS (
    SELECT DISTINCT ticket_id, ticket_id FROM parsed_tickets WHERE ticket_id <> ''
    UNION
    SELECT other_id, origin FROM reached JOIN links USING (ticket_id) WHERE origin < other_id
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT ticket_id, min(origin) AS group_id FROM reached GROUP BY ticket_id)
