SELECT commit_ts, ts_event AS ticket_ts, ticket_id, commit_sha, author
FROM {{commits}} JOIN {{tickets}} USING (ticket_id)
WHERE ticket_id <> '' AND commit_ts >= '2025-03-14 18:00:00'
