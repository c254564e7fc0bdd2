SELECT ts_event, ts_ingest, source, ns, event_id, op, status, commit_sha, ticket_id, message
FROM {{events}}
WHERE event_type IN ('cdc', 'commit', 'deploy', 'change')
