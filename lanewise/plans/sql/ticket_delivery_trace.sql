WITH lives AS (
    SELECT ticket_id, min(ts_event) FILTER (status = 'open') AS opened_ts,
        max(ts_event) FILTER (status = 'done') AS done_ts
    FROM {{tickets}} WHERE ticket_id <> '' GROUP BY ALL
)
SELECT t.ticket_id, opened_ts, min(commit_ts) AS first_commit_ts, min(d.ts_event) AS first_deploy_ts, done_ts,
    count(DISTINCT c.commit_sha) AS commits, count(DISTINCT d.commit_sha) AS deployed_commits
FROM lives t
LEFT JOIN {{commits}} c ON c.ticket_id = t.ticket_id AND c.commit_sha <> ''
LEFT JOIN {{events}} d ON d.event_type = 'deploy' AND d.commit_sha = c.commit_sha AND d.ts_event >= commit_ts
GROUP BY t.ticket_id, opened_ts, done_ts
