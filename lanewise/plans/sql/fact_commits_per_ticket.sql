SELECT ticket_id, count(DISTINCT commit_sha) AS commits, list_sort(list(DISTINCT commit_sha)) AS commit_shas,
    min(commit_ts) AS first_commit_ts, max(commit_ts) AS last_commit_ts
FROM {{commits}}
WHERE ticket_id <> ''
GROUP BY ALL
