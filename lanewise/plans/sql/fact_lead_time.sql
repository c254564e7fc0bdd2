SELECT c.commit_sha, commit_ts, min(d.ts_event) AS deploy_ts,
    (epoch_us(deploy_ts) - epoch_us(commit_ts)) / 1e6 AS lead_seconds
FROM (SELECT commit_sha, min(commit_ts) AS commit_ts FROM {{commits}} WHERE commit_sha <> '' GROUP BY ALL) c
LEFT JOIN {{events}} d ON d.event_type = 'deploy' AND d.commit_sha = c.commit_sha AND d.ts_event >= commit_ts
GROUP BY c.commit_sha, commit_ts
