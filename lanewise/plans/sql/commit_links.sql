SELECT ticket_id, commit_sha, make_timestamp(min(epoch_us(commit_ts))) AS first_commit_ts,
    make_timestamp(max(epoch_us(commit_ts))) AS last_commit_ts
FROM parsed_commits
WHERE ticket_id <> ''
GROUP BY ticket_id, commit_sha
