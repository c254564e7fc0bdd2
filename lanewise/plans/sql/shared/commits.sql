SELECT * REPLACE (make_timestamp(epoch_us(commit_ts)) AS commit_ts) FROM parsed_commits
