WITH members AS (
    SELECT *,
        [if(json_type(payload_json, '$.' || name) = 'VARCHAR', payload_json ->> ('$.' || name), '')
            FOR name IN ['service', 'repo', 'host', 'env', 'account_id', 'region', 'commit_sha', 'ticket_id']] AS given,
        [lower(trim(value, ' ')) FOR value IN given] AS cleaned
    FROM {{lane_events}}
)
SELECT record_id, line_no, ts_event, source, event_type, ns, event_id,
    coalesce(
        nullif(cleaned[1], ''),
        (SELECT min(d.service) FROM dim_service d WHERE d.repo = nullif(cleaned[2], '')),
        (SELECT min(d.service) FROM dim_service d WHERE d.host_prefix = string_split(nullif(cleaned[3], ''), '-')[1]),
        ''
    ) AS service,
    CASE
        WHEN cleaned[4] IN ('prod', 'production') THEN 'prod'
        WHEN cleaned[4] IN ('stage', 'staging') THEN 'stage'
        WHEN cleaned[4] IN ('dev', 'development') THEN 'dev'
        ELSE ''
    END AS env,
    cleaned[3] AS host, cleaned[5] AS account_id, cleaned[6] AS region, cleaned[7] AS commit_sha,
    coalesce(nullif(given[8], ''), regexp_extract(message, '[A-Z]{2,}-[0-9]+')) AS ticket_id
FROM members
