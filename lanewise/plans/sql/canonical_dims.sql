SELECT ts_event, source, event_id,
    coalesce(
        nullif(lower(trim(e.service, ' ')), ''),
        (SELECT min(d.service) FROM dim_service d WHERE d.repo = nullif(lower(trim(e.repo, ' ')), '')),
        (
            SELECT min(d.service) FROM dim_service d
            WHERE d.host_prefix = string_split(nullif(lower(trim(e.host, ' ')), ''), '-')[1]
        ),
        ''
    ) AS service,
    CASE
        WHEN lower(trim(e.env, ' ')) IN ('prod', 'production') THEN 'prod'
        WHEN lower(trim(e.env, ' ')) IN ('stage', 'staging') THEN 'stage'
        WHEN lower(trim(e.env, ' ')) IN ('dev', 'development') THEN 'dev'
        ELSE ''
    END AS env,
    coalesce(regexp_extract(message, '[A-Z]{2,}-[0-9]+'), '') AS ticket_id,
    lower(trim(account_id, ' ')) AS account_id,
    lower(trim(region, ' ')) AS region
FROM {{events}} e
