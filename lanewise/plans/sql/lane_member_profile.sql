WITH members AS (
    SELECT lane, ts_ingest, unnest(list_distinct(list_concat(
        json_keys(envelope), ['payload.' || name FOR name IN json_keys(envelope, '$.payload')]
    ))) AS member
    FROM {{envelopes}} JOIN lane_registry USING (topic)
)
SELECT lane, member, count(*) AS messages, min(ts_ingest) AS first_ts, max(ts_ingest) AS last_ts,
    member IN ('ts_event', 'event_type', 'ns', 'event_id', 'severity', 'op') AS kept
FROM members
GROUP BY lane, member
