WITH staged AS (
    SELECT *, date_trunc('minute', ts_ingest) AS t_min, unnest(if(source = 'mongodb_cdc', [1, 2], [2])) AS stage
    FROM {{lane_events}}
),
sizes AS (
    SELECT stage, count(source) AS parsed_all, count(source) AS vw_events,
        count(*) FILTER (
            event_type IN ('alert', 'incident')
            OR source IN ('splunk', 'dynatrace', 'splunk_alerts', 'dynatrace_alerts')
                AND severity IN ('warn', 'error', 'critical')
        ) AS vw_alerts,
        count(*) FILTER (event_type IN ('cdc', 'commit', 'deploy', 'change')) AS vw_changes,
        count(DISTINCT (t_min, ns, event_type, op, source)) FILTER (source IS NOT NULL) AS vw_events_rate_minute,
        count(DISTINCT (t_min, ns, source)) FILTER (ts_event <= ts_ingest) AS vw_latency_p95_minute
    FROM (VALUES (1), (2)) AS stages(stage) LEFT JOIN staged USING (stage)
    GROUP BY stage
)
UNPIVOT sizes ON COLUMNS(* EXCLUDE (stage)) INTO NAME view_name VALUE row_count
