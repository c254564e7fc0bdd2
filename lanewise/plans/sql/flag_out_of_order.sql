SELECT source, ns, event_id, ts_event, ts_ingest, behind > 0 AS out_of_order, behind AS behind_ms
FROM (
    SELECT *,
        if(event_id = '', 0, greatest(0, date_diff('millisecond', ts_event, max(ts_event) OVER earlier))) AS behind
    FROM {{events}}
    WINDOW earlier AS (
        PARTITION BY source, ns, event_id ORDER BY epoch_us(ts_ingest) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
