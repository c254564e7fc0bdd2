WITH newest AS (
    SELECT * FROM surprisal_scores
    QUALIFY row_number() OVER (PARTITION BY ns, event_type, op, status ORDER BY asof_ts DESC, surprisal DESC) = 1
)
SELECT shown.*, coalesce(surprisal::DOUBLE, 0) AS surprisal_24h
FROM {{vw_events}} shown LEFT JOIN newest USING (ns, event_type, op, status)
