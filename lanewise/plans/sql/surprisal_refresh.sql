WITH recent AS (
    SELECT ns, event_type, op, coalesce(status, '') AS status, count(*) AS n FROM {{events}}
    WHERE ts_event > '2025-03-20 18:00:00' AND ts_event <= '2025-03-21 18:00:00'
    GROUP BY ALL
)
SELECT * EXCLUDE (fresh) FROM (
    SELECT * EXCLUDE (n), TIMESTAMP '2025-03-21 18:00:00' AS asof_ts,
        log2(sum(n) OVER () / n) AS surprisal, true AS fresh
    FROM recent
    UNION ALL
    SELECT ns, event_type, op, status, make_timestamp(epoch_us(asof_ts)), surprisal::DOUBLE, false FROM surprisal_scores
)
QUALIFY row_number() OVER (
    PARTITION BY ns, event_type, op, status ORDER BY asof_ts DESC, fresh DESC, surprisal DESC
) = 1
