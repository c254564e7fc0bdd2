SELECT *, 10000::BIGINT AS max_values, distinct_values < 10000 AS passed
FROM (
    UNPIVOT (
        SELECT count(DISTINCT COLUMNS(['ns', 'event_type', 'op', 'severity', 'status', 'event_id']))
        FROM parsed_events
    )
    ON COLUMNS(*) INTO NAME dimension VALUE distinct_values
)
