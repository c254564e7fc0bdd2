-- The lines that are JSON objects; stated is their event time, or null if it cannot be read.
SELECT *, {{stated_time}} AS stated
FROM (
    SELECT *, if(kind = 'OBJECT', line, '{}') AS envelope, trim(envelope ->> '$.ts_event', ' ') AS told
    FROM {{lines}} WHERE kind = 'OBJECT'
)
