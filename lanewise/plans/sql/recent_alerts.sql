SELECT * FROM (
    SELECT ts_ingest, source, ns, severity, coalesce(status, '') AS status, coalesce(message, '') AS message
    FROM {{last_hours}} WHERE level IN ('warn', 'error')
)
ORDER BY ts_ingest DESC, source, ns, severity, status, message
LIMIT 500
