SELECT event_id, ts_event, status, document
FROM {{changes}}
WHERE op = 'd' OR document IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ts_event DESC, ord DESC, record_id DESC) = 1 AND op <> 'd'
