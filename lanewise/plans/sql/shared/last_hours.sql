SELECT * FROM {{events}} WHERE ts_ingest BETWEEN '2025-03-21 12:00:00' AND '2025-03-21 18:00:00'
