SELECT ticket_id, min(ts_event) AS opened_ts FROM {{tickets}} WHERE ticket_id <> '' AND status = 'open' GROUP BY ALL
