SELECT e.service, count(*) AS errors, count(a.ts_event) AS detected,
    avg(epoch_us(a.ts_event) - epoch_us(e.ts_event)) / 1e6 AS mttd_seconds
FROM (SELECT service, ts_event FROM {{events}} WHERE event_type = 'log' AND level = 'error' AND service <> '') e
ASOF LEFT JOIN (SELECT service, ts_event FROM {{events}} WHERE event_type = 'alert' AND op = 'c') a
    ON a.service = e.service AND e.ts_event <= a.ts_event
GROUP BY ALL
