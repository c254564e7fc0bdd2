WITH opened AS (
    SELECT * FROM {{tickets}} WHERE ticket_id <> '' AND status = 'open'
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY ts_event, ns) = 1
),
resolved AS (
    SELECT o.ticket_id, o.ns, min(epoch_us(d.ts_event) - epoch_us(o.ts_event)) / 60e6 AS minutes
    FROM opened o JOIN {{tickets}} d ON d.ticket_id = o.ticket_id AND d.status = 'done' AND d.ts_event > o.ts_event
    GROUP BY ALL
)
SELECT ns, count(*) AS tickets, median(minutes) AS median_minutes FROM resolved GROUP BY ns
