WITH counted AS (SELECT ns, t_hour, count(*) AS c FROM {{events}} GROUP BY ALL),
axis AS (
    SELECT ns, unnest((SELECT generate_series(min(t_hour), max(t_hour), INTERVAL 1 HOUR) FROM counted)) AS t_hour
    FROM (SELECT DISTINCT ns FROM counted)
),
compared AS (
    SELECT *, avg(c) OVER history AS mean_24h, stddev_samp(c) OVER history AS stddev_24h
    FROM (SELECT ns, t_hour, coalesce(c, 0) AS c FROM axis LEFT JOIN counted USING (ns, t_hour))
    WINDOW history AS (PARTITION BY ns ORDER BY t_hour ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER history = 24
)
SELECT *, (c - mean_24h) / nullif(stddev_24h, 0) AS z, coalesce(round(abs(z), 6) >= 3, c <> mean_24h) AS anomalous
FROM compared
