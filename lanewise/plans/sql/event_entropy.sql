WITH kinds AS (
    SELECT t_hour, ns, count(*) AS n FROM {{events}} GROUP BY t_hour, ns, event_type, op, coalesce(status, '')
),
shares AS (SELECT *, n / sum(n) OVER (PARTITION BY t_hour, ns) AS p FROM kinds)
SELECT t_hour, ns, sum(n)::BIGINT AS events, count(*) AS kinds, sum(p * log2(1 / p)) AS entropy_bits
FROM shares
GROUP BY ALL
