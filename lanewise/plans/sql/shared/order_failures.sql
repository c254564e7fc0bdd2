SELECT t_min, ns, count(*) AS c, source AS lane FROM {{events}}
WHERE status IN ('failed', 'payment_failed')
GROUP BY ALL
