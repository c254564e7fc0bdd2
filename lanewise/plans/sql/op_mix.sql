SELECT ns, op, count(*) AS c FROM {{last_hours}} GROUP BY ALL ORDER BY c DESC, ns, op
