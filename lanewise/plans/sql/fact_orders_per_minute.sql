SELECT t_min, ns, count(*) FILTER (op = 'c') AS creates, count(*) FILTER (op = 'u') AS updates,
    count(*) FILTER (op = 'd') AS deletes
FROM {{events}}
WHERE source = 'mongodb_cdc' AND op IN ('c', 'u', 'd')
GROUP BY ALL
