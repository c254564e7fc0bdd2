SELECT t_hour, ns, count(*) AS c, source AS lane FROM {{events}}
WHERE event_type = 'ticket_transition' AND lower(status) = 'in progress'
GROUP BY ALL
