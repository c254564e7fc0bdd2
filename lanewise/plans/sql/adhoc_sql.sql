SELECT source AS lane, ns, events, coalesce(alerts, 0) AS alerts, coalesce(changes, 0) AS changes
FROM (SELECT source, ns, count(*) AS events FROM parsed_events GROUP BY ALL)
LEFT JOIN (SELECT source, ns, count(*) AS alerts FROM {{alerts}} GROUP BY ALL) USING (source, ns)
LEFT JOIN (SELECT source, ns, count(*) AS changes FROM {{vw_changes}} GROUP BY ALL) USING (source, ns)
WHERE events >= 10
