SELECT 'events_by_lane' AS panel, count(*) AS row_count, coalesce(sum(c), 0)::DOUBLE AS total FROM {{events_by_lane}}
UNION ALL SELECT 'events_by_type', count(*), coalesce(sum(c), 0) FROM {{events_by_type}}
UNION ALL SELECT 'events_by_namespace', count(*), coalesce(sum(c), 0) FROM {{events_by_namespace}}
UNION ALL SELECT 'events_last_hour', count(*), sum(events_last_hour) FROM {{events_last_hour}}
UNION ALL SELECT 'top_namespaces', count(*), coalesce(sum(events_24h), 0) FROM {{top_namespaces}}
UNION ALL SELECT 'distinct_lanes', count(*), NULL FROM {{distinct_lanes}}
UNION ALL SELECT 'latency_trend', count(*), coalesce(sum(value), 0) FROM {{latency_trend}}
UNION ALL SELECT 'latency_series', count(*), coalesce(sum(value), 0) FROM {{latency_series}}
UNION ALL SELECT 'op_mix', count(*), coalesce(sum(c), 0) FROM {{op_mix}}
UNION ALL SELECT 'avg_lag', count(*), coalesce(sum(avg_ms), 0) FROM {{avg_lag}}
UNION ALL SELECT 'recent_events', count(*), NULL FROM {{recent_events}}
UNION ALL SELECT 'recent_alerts', count(*), NULL FROM {{recent_alerts}}
