SELECT DISTINCT source AS lane FROM parsed_events ORDER BY lane
