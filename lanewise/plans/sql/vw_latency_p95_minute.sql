SELECT * EXCLUDE (p50_ms) FROM {{latency}}
