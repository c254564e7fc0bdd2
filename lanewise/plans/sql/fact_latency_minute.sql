SELECT * FROM {{latency}}
