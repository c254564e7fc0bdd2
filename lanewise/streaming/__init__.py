"""Structured Streaming jobs.

State is kept in tables rather than in a state store: each micro-batch appends partial aggregates that are merged on
read. No watermark is needed, so late events are never dropped. Every table commits a batch only once, so retrying
a batch after a failure is idempotent.
"""
