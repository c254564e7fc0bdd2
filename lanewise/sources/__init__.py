"""Readers and writers for Kafka topics, JSON Lines and CSV files, and date-partitioned Parquet tables."""
