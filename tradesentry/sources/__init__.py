"""Readers: parquet tables of logs and state, Kafka topics, archived log files."""
