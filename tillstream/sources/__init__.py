"""Data sources: Kafka, record files, exported tables and synthetic events."""
