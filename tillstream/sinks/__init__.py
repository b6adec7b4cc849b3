"""Data sinks: Parquet tables with atomic commits, the message broker and a SQL database."""
