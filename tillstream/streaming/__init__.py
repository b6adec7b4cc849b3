"""Structured Streaming jobs that keep tables up to date from broker records."""
