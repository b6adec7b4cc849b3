"""Batch jobs that modify stored data: publishing, loading, maintenance and syncing."""
