"""Reports, alerts and audits. Each reads tables and returns a DataFrame."""
