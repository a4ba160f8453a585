"""Readers and writers: Parquet tables, telemetry text, zip archives, staging CSV, versioned tables."""
