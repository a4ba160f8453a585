"""Spark jobs for turbofan fleet telemetry and remaining-useful-life modelling.

Subpackages:

- ``sources``: table scans, telemetry text and zip archives, staging CSV,
  versioned warehouse tables.
- ``functions``: column expressions (labels, run-log fields, token checks).
- ``operators``: DataFrame-to-DataFrame building blocks (dedupe, per-series
  windows, features, labels, quality checks, models, metrics).
- ``plans``: the jobs, each a function of (spark, data_dir).
- ``streaming``: Structured Streaming ingest and scoring.
"""
