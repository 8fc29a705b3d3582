"""Whole queries: analytics, lookups, metrics, the pipeline, and jobs bound to a data directory."""
