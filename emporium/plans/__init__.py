"""Batch jobs: warehouse, dashboards, features, ML, extracts and integrity checks."""
