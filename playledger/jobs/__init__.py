"""Batch jobs that load sources, build and validate models, and refresh the dashboard."""
