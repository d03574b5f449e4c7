"""Composite jobs: the feature pipeline, staged runs, current tables and the batch jobs."""
