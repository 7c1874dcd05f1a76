"""Composite batch jobs: loads into the store, the report and reconciliations."""
