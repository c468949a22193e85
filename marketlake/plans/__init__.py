"""Batch jobs and reports, each a DataFrame plan over the trusted tables."""
