"""Batch jobs that run plans, write the results and return a run summary."""
