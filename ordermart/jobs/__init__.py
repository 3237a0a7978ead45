"""Batch jobs that read stored data, apply plans and write the results. All are safe to rerun."""
