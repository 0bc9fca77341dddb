"""Batch jobs that read from a source and write their results to storage."""
