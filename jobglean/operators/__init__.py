"""Batch jobs, organized into one module per domain."""
