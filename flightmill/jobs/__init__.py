"""Batch jobs that write to stores. Each is safe to rerun, even after a partial failure."""
