"""Batch jobs that write their results. Each is safe to rerun after an interruption."""
