"""Structured Streaming jobs that update tables and alerts as new files arrive."""
