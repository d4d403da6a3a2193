"""Structured Streaming jobs that process incoming observation and profile files."""
