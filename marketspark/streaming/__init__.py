"""Structured Streaming jobs: running aggregates and continuous change application."""
