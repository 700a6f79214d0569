"""Streaming jobs that keep report tables current as facts arrive."""
