"""Structured Streaming jobs that keep the tables current as raw files and notifications arrive."""
