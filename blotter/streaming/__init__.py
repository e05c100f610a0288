"""Structured Streaming jobs that keep incident tables and views current."""
