"""Structured Streaming jobs that keep hit tables and monthly counts current."""
