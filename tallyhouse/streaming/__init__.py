"""Structured Streaming jobs for sales extracts that keep arriving."""
