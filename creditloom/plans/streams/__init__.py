"""Streaming queries that process all available input and return the output table."""
