"""Structured Streaming jobs that incrementally update tables and scores as records arrive."""
