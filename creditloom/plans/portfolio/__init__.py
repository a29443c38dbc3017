"""Queries that analyse loan portfolio performance over time."""
