"""Queries that profile, validate and clean the stored records."""
