"""Queries that ingest delivered files and merge them into data stores."""
