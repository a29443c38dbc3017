"""Feature engineering queries, from record-level features to the full feature table."""
