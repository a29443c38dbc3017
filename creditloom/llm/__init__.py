"""Text corpus preparation for language model training: filtering, deduplication, tokenization and search."""
