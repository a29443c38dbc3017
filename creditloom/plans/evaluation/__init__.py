"""Queries that split datasets and evaluate scores and features without fitting a model."""
