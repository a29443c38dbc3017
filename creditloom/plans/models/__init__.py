"""Queries that fit, tune, save and apply models."""
