"""Readers for stored tables and delivered files, and safe writers for results."""
