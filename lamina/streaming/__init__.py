"""Structured Streaming versions of the bronze load and the silver upsert."""
