"""Relational building blocks: upserts, de-duplication, as-of lookups, API record shaping, quality rules."""
