"""Helpers of the corpus operators' tests."""

from __future__ import annotations

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from texts or (id, text) or (id, text, source) rows."""
    def build(rows):
        full = []
        for i, row in enumerate(rows):
            row = row if isinstance(row, tuple) else (i, row)
            text = row[1]
            full.append((row[0], text, "en", row[2] if len(row) > 2 else "a", None if text is None else len(text)))
        return spark.createDataFrame(full, DOCS).repartition(3)
    return build
