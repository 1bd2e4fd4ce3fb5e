"""Rows that the corpus tests build themselves."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    def make(texts, first_id: int = 1):
        """Texts, or (doc_id, text) pairs, as a documents table."""
        rows = [t if isinstance(t, tuple) else (first_id + i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame(
            [(i, t, "en", f"src{n % 3}", None if t is None else len(t)) for n, (i, t) in enumerate(rows)], DOCUMENTS)
    return make
