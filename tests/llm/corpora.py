"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations


import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Make a table of documents from (doc_id, text) or (doc_id, text, lang)."""
    def make(rows, extra=None):
        full = [(r[0], r[1], r[2] if len(r) > 2 else "en", "web", len(r[1] or "")) for r in rows]
        frame = spark.createDataFrame(full, DOCUMENTS)
        for name in extra or []:
            frame = frame.selectExpr("*", f"'x' AS `{name}`")
        return frame
    return make


#: Texts that are null, empty, blank, one word, repeated and very long.
ODD = [(1, None), (2, ""), (3, " \n"), (4, "a"), (5, "same text here again now"), (6, "same text here again now"), (7, "word " * 30_000)]
