"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string"
PROSE = "The quick brown fox jumps over the lazy dog near the old river bank. "
ODD_TEXTS = [
    None, "", " ", "\n\n", "one", "one two three", PROSE * 3, PROSE * 3, PROSE.upper() * 2,
    "Tabs\tand spaces\r\nin  a row 　 here.", "naïve café — 日本語 text 😀 ٣²", "a" * 3000,
    "same same " * 40, "x<|endoftext|>y", "é İ. ΑΣ! it's they'll 12345", PROSE * 400,
]


@pytest.fixture(scope="session")
def docs(spark):
    """Odd texts under ids out of order, with a null source and a column that bears a working name."""
    rows = [(i * 7 % 31, t, "en", None if i % 5 == 0 else f"s{i % 3}", len(t or ""), "extra")
            for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}
