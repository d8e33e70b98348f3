"""Made-up documents with the cases that every corpus operator must bear."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


@pytest.fixture(scope="package")
def odd_documents(spark):
    """Nulls in every column, empty, blank and very long texts, repeated rows and near copies; all text is made up."""
    rnd = random.Random(11)
    words = ["".join(rnd.choice("abcdefghijklmnop") for _ in range(rnd.randrange(2, 9))) for _ in range(400)]
    text = lambda n: " ".join(rnd.choice(words) for _ in range(n))
    base = text(120)
    texts = [None, "", " \n\t", "a", "A b", "x" * 5000, "1" * 5000, "ha " * 400, text(30_000), base, base, base + " end", base.upper(),
             "mail me@example.com or +1 (921) 555-8394 \U0001f600", "z " * 13, "z " * 40, *[text(rnd.randrange(1, 80)) for _ in range(30)]]
    rows = [(k, t, "en", "s", len(t or "")) for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[9], (None, base, None, None, None), (900, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="package")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
