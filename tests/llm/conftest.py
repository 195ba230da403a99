"""Small document tables for the text operators, odd rows included."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def make_docs(spark):
    """A documents table of the given texts, numbered from 0."""

    def make(texts, first=0):
        rows = [(first + i, t, "en", "web", None if t is None else len(t)) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, DOCS)

    return make


@pytest.fixture
def words():
    """Invented running text of n words, the same for the same seed."""

    def text(n, seed):
        rng = random.Random(seed)
        return " ".join("".join(rng.choice("aeioubdgklmnprst") for _ in range(rng.randint(2, 8))) for _ in range(n))

    return text


@pytest.fixture
def odd_texts():
    """Null, empty, blank, one word, beyond ASCII, one very long word, one very long text, and a repeated row."""
    return [None, "", " \n\t ", "Word", "naïve 日本語 🙂 x", "a" * 30_000, "one two three " * 20_000, "Word"]
