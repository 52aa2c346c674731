"""Small made-up documents for the corpus tests, odd rows included."""

from __future__ import annotations

import random

import pytest

WORDS = ["".join(random.Random(n).choices("abcdefgh", k=2 + n % 7)) for n in range(400)]
PASSAGE = " ".join(WORDS[100:140])


def prose(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def odd_documents() -> list[tuple]:
    """(doc_id, text, lang, source, n_chars) with null, empty, tiny and very long
    texts, exact and near copies, and a passage that several documents share."""
    texts = [None, "", " \n\t ", "one", "one two three four", prose(1, 30_000)]
    texts += [prose(n, 40 + 9 * n) for n in range(2, 14)]
    texts += [texts[9], texts[9], texts[10] + " tail", texts[11].upper(), "x " + texts[12]]
    texts += [f"{prose(50 + n, 20)} {PASSAGE} {prose(70 + n, 20)}" for n in range(4)]
    texts += ["word " * 300, "a" * 5000, "café naïve ÉCOLE 東京　タワー " * 9]
    return [(n, t, "en" if n % 3 else None, "s", len(t or "")) for n, t in enumerate(texts)]


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    return spark.createDataFrame(odd_documents(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
