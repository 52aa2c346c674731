"""Secret scanning on strings that the tests make up; none is a real credential."""

from __future__ import annotations

import random
import re
import string

import pytest
from pyspark.sql import functions as F

from tambon.llm import secret_scan
from tests.llm.corpus import SCHEMA, odd_documents, prose

NAMED = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def by_patterns(text: str) -> list[tuple]:
    found = [(m.start(), 0, m.end()) for m in re.finditer(NAMED, text, re.ASCII) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])


@pytest.fixture(scope="module")
def models(spark):
    docs = spark.createDataFrame([(n, prose(n, 80) + " user_account_id getValueOf report-final-v2") for n in range(300)], "doc_id long, text string")
    return secret_scan.fit(secret_scan.samples(docs))


def test_patterns_equal_their_plain_form():
    rng = random.Random(4)
    parts = ["token", "Secret", "API_KEY", "apikey", "passwd", "toKen", ":", "=", " ", "'", '"', "AKIA", "ABCDEFGH12345678", "0f" * 11, "abc", "é", "12345", "\n"]
    texts = ["".join(rng.choices(parts, k=14)) for _ in range(4000)]
    assert all(secret_scan.pattern_spans(t) == by_patterns(t) for t in texts)
    assert sum(bool(by_patterns(t)) for t in texts) > 500


def test_random_strings_are_told_from_identifiers(models):
    rng = random.Random(6)
    keys = ["".join(rng.choices(string.ascii_letters + string.digits, k=24)) for _ in range(300)]
    names = ["_".join(prose(n, 4).split()) for n in range(300)] + ["4111111111111111222", "user_account_id_getValueOf"]
    assert sum(map(models.is_random, keys)) >= 297
    assert sum(map(models.is_random, [n for n in names if len(n) >= 16])) <= 2


def test_spans_of_odd_documents(spark, models, documents, no_documents):
    made_up = "q9ZkT4vLw8XsB2nRf7Yc1GhJ"
    texts = [f"é key {made_up} end", f"token={made_up} and {made_up}", None, ""]
    docs = spark.createDataFrame([(n, t, "en", "s", 0) for n, t in enumerate(texts)], SCHEMA).withColumn("secrets", F.lit(1))
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.secrets] for r in secret_scan.with_secrets(docs, models).collect()}
    assert found == {0: [("random", made_up)], 1: [("assign", f"token={made_up}"), ("random", made_up)], 2: [], 3: []}
    assert secret_scan.with_secrets(no_documents, models).count() == 0
    nothing_learnt = secret_scan.fit(secret_scan.samples(no_documents))
    assert not nothing_learnt.is_random(made_up)
    spans = {r.doc_id: len(r.secrets) for r in secret_scan.with_secrets(documents, models).collect()}
    assert spans == {n: len(by_patterns(t or "")) for n, t, *_ in odd_documents()}
