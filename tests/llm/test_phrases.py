"""Phrase mining against counting every phrase in memory."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tambon.llm import phrases
from tests.llm.corpus import PASSAGE, SCHEMA, odd_documents


def mined(docs: list[tuple], least: int, top: int) -> list[tuple]:
    counts, words = defaultdict(Counter), Counter()
    for _, text, lang, *_ in docs:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for size in (1, 2, 3):
                counts[lang].update(tuple(found[i : i + size]) for i in range(len(found) - size + 1))
    out = []
    for lang, count in counts.items():
        kept = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for p, a in kept.items():
            for q in (p[:2], p[1:]) if len(p) == 3 else ():
                longer[q] = max(longer[q], a)
        rows = []
        for p, a in kept.items():
            if len(p) == 3 or not longer[p] or 100 * longer[p] < 50 * a:
                score, k = min((1_000_000 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("least, top", [(2, 5000), (3, 10)])
def test_phrases_equal_counting_in_memory(spark, least, top):
    docs = odd_documents()
    docs += [(100 + n, f"The quick, brown fox.The quick\tbrown\nfox {PASSAGE}! é {'the quick brown ' * n}", "en", "s", 0) for n in range(9)]
    clashing = spark.createDataFrame(docs, SCHEMA).withColumn("n", F.lit(1)).withColumn("a", F.lit("x")).repartition(3)
    found = sorted(tuple(r) for r in phrases.mine(clashing, least=least, top=top).collect())
    assert found == mined(docs, least, top)
    assert {r[0] for r in found} == {"en", "und"}


def test_no_documents_have_no_phrases(no_documents):
    assert phrases.mine(no_documents).count() == 0


def test_counts_survive_bursts_and_spills(monkeypatch):
    monkeypatch.setattr(phrases, "BURST", 500)
    rng, trie, expected, found, spilled = np.random.default_rng(2), phrases.Container(), Counter(), Counter(), 0
    ids = rng.integers(1, 2**63, 40).astype(np.uint64)
    for _ in range(60):
        words = ids[rng.geometric(0.1, (400, 3)) % 40]
        expected.update(map(tuple, words.tolist()))
        place = words[:, 0] >> np.uint64(43) << np.uint64(43) | words[:, 1] >> np.uint64(43) << np.uint64(22) | words[:, 2] >> np.uint64(42)
        trie.add(phrases.merge([(place, words, np.ones(400, np.int64))]))
        keep = 3000 if trie.size > 6000 else trie.size
        for _, phrase, count in trie.spill(keep):
            spilled += 1
            found.update(dict(zip(map(tuple, phrase.tolist()), count.tolist(), strict=True)))
        assert trie.size <= max(keep, 0)
    assert trie.children and spilled
    for _, phrase, count in trie.spill(0):
        found.update(dict(zip(map(tuple, phrase.tolist()), count.tolist(), strict=True)))
    assert found == expected and trie.size == 0
