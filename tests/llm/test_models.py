"""Language identification and toxicity on labelled rows that the tests build."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from tambon.llm import language, toxicity
from tambon.llm.texts import buffers


def _sentence(rng: random.Random, syllables: list[str]) -> str:
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(30))


SYLLABLES = {"aa": ["ba", "na", "to", "mi"], "bb": ["schr", "unk", "eit", "ge"], "cc": ["é", "oi", "eau", "qu"]}


def test_held_out_texts_get_their_language(spark):
    rng = random.Random(3)
    rows = [(_sentence(rng, s), name) for name, s in SYLLABLES.items() for _ in range(80)]
    trees = language.fit(spark.createDataFrame(rows, "text string, label string"))
    tests = [(n, _sentence(rng, s), name) for n, (name, s) in enumerate(list(SYLLABLES.items()) * 10)]
    odd = [(100, None, "und"), (101, "", "und"), (102, "123 $$$", "und")]
    docs = spark.createDataFrame(tests + odd, "doc_id long, text string, score string")
    found = language.identify(docs, trees).collect()
    expected = {n: name for n, _, name in tests + odd}
    assert all(r.lang_pred == expected[r.doc_id] and 0 <= r.score <= 1 for r in found)
    assert {r.doc_id: r.score for r in found}[101] == 0
    assert len(found) == len(expected)


def test_code_lengths_follow_the_counts_with_escapes():
    """Two languages, one context each, against the sums written out."""
    grams = np.array([ord("a"), ord("a") << 8 | ord("b")])
    trees = language._grow(["x"], np.array(["x", "x"], object), grams, np.array([3, 1]), 1, 1)
    data, offsets = buffers(pa.array(["a", "ab", "", "z", "aa"]))
    a, b, escape = -np.log2(3 / 6), -np.log2(1 / 6), -np.log2(2 / 6)
    after_a = -np.log2(1 / 2)  # b, and the escape from it
    expected = [a, a + after_a, 0, escape + 8, a + after_a + a]
    assert np.allclose(trees.code_lengths(data, offsets)[:, 0], expected, atol=1e-5) and b > a


def test_language_without_labels_is_undetermined(spark, documents, no_documents):
    trees = language.fit(documents.selectExpr("text", "cast(null as string) label"))
    assert {r.lang_pred for r in language.identify(documents, trees).collect()} == {"und"}
    assert language.identify(no_documents, trees).count() == 0
    unlabelled = spark.createDataFrame([(1, "good text", None), (2, "123", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [r.doc_id for r in language.keep_known_languages(spark, unlabelled, "").collect()] == [1]


def test_toxic_words_raise_the_score_of_unseen_texts(spark):
    """Made-up prose; the insults are invented words that only toxic rows have."""
    rng, insults = random.Random(5), ["grobnik", "flurzwit", "snarpelod"]

    def text(toxic: bool) -> str:
        words = _sentence(rng, SYLLABLES["aa"] + SYLLABLES["bb"]).split()
        for at in rng.sample(range(30), 4 if toxic else 0):
            words[at] = rng.choice(insults)
        return " ".join(words)

    judge = toxicity.fit(spark.createDataFrame([(text(k % 3 == 0), int(k % 3 == 0)) for k in range(600)], "text string, toxic int"))
    tests = [(n, text(n % 2 == 1)) for n in range(100)] + [(1000, None), (1002, "")]
    found = {r.doc_id: r for r in toxicity.score(spark.createDataFrame(tests, "doc_id long, text string"), judge).collect()}
    right = sum(found[n].predicted == n % 2 for n in range(100))
    assert right >= 97
    assert found[1000].predicted == found[1002].predicted == 0


def test_inflected_toxic_words_of_a_second_language_are_found(spark):
    """Made-up prose in two languages. One has a fixed invented insult; in the
    other, an invented stem takes an ending that rarely recurs."""
    rng = random.Random(8)

    def text(number: int) -> str:
        second = number % 2 == 1
        words = _sentence(rng, SYLLABLES["bb" if second else "aa"]).split()
        for at in rng.sample(range(30), 4 if number % 4 < 2 else 0):
            words[at] = "vrumpol" + "".join(rng.choices("aeioulnrst", k=5)) if second else "grobnik"
        return " ".join(words)

    judge = toxicity.fit(spark.createDataFrame([(text(k), int(k % 4 < 2)) for k in range(800)], "text string, toxic int"))
    tests = spark.createDataFrame([(n, text(n)) for n in range(200)], "doc_id long, text string")
    found = {r.doc_id: r.predicted for r in toxicity.score(tests, judge).collect()}
    assert sum(found[n] for n in range(1, 200, 4)) >= 48
    assert sum(found[n] == (n % 4 < 2) for n in found) >= 194


def test_toxicity_without_labels_scores_nothing(spark, documents):
    judge = toxicity.fit(documents.selectExpr("text", "0 as toxic"))
    assert {r.score for r in toxicity.score(documents, judge).collect()} == {0.0}
