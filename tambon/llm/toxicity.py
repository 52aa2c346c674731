"""Toxicity by compression distance.

Two zstandard dictionaries are made: one of ordinary text, one of the words and
word beginnings that set toxic text apart from it. Beginnings count because many
languages inflect or join words, so that each full form is rare. From every such
word on, a piece of the text is compressed with the ordinary dictionary alone and
with the toxic one added; what the toxic dictionary saves tells how much of the
piece it explains. The score of a text is the share of toxic texts among labelled
ones with the same sum of savings.

Defined cases: null and empty texts save nothing and score as labelled texts
without any saving do; without labelled rows of both classes every score is 0.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tambon.llm.batches import with_text_columns

WINDOW_BYTES = 112
LEVEL = 6
#: Characters that are compressed from a telling word on.
PIECE = 48
#: Savings beyond this many bytes count alike.
MOST_SAVED = 24
WORD = re.compile(r"[^\W\d_]+")
ORDINARY_BYTES = 3000
#: Letters of the shortest and the longest word beginning.
SHORTEST, LONGEST = 4, 12


def windows(text: str) -> list[bytes]:
    """The lower-case text in pieces of about WINDOW_BYTES that end between words."""
    data, out, start = text.lower().encode().replace(b"\n", b" "), [], 0
    while start < len(data):
        end = data.find(b" ", start + WINDOW_BYTES)
        end = len(data) if end < 0 else end + 1
        out.append(data[start:end])
        start = end - 1 if end < len(data) else end
    return out


def _forms(word: str) -> set[str]:
    """The beginnings of a word, and the whole word with a blank after it."""
    return {word + " ", *(word[:k] for k in range(SHORTEST, min(len(word), LONGEST) + 1))}


@dataclass
class CompressionJudge:
    ordinary: bytes
    #: Words and word beginnings of toxic text, the most telling first.
    telling: list[str] = field(default_factory=list)
    #: The score for each saving from 0 to MOST_SAVED bytes.
    scores: list[float] = field(default_factory=lambda: [0.0] * (MOST_SAVED + 1))

    @cached_property
    def _coders(self) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdCompressor]:
        def coder(content: bytes) -> zstandard.ZstdCompressor:
            words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(level=LEVEL)
            return zstandard.ZstdCompressor(level=LEVEL, dict_data=words, write_content_size=False, write_dict_id=False)

        # zstandard finds nothing that starts in the last 8 bytes of a dictionary.
        toxic = "".join(f" {w.strip()}" for w in reversed(self.telling)).encode() + b" " * 8
        return coder(self.ordinary), coder(self.ordinary + toxic)

    @cached_property
    def _sought(self) -> tuple[set[str], set[str]]:
        return {w[:SHORTEST] for w in self.telling}, set(self.telling)

    def saving(self, text: str | None) -> int:
        """The bytes that the toxic dictionary saves, up to MOST_SAVED."""
        plain, both = (c.compress for c in self._coders)
        heads, telling = self._sought
        text, saved = (text or "").lower(), 0
        for word in WORD.finditer(text) if telling else ():
            if (word[0] + " ")[:SHORTEST] not in heads or telling.isdisjoint(_forms(word[0])):
                continue
            piece = f" {text[word.start() : word.start() + PIECE]}".encode()
            saved += max(len(plain(piece)) - len(both(piece)), 0)
            if saved >= MOST_SAVED:
                return MOST_SAVED
        return saved

    def __getstate__(self) -> dict:
        return {"ordinary": self.ordinary, "telling": self.telling, "scores": self.scores}


def _distinctive(toxic: list[str], ordinary: list[str]) -> list[str]:
    """Words and word beginnings that more toxic than ordinary texts hold, once or
    repeatedly, the most telling first.

    Each is judged by its own log-likelihood ratio, so a few strong words of one
    language do not hide those of another. The bound falls with the number that
    pass it, which keeps the share of chance finds small (Benjamini-Hochberg).
    """
    counts = [Counter(), Counter()]
    for counted, texts in zip(counts, (toxic, ordinary), strict=True):
        for text in texts:
            held = Counter(form for word in WORD.findall(text.lower()) for form in _forms(word))
            counted.update((form, False) for form in held)
            counted.update((form, True) for form, n in held.items() if n > 1)
    a, b = len(toxic), len(ordinary)

    def evidence(form: tuple[str, bool]) -> float:
        x, y = counts[0][form], counts[1][form]
        if x * b <= y * a:
            return 0.0
        cells = ((x, a), (y, b), (a - x, a), (b - y, b))
        share = ((x + y) / (a + b),) * 2 + (1 - (x + y) / (a + b),) * 2
        return sum(n * math.log(n / (of * p)) for (n, of), p in zip(cells, share, strict=True) if n)

    # Among equally telling forms the longest beginning comes first, whole words last.
    tried = [(-evidence(form), form[0].endswith(" "), -len(form[0]), form[0]) for form, n in counts[0].items() if n > 2]
    tried.sort()
    passed = max((k for k, (e, *_) in enumerate(tried, 1) if -e >= math.log(len(tried) / k) + 3), default=0)
    found, covered = [], set()
    for *_, form in tried[:passed]:
        # Neither a beginning of a form found before nor a longer form of it tells more.
        if form not in covered and _forms(form.strip()).isdisjoint(found):
            found.append(form)
            covered |= _forms(form.strip())
    return found


def _dictionary(size: int, samples: list[bytes]) -> bytes:
    """The content of a dictionary trained on `samples`, which stands at its end;
    a plain excerpt where there is too little text to train on."""
    try:
        return zstandard.train_dictionary(size + 256, samples).as_bytes()[-size:]
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


def draw(labels: DataFrame, sample: int = 1500) -> tuple[DataFrame, dict[int, int]]:
    """About `sample` rows of each class of `labels` (`doc_id`, `toxic`), drawn by
    a hash of the id, and the number of rows that each class has."""
    totals = {r["toxic"]: r["n"] for r in labels.filter("toxic is not null").groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    share = F.when(F.col("toxic") == 1, sample / totals.get(1, 1)).otherwise(sample / totals.get(0, 1))
    return labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000), totals


def fit(labelled: DataFrame, sample: int = 1500, totals: dict[int, int] | None = None) -> CompressionJudge:
    """A judge from `text` and `toxic` (0 or 1) of `labelled`, by about `sample`
    rows of each class drawn by a hash of the text. Half of them train the
    dictionaries, the other half the scores. `totals` has the true size of each
    class where `labelled` is itself a sample."""
    rows = labelled.filter("text is not null and toxic is not null").select("text", "toxic")
    rows = rows.withColumn("h", F.pmod(F.xxhash64("text"), F.lit(1_000_000)))
    sizes = {r["toxic"]: r["n"] for r in rows.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if not sizes.get(0) or not sizes.get(1):
        return CompressionJudge(b" " * 8)
    share = F.when(F.col("toxic") == 1, sample / sizes[1]).otherwise(sample / sizes[0])
    drawn = sorted((r["h"], r["toxic"], r["text"]) for r in rows.filter(F.col("h") < share * 1_000_000).collect())
    train, rest = drawn[::2], drawn[1::2]
    toxic, ordinary = [t for _, y, t in train if y == 1], [t for _, y, t in train if y == 0]
    judge = CompressionJudge(_dictionary(ORDINARY_BYTES, [w for t in ordinary for w in windows(t)]), _distinctive(toxic, ordinary))
    savings = np.array([judge.saving(t) for _, _, t in rest], np.int64)
    labels = np.array([y for _, y, _ in rest])
    # Classes were drawn at different rates; weights restore their true shares.
    totals = totals or sizes
    weights = np.where(labels == 1, totals[1] / min(sample, sizes[1]), totals[0] / min(sample, sizes[0]))
    judge.scores = _rising_shares(savings, weights * (labels == 1), weights)
    return judge


def _rising_shares(savings: np.ndarray, toxic: np.ndarray, weights: np.ndarray) -> list[float]:
    """The share of toxic weight at each saving. Neighbouring savings are pooled
    where the share would fall (isotonic regression)."""
    toxic, total = (np.cumsum([0, *np.bincount(savings, w, MOST_SAVED + 1)]) for w in (toxic, weights))
    steps = range(MOST_SAVED + 1)
    share = np.array([[(toxic[j + 1] - toxic[i]) / (total[j + 1] - total[i] + 1) if j >= i else 1.0 for j in steps] for i in steps])
    return [float(share[: s + 1, s:].min(1).max()) for s in steps]


def score(docs: DataFrame, judge: CompressionJudge, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """`docs` with `score` (0 to 1), `predicted` (1 from a score of 0.5 on) and
    `saved_bytes`, what the toxic dictionary saves."""
    shared = docs.sparkSession.sparkContext.broadcast(judge)

    def compute(texts: pa.Array) -> list[pa.Array]:
        saved = [shared.value.saving(t.as_py()) for t in texts]
        scores = np.array(shared.value.scores)[saved]
        return [pa.array(scores), pa.array((scores >= 0.5).astype(np.int32)), pa.array(saved, pa.int32())]

    return with_text_columns(docs, [text], "score double, predicted int, saved_bytes int", compute, keep)


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document. The judge learns from four fifths of the
    labels; `held_out` marks the documents of the last fifth."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic").filter(~held_out)
    drawn, totals = draw(labels)
    judge = fit(docs.join(F.broadcast(drawn), "doc_id"), totals=totals)
    return score(docs.withColumn("held_out", held_out), judge, keep=["doc_id", "held_out"])
