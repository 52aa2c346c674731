"""Secrets in texts: fixed patterns, and strings that look drawn at random.

Patterns find values assigned to names such as `token`, access key ids and long
hexadecimal strings. Keys in any other form are found by how their characters
follow each other: one Markov model learns random strings, another the ordinary
words and identifiers of the corpus, both from labelled samples. A long string
is reported when the log-likelihood ratio of the two outweighs the rarity of
secrets. Numbers are none.

Defined cases: null and empty texts have no spans; a string that a pattern found
is not reported again; without samples of both kinds only patterns find anything.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tambon.llm.batches import with_text_columns
from tambon.llm.texts import buffers

KINDS = ("assign", "access", "hex", "random")
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile("AKIA[A-Z0-9]{16,}")
HEX = re.compile("[0-9a-f]{24,}")
#: Characters of keys, as a class of regular expressions. Strings that are judged
#: have at least 16 of them; shorter ones tell too little.
KEY_CHARACTER = "[A-Za-z0-9+/_=-]"
LONG = re.compile(f"(?<!{KEY_CHARACTER}){KEY_CHARACTER}{{16,}}")

Span = tuple[int, int, int]  # start, number of the kind, end


@dataclass
class CharacterModels:
    """`ratio[a, b]`: how much likelier byte b follows byte a in a random string
    than in an ordinary one, as a logarithm; byte 0 stands for both ends."""

    ratio: np.ndarray
    #: The share of long strings that are secrets, assumed before looking at them.
    prior: float = 1e-9

    def is_random(self, string: str) -> bool:
        code = np.frombuffer(f"\0{string}\0".encode(), np.uint8)
        return not string.isdigit() and float(self.ratio[code[:-1], code[1:]].sum()) > -math.log(self.prior)


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each byte follows each other one, by label."""
    for batch in batches:
        for label in (False, True):
            data, offsets = buffers(batch.filter(pc.equal(batch.column("random"), label)).column("text"))
            padded = np.insert(data, offsets, 0).astype(np.int64)
            pairs, counts = np.unique(padded[:-1] << 8 | padded[1:], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([label] * len(pairs), pa.bool_()), pa.array(pairs), pa.array(counts)], ["random", "pair", "n"])


def fit(samples: DataFrame) -> CharacterModels:
    """Models from the strings `text` of `samples`, labelled by the boolean `random`."""
    rows = samples.filter("text is not null and random is not null").select("text", "random")
    found = rows.mapInArrow(_pair_counts, "random boolean, pair long, n long").groupBy("random", "pair").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros((2, 256, 256))
    counts[found["random"].to_numpy(int), found["pair"].to_numpy(int) >> 8, found["pair"].to_numpy(int) & 255] = found["n"]
    if not counts.any((1, 2)).all():
        return CharacterModels(np.zeros((256, 256)))
    seen = max(1, int(counts.any((0, 1)).sum()))
    # A byte rarely seen after another one counts by how common it is by itself.
    alone = (counts.sum(1, keepdims=True) + 0.5) / (counts.sum((1, 2), keepdims=True) + 0.5 * seen)
    shares = (counts + 5 * alone) / (counts.sum(2, keepdims=True) + 5)
    return CharacterModels(np.log(shares[1] / shares[0]))


def pattern_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns, by start."""
    found = [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)] + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    lowered = text.lower()
    if any(name in lowered for name in NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    return sorted(found)


def find(text: str, models: CharacterModels) -> list[Span]:
    """All secrets of `text`, by start."""
    spans = pattern_spans(text)
    starts, until = [a for a, *_ in spans], [0, *accumulate((b for *_, b in spans), max)]
    added = [
        (m.start(), 3, m.end())
        for m in LONG.finditer(text)
        if until[bisect_left(starts, m.end())] <= m.start() and models.is_random(m[0])
    ]
    return sorted(spans + added) if added else spans


def with_secrets(docs: DataFrame, models: CharacterModels, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """`docs` with `secrets`: kind, start and end (code points, end exclusive)."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def compute(texts: pa.Array) -> list[pa.Array]:
        found = (find(t, models) if t else [] for t in texts.to_pylist())
        return [pa.array([[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans] for spans in found], kind)]

    return with_text_columns(docs, [text], "secrets array<struct<kind:string,start:int,end:int>>", compute, keep)


def samples(docs: DataFrame, sample: int = 2000) -> DataFrame:
    """Labelled strings for `fit` from about `sample` texts of `docs` (`doc_id`,
    `text`): the words and identifiers of the texts as ordinary ones, and for each
    text random strings in the usual alphabets of keys, drawn from its checksum."""
    total = max(1, docs.count())
    drawn = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < min(1.0, sample / total) * 1_000_000).filter("text is not null")
    words = drawn.select(F.explode(F.regexp_extract_all("text", F.lit(f"({KEY_CHARACTER}{{6,}})"))).alias("text"))
    ordinary = words.filter(~F.col("text").rlike(f"{HEX.pattern}|{ACCESS.pattern}"))
    digest = F.sha2("text", 512)
    base64 = F.base64(F.unhex(digest))
    forms = F.array(F.substring(digest, 1, 40), F.substring(base64, 1, 43), F.regexp_replace(base64, "[+/=]", ""), F.upper(F.substring(base64, 44, 24)))
    keys = drawn.select(F.explode(forms).alias("text"))
    return ordinary.withColumn("random", F.lit(False)).union(keys.withColumn("random", F.lit(True)))


def _digest(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def run_secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document: counts of pattern matches by kind, a checksum
    of them, and all spans."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = with_secrets(docs, fit(samples(docs)), keep=["doc_id"])
    base = found.withColumn("base", F.filter("secrets", lambda s: s["kind"] != KINDS[-1]))
    kinds = F.col("base")["kind"]
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS[:-1]]
    return base.select("doc_id", *counts, F.sha2(_digest(F.col("base")), 256).alias("base_sha256"), _digest(F.col("secrets")).alias("spans"))
