"""Document fingerprints by consistent weighted sampling.

A document is a bag of words, each weighted by its count. For every sample, a
word draws two gamma variables and an offset from its hash alone; these turn
its weight into a value, and the word with the smallest value is sampled. Two
documents sample the same word at the same weight level with a probability
equal to the generalised Jaccard similarity of their bags, so the share of
equal samples estimates it. Where the values are equal, word and level are too,
so a fingerprint keeps 16 bits of each smallest value.

Defined cases: a null text is empty; the fingerprint of a text without words is
all zeros, like other such texts and unlike the rest; equal texts have equal
fingerprints on every machine, since all draws are rounded.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tambon.llm.texts import Words, buffers, chunks, mix

SAMPLES = 64
#: Rows of the tables of draws. A word takes its scale and offset from one row and
#: its other variable from a second one, chosen by other bits of its hash, so only
#: words that agree in both, one pair in four thousand million, are drawn alike.
ROWS = 1 << 16
#: Different words of texts that are compared at once, which bounds the memory.
BLOCK = 1 << 15


@lru_cache(maxsize=1)
def _draws() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each row and sample: the scale r, the offset b, and ln c."""

    def uniform(stream: int) -> np.ndarray:
        seeds = np.arange(ROWS * SAMPLES, dtype=np.uint64) * np.uint64(8) + np.uint64(stream)
        return ((mix(mix(seeds)) >> np.uint64(40)).astype(np.float64) + 0.5) / (1 << 24)

    def rounded(values: np.ndarray) -> np.ndarray:
        return (np.round(values * 65536) / 65536).reshape(ROWS, SAMPLES)

    r = np.maximum(rounded(-np.log(uniform(0) * uniform(1))), 1 / 1024)
    c = rounded(np.log(-np.log(uniform(2) * uniform(3))))
    b = rounded(uniform(4))
    return r.astype(np.float32), b.astype(np.float32), c.astype(np.float32)


def fingerprints(texts: pa.Array) -> np.ndarray:
    """One row of SAMPLES 16-bit values per text."""
    scale, offset, log_c = _draws()
    data, offsets = buffers(texts)
    out = np.zeros((len(texts), SAMPLES), np.uint16)
    for a, b in chunks(offsets):
        words = Words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], lower=True)
        owners = np.repeat(np.arange(b - a), np.diff(words.bounds))
        bags, weights = np.unique(owners << 32 | (words.hashes >> np.uint64(32)).astype(np.int64), return_counts=True)
        least = np.full((b - a, SAMPLES), np.inf, np.float32)
        for at in range(0, len(bags), BLOCK):
            part, weight = bags[at : at + BLOCK], weights[at : at + BLOCK]
            owner, row, other = part >> 32, part >> 16 & ROWS - 1, part & ROWS - 1
            r, level = scale[row], offset[row] - 1
            heavy = np.flatnonzero(weight > 1)
            log_weight = np.round(np.log(weight[heavy]) * 65536) / 65536
            level[heavy] -= np.floor(log_weight.astype(np.float32)[:, None] / r[heavy] + offset[row[heavy]])
            values = log_c[other] + r * level
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            least[owner[first]] = np.minimum(least[owner[first]], np.minimum.reduceat(values, first, axis=0))
        held = np.flatnonzero(np.diff(words.bounds))
        bits = (least[held] + np.float32(0)).view(np.uint32).astype(np.uint64)
        out[a + held] = (mix(bits) >> np.uint64(48)).astype(np.uint16) | 1
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The share of equal samples, row by row."""
    return (a == b).mean(1)


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprints of each text and its edit from rows in order; a row with
    `ahead` only serves the row before it."""
    held = None
    for batch in batches:
        for at in range(0, batch.num_rows, 512):
            part = batch.slice(at, 512).select(["doc_id", "text", "ahead"])
            part = pa.RecordBatch.from_arrays([part.column(0), part.column(1).fill_null(""), part.column(2)], names=["doc_id", "text", "ahead"])
            rows = pa.Table.from_batches([held, part] if held is not None else [part]).combine_chunks().to_batches()[0]
            held = rows.slice(rows.num_rows - 1)
            texts = rows.column("text").to_pylist()
            own = np.flatnonzero(~rows.column("ahead").to_numpy(zero_copy_only=False)[:-1])
            if not len(own):
                continue
            edits = [texts[k][: len(texts[k]) - len(texts[k]) // 3] + texts[k + 1][: len(texts[k]) // 3] for k in own]
            prints, edited = fingerprints(rows.column("text")), fingerprints(pa.array(edits, pa.large_string()))
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id").take(pa.array(own)),
                    pa.array([len(texts[k]) for k in own], pa.int64()),
                    pa.array([hashlib.sha256(e.encode()).hexdigest() for e in edits]),
                    pa.array([p.tobytes().hex() for p in prints[own]]),
                    pa.array([p.tobytes().hex() for p in edited]),
                    pa.array(likeness(prints[own], edited)),
                    pa.array(likeness(prints[own], prints[own + 1])),
                ],
                names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
            )


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of its edit, whose last third comes from
    the next document by descending `doc_id` (a null id is the smallest; after
    the last comes the first).

    Documents are dealt by ranges of their ids in one shuffle. Each range also
    gets the first document of the next one, so no row looks beyond its task.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", "text", F.coalesce(-F.col("doc_id"), F.lit((1 << 63) - 1)).alias("order"))
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = np.array(sorted(set(rows.select("order").approxQuantile("order", [k / ranges for k in range(1, ranges)], 0.25 / ranges))))

    @F.pandas_udf("int")
    def range_of(order: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, order.to_numpy().astype(np.float64)))

    dealt = rows.withColumn("part", range_of("order"))
    heads = sorted((r["part"], r["first"]) for r in dealt.groupBy("part").agg(F.min("order").alias("first")).collect())  # one row per range
    if not heads:
        heads = [(0, 0)]
    following = [(part, first) for (part, _), (_, first) in zip(heads, heads[1:] + heads[:1], strict=True)]
    wanted = F.broadcast(spark.createDataFrame(following, "part int, order long"))
    ahead = rows.join(wanted, "order").dropDuplicates(["part"]).select("doc_id", "text", "order", "part", F.lit(True).alias("ahead"))
    both = dealt.withColumn("ahead", F.lit(False)).union(ahead)
    return (
        both.repartition("part")
        .sortWithinPartitions("part", "ahead", "order")
        .select("doc_id", "text", "ahead")
        .mapInArrow(
            _pairs,
            "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
        )
    )


def run_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, measured against an edit of each."""
    return fingerprint_edits(spark.read.parquet(f"{folder}/documents.parquet"))
