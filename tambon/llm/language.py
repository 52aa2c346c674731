"""Language identification by prediction by partial matching.

For every language a variable-order context tree over bytes counts which byte
follows which context of up to `max_order` bytes. The code length of a text is
what an arithmetic coder would need with these frozen counts: from the longest
known context, an unseen byte costs an escape and is tried in the next shorter
one, and a byte never seen costs a uniform choice of 256. The language with the
shortest code wins. All trees share one set of nodes, so one walk over a text
gives the code lengths in all languages.

Defined cases: a null text, or one without a letter, is `und` with score 0;
equal code lengths take the alphabetically first language; without labelled
rows every text is `und`.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tambon.llm.batches import with_text_columns
from tambon.llm.texts import buffers, chunks

UNDETERMINED = "und"
#: A byte that no context has seen is a uniform choice of 256.
RAW_BITS = 8.0


@dataclass
class ContextTrees:
    """`child[node, symbol]` is the context longer by one earlier byte (0: none),
    `bits[node, symbol, language]` the code length of a byte after a context.
    Node 1 is the empty context; deeper nodes have larger numbers."""

    languages: list[str]
    symbol: np.ndarray
    child: np.ndarray
    bits: np.ndarray
    max_order: int

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits of each text in each language."""
        symbols, languages = self.child.shape[1], len(self.languages)
        child, bits = self.child.reshape(-1), self.bits.reshape(-1, languages)
        out = np.zeros((len(offsets) - 1, languages))
        for a, b in chunks(offsets, 1_000_000):
            text = self.symbol[data[offsets[a] : offsets[b]]]
            if not len(text):
                continue
            before = np.zeros(len(text) + 1, np.int32)  # symbol 0: before the text's start
            before[1:] = text
            starts = offsets[a : b + 1] - offsets[a]
            before[starts] = 0
            node = np.ones(len(text), np.int32)
            longest = node
            for order in range(min(self.max_order, len(text))):
                node = node.copy() if order == 0 else node
                node[order:] = child[node[order:] * symbols + before[: len(text) - order]]
                node[:order] = 0
                longest = np.maximum(longest, node)
            cost = bits[longest * symbols + text]
            full = np.flatnonzero(np.diff(starts))
            out[a + full] = np.add.reduceat(cost, starts[full], axis=0, dtype=np.float64)
        return out


def _gram_counts(batches: Iterator[pa.RecordBatch], order: int) -> Iterator[pa.RecordBatch]:
    """Counts of each byte with the `order` bytes before it, packed in one
    integer; a byte near the start of a text has zero bytes before it."""
    for batch in batches:
        for language in batch.column("label").unique().to_pylist():
            data, offsets = buffers(batch.filter(pa.compute.equal(batch.column("label"), language)).column("text"))
            packed = data.astype(np.int64)
            first = np.repeat(offsets[:-1], np.diff(offsets))
            for back in range(1, order + 1):
                earlier = np.zeros(len(data), np.int64)
                earlier[back:] = data[:-back] if back else data
                earlier[np.arange(len(data)) - back < first] = 0
                packed |= earlier << (8 * back)
            grams, counts = np.unique(packed, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(grams), pa.string()), pa.array(grams), pa.array(counts)], ["label", "gram", "n"]
            )


def fit(labelled: DataFrame, max_order: int = 3, least: int = 12, sample: int = 600) -> ContextTrees:
    """Context trees from the columns `text` and `label` of `labelled`.

    About `sample` texts of each language are drawn by a hash of the text, so
    the trees have a bounded size at any number of rows; contexts seen fewer
    than `least` times are left out.
    """
    rows = labelled.filter("text is not null and label is not null").select("text", "label")
    sizes = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.count("*").alias("n")).collect()}
    share = F.lit(0.0)
    for language, n in sizes.items():
        share = F.when(F.col("label") == language, min(1.0, sample / n)).otherwise(share)
    drawn = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
    counts = (
        drawn.mapInArrow(lambda it: _gram_counts(it, max_order), "label string, gram long, n long")
        .groupBy("label", "gram")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    return _grow(sorted(sizes), counts["label"].to_numpy(), counts["gram"].to_numpy(np.int64), counts["n"].to_numpy(np.int64), max_order, least)


def _grow(languages: list[str], labels: np.ndarray, grams: np.ndarray, counts: np.ndarray, max_order: int, least: int) -> ContextTrees:
    seen = np.unique(grams & 255)
    symbol = np.full(256, len(seen) + 1, np.int32)  # the last symbol: bytes never seen
    symbol[seen] = np.arange(1, len(seen) + 1)
    symbols, width = len(seen) + 2, len(languages)
    language = np.searchsorted(languages, labels) if len(labels) else np.zeros(0, np.int64)
    child, bits = np.zeros((2, symbols), np.int32), np.full((2, symbols, width), RAW_BITS, np.float32)
    level = np.ones(len(grams), np.int64)  # each gram's context of this order
    for order in range(max_order + 1):
        if order:
            previous = symbol[(grams >> (8 * order)) & 255]
            started = (grams >> (8 * order)) & 255 != 0
            key = np.where(started & (level > 0), level * symbols + previous, -1)
            contexts, place = np.unique(key, return_inverse=True)
            often = (np.bincount(place, counts, len(contexts)) >= least) & (contexts >= 0)
            number = np.where(often, len(child) + np.cumsum(often) - 1, 0)
            parents = contexts[often] // symbols
            child.reshape(-1)[contexts[often]] = number[often]
            child = np.vstack([child, np.zeros((int(often.sum()), symbols), np.int32)])
            level, fresh, below = number[place], number[often], bits[parents]
        else:
            fresh, below = np.array([1]), bits[:1]
        if not len(fresh):
            break
        here = np.zeros((len(fresh), symbols, width))
        own = level >= fresh[0]
        np.add.at(here, (level[own] - fresh[0], symbol[grams[own] & 255], language[own]), counts[own])
        total, distinct = here.sum(1, keepdims=True), (here > 0).sum(1, keepdims=True)
        with np.errstate(divide="ignore", invalid="ignore"):
            escaped = below - np.log2(distinct / (total + distinct))
            made = np.where(here > 0, -np.log2(here / (total + distinct)), escaped)
        made = np.where(total > 0, made, below).astype(np.float32)
        bits = made if order < 0 else np.concatenate([bits[: fresh[0]], made])
    return ContextTrees(languages, symbol, child, bits, max_order)


def identify(docs: DataFrame, trees: ContextTrees, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """`docs` with `lang_pred`, `score` (the probability of that language among
    the learned ones, by code length) and `bits_per_byte`."""
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def compute(texts: pa.Array, lettered: pa.Array) -> list[pa.Array]:
        model = shared.value
        data, offsets = buffers(texts)
        known = lettered.fill_null(False).to_numpy(zero_copy_only=False) & bool(model.languages)
        if not model.languages:
            return [pa.array([UNDETERMINED] * len(texts)), pa.array(np.zeros(len(texts))), pa.array(np.zeros(len(texts)))]
        lengths = model.code_lengths(data, offsets)
        best = lengths.argmin(1)
        shortest = lengths.min(1)
        score = 1 / np.exp2(np.minimum(0, shortest[:, None] - lengths)).sum(1)
        names = np.array(model.languages, object)[best]
        names[~known] = UNDETERMINED
        return [
            pa.array(names, pa.string()),
            pa.array(np.where(known, score, 0.0)),
            pa.array(shortest / np.maximum(1, np.diff(offsets))),
        ]

    keep = docs.columns if keep is None else keep
    lettered = docs.withColumn("_lettered", F.col(text).rlike(r"\p{L}"))
    return with_text_columns(lettered, [text, "_lettered"], "lang_pred string, score double, bits_per_byte double", compute, keep)


def run_language_id(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document. The trees learn from three quarters of
    the labelled documents; `held_out` marks the last quarter, for measuring."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    trees = fit(docs.filter(~held_out).select("text", F.col("lang").alias("label")))
    found = identify(docs.select("doc_id", held_out.alias("held_out"), "text"), trees, keep=["doc_id", "held_out"])
    return found.select("doc_id", "held_out", "lang_pred", "score", "bits_per_byte")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the languages that `docs` is labelled with; `lang`
    becomes the identified one. Null texts and texts without letters are in
    none and go. Short texts, capitals and mark-up code badly in every language,
    so a long code is no reason to reject a text. Where nothing is labelled there
    is nothing to tell languages by: all texts with letters stay as they are."""
    trees = fit(docs.select("text", F.col("lang").alias("label")))
    if not trees.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    known = identify(docs, trees).filter(F.col("lang_pred") != UNDETERMINED)
    return known.withColumn("lang", F.col("lang_pred")).select(*docs.columns)
