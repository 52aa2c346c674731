"""Phrases of two and three words that occur together more than by chance.

Every task counts its word triples in a trie over word ids: hash containers that
burst into smaller ones when they are full, while the trie above them stays
shallow. When the task's memory is used up, the fullest subtrees are spilled as
sorted runs. Runs are merged by the first two words of a phrase, which gives
triples and pairs from one shuffle; below the few pairs that open many phrases,
runs are dealt by the third word as well.

A phrase scores a * a / (l * r), with its own count a and those of its two parts
at the cut that makes the score lowest. A pair goes if a longer phrase holds it
in at least half of its occurrences.

Defined cases: null texts have no words; a null language is `und`; repeated rows
count each time; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tambon.llm.texts import Words, buffers, chunks, mix
from tambon.session import materialize

#: A phrase does not reach beyond these.
BREAKS = b".,;:!?\n\v\f\r"
#: Texts of about so many bytes are counted at once.
COUNTED_BYTES = 4_000_000
#: Phrases of a container before it bursts, and of a task before it spills.
BURST, MEMORY = 1 << 16, 1 << 22

Run = tuple[np.ndarray, np.ndarray, np.ndarray]  # place in the trie, word ids (phrase, position), counts


def merge(runs: list[Run]) -> Run:
    """One run in trie order, equal phrases counted together."""
    place, words, counts = (np.concatenate(parts) for parts in zip(*runs, strict=True))
    order = np.argsort(place, kind="stable")
    place, words, counts = place[order], words[order], counts[order]
    fresh = np.ones(len(place), bool)
    fresh[1:] = (words[1:] != words[:-1]).any(1)
    first = np.flatnonzero(fresh)
    return place[first], words[first], np.add.reduceat(counts, first) if len(first) else counts


class Container:
    """Counts of the phrases below one node, `depth` bytes of their place down."""

    def __init__(self, depth: int = 0):
        self.depth, self.size, self.sorted_size = depth, 0, 0
        self.runs: list[Run] = []
        self.children: dict[int, Container] | None = None

    def add(self, run: Run) -> int:
        """Count a run in trie order; return by how many phrases the container grew."""
        before = self.size
        if self.children is not None:
            digits = (run[0] >> np.uint64(56 - 8 * self.depth) & np.uint64(255)).astype(np.int64)
            starts = np.flatnonzero(np.diff(digits, prepend=-1))
            for start, end in zip(starts, [*starts[1:], len(digits)], strict=True):
                child = self.children.setdefault(int(digits[start]), Container(self.depth + 1))
                self.size += child.add(tuple(part[start:end] for part in run))
            return self.size - before
        self.runs.append(run)
        self.size += len(run[0])
        if self.size > 2 * self.sorted_size + 1000:
            self.runs = [merge(self.runs)]
            self.size = self.sorted_size = len(self.runs[0][0])
            if self.size > BURST and self.depth < 8:
                run, self.runs, self.size, self.children = self.runs[0], [], 0, {}
                self.add(run)
        return self.size - before

    def leaves(self) -> Iterator[Container]:
        if self.children is None:
            yield self
        else:
            for child in self.children.values():
                yield from child.leaves()

    def count(self) -> int:
        if self.children is not None:
            self.size = sum(child.count() for child in self.children.values())
        return self.size

    def spill(self, keep: int) -> Iterator[Run]:
        """Empty the fullest containers until `keep` phrases are left."""
        left = self.size
        for leaf in sorted(self.leaves(), key=lambda c: -c.size):
            if left <= keep or not leaf.size:
                break
            yield merge(leaf.runs)
            left -= leaf.size
            leaf.runs, leaf.size, leaf.sorted_size = [], 0, 0
        self.count()


def _spoken(batch: pa.RecordBatch) -> Iterator[tuple[str, Words, np.ndarray]]:
    """Language, words and word ids of runs of texts; an id stands for a word of
    one language."""
    langs = batch.column("lang")
    for lang in langs.unique().to_pylist():
        data, offsets = buffers(batch.filter(pa.array([x == lang for x in langs.to_pylist()])).column("text"))
        own = np.uint64(int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little"))
        for a, b in chunks(offsets, COUNTED_BYTES):
            words = Words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], b" \t" + BREAKS, lower=True)
            yield lang, words, np.maximum(mix(words.hashes ^ own), np.uint64(1))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, words, ids in _spoken(batch):
            found, first, counts = np.unique(ids, return_index=True, return_counts=True)
            starts, lengths = words.starts[first], (words.ends - words.starts)[first]
            offsets = np.concatenate([[0], np.cumsum(lengths)])
            letters = words.data[np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])]
            spelled = pa.Array.from_buffers(pa.large_string(), len(found), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters)])
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(found), pa.string()), spelled.cast(pa.string()), pa.array(found.view(np.int64)), pa.array(counts)],
                ["lang", "word", "id", "n"],
            )


def _triples(words: Words, ids: np.ndarray) -> Run:
    """Each word with the two after it in its piece, 0 where the piece ends."""
    breaks = np.zeros(256, bool)
    breaks[np.frombuffer(BREAKS, np.uint8)] = True
    piece = np.cumsum(breaks[words.data])[words.starts]
    follows = np.append(piece[1:] == piece[:-1], False) if len(ids) else np.zeros(0, bool)
    follows[words.bounds[words.bounds > 0] - 1] = False
    second = np.where(follows, np.append(ids[1:], np.uint64(0))[: len(ids)], np.uint64(0))
    third = np.where(follows, np.append(second[1:], np.uint64(0))[: len(ids)], np.uint64(0))
    triples = np.stack([ids, second, third], 1)[follows]
    place = triples[:, 0] >> np.uint64(43) << np.uint64(43) | triples[:, 1] >> np.uint64(43) << np.uint64(22) | triples[:, 2] >> np.uint64(42)
    return merge([(place, triples, np.ones(len(triples), np.int64))])


def _count_triples(batches: Iterator[pa.RecordBatch], opening: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sorted runs of triples and their counts. `opening` holds the pairs whose
    triples are dealt by the third word."""
    trie = Container()

    def rows(run: Run) -> pa.RecordBatch:
        _, words, counts = run
        spread = np.isin(_pair(words[:, 0], words[:, 1]), opening)
        columns = [*words.T, np.where(spread, np.maximum(words[:, 2], np.uint64(1)), np.uint64(0))]
        return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c).view(np.int64)) for c in columns] + [pa.array(counts)], ["a", "b", "c", "deal", "n"])

    for batch in batches:
        for _, words, ids in _spoken(batch):
            trie.add(_triples(words, ids))
            if trie.size > MEMORY:
                yield from map(rows, trie.spill(MEMORY // 2))
    yield from map(rows, trie.spill(0))


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return mix(a ^ mix(b))


def _frequent(texts: DataFrame, least: int, sample: int) -> DataFrame:
    """Triples (`a`, `b`, `c`) and pairs (`c` is 0) that occur at least `least`
    times, with their counts `n`."""
    schema = "a long, b long, c long, deal long, n long"
    share = min(1.0, sample / max(1, texts.count()))
    drawn = texts.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
    pairs = drawn.mapInArrow(lambda it: _count_triples(it, np.zeros(0, np.uint64)), schema).groupBy("a", "b").agg(F.sum("n").alias("n"))
    pairs = materialize(pairs, "sampled-pairs")
    # At most 10,000 pairs can each make up a ten thousandth.
    every = pairs.agg(F.sum("n")).first()[0] or 0
    often = pairs.filter(F.col("n") * 10_000 >= every).filter("n > 100").toPandas()
    opening = _pair(*(often[c].to_numpy(np.int64).view(np.uint64) for c in "ab"))
    runs = texts.mapInArrow(lambda it: _count_triples(it, opening), schema)
    merged = runs.repartition("a", "b", "deal").groupBy("a", "b", "deal", "c").agg(F.sum("n").alias("n"))
    # A condition on c alone would move below the shuffle, which could then not serve both.
    triples = merged.filter(F.when(F.col("c") != 0, F.col("n")) >= least).select("a", "b", "c", "n")
    pairs = merged.groupBy("a", "b", "deal").agg(F.sum("n").alias("n")).filter((F.col("deal") != 0) | (F.col("n") >= least))
    both = materialize(triples.union(pairs.select("a", "b", F.lit(0).cast("long"), "n")), "frequent-phrases")
    return both.groupBy("a", "b", "c").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


def _score(own: str, left: str, right: str) -> str:
    """floor(1000000 * own**2 / (left * right)), with room for counts up to 10**15."""
    a, b, c = (f"cast({x} as decimal(15, 0))" for x in (own, left, right))
    return f"cast(1000000 * ({a} * {a}) as decimal(38, 0)) div ({b} * {c})"


def mine(docs: DataFrame, least: int = 10, held: int = 50, top: int = 2000, text: str = "text", lang: str = "lang", sample: int = 2000) -> DataFrame:
    """The first `top` phrases of each language that occur at least `least` times,
    without pairs that lie in a longer phrase in `held` percent of cases or more.

    `sample` texts show which pairs open so many phrases that their runs should
    be dealt more finely; they do not change the result.
    """
    texts = docs.select(F.coalesce(text, F.lit("")).alias("text"), F.coalesce(lang, F.lit("und")).alias("lang"))
    counted = texts.mapInArrow(_count_words, "lang string, word string, id long, n long")
    words = materialize(counted.groupBy("lang", "word", "id").agg(F.sum("n").alias("n")), "words")
    spoken = words.groupBy("lang").agg(F.sum("n").alias("n"))
    common = words.filter(F.col("n") >= least)
    phrases = materialize(_frequent(texts, least, sample), "phrases")
    pairs, triples = phrases.filter("c = 0").select("a", "b", "n"), phrases.filter("c != 0")

    def word(place: str) -> DataFrame:
        return common.select(F.col("id").alias(place), F.col("word").alias(f"word_{place}"), F.col("n").alias(f"n_{place}"))

    holding = triples.select("a", "b", F.col("n").alias("longer")).union(triples.select("b", "c", "n")).groupBy("a", "b").agg(F.max("longer").alias("longer"))
    free = pairs.join(holding, ["a", "b"], "left").filter(f"longer is null or 100 * longer < {held} * n")
    short = free.join(word("a"), "a").join(word("b"), "b").selectExpr(
        "a", "concat_ws(' ', word_a, word_b) phrase", "n a_n", "n_a l", "n_b r", f"{_score('n', 'n_a', 'n_b')} score"
    )
    first = pairs.select("a", "b", F.col("n").alias("n_ab"))
    last = pairs.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("n").alias("n_bc"))
    cut = triples.join(first, ["a", "b"]).join(last, ["b", "c"]).join(word("a"), "a").join(word("b"), "b").join(word("c"), "c")
    cut = cut.selectExpr("*", f"{_score('n', 'n_a', 'n_bc')} one", f"{_score('n', 'n_ab', 'n_c')} two")
    long = cut.selectExpr(
        "a",
        "concat_ws(' ', word_a, word_b, word_c) phrase",
        "n a_n",
        "if(one <= two, n_a, n_ab) l",
        "if(one <= two, n_bc, n_c) r",
        "least(one, two) score",
    )
    named = short.union(long).join(common.select(F.col("id").alias("a"), "lang"), "a").drop("a").withColumnRenamed("a_n", "a")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = named.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    return ranked.join(spoken, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def run_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in the documents."""
    return mine(spark.read.parquet(f"{folder}/documents.parquet"))
