"""Removal of long repeated spans by a compacted de Bruijn graph.

Runs of `WINDOW` words are the edges of a de Bruijn graph over all documents.
Most edges occur once, and a repeated passage is a path of many edges, so edges
are not joined one by one:

1. Each window is anchored at the smallest hash among its 5-grams. Anchors that
   only one document has are dropped; their windows cannot repeat.
2. Neighbouring windows with one anchor form a path without a branch, held as
   one row. A path that a smaller document has too repeats as a whole.
3. Only the first occurrence of each path can still branch off from others
   inside. Those are opened into edges, and an edge repeats if a smaller
   document has it.

Paths and edges are joined on two independent 64-bit hashes and carry the source
document and word number that they repeat. Every word of a repeated window goes.

Defined cases: null and short texts have no windows and stay whole; windows
that repeat inside one document stay; rows with equal ids count as one document,
and each keeps its own text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tambon.llm.texts import Words, buffers, chunks, grams, mix
from tambon.session import materialize

WINDOW = 13
GRAM = 5


class Paths:
    """Branch-free paths of a run of texts: arrays `text`, `anchor`, `path`,
    `first` (word number of the first window) and `count` of windows; `edges`
    holds the hash of the window at each word."""

    def __init__(self, words: Words):
        bounds, n = words.bounds, len(words.hashes)
        spans = WINDOW - GRAM + 1
        marks = grams(words.hashes, GRAM)
        least, at = marks.copy(), np.arange(n)
        for step in range(1, min(spans, n)):
            lower = marks[step:] < least[: n - step]
            least[: n - step][lower] = marks[step:][lower]
            at[: n - step][lower] = np.flatnonzero(lower) + step
        self.edges = mix(grams(words.hashes, WINDOW) + np.uint64(WINDOW))
        owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        whole = np.flatnonzero(np.arange(n) + WINDOW <= bounds[1:][owner])
        new = np.ones(len(whole), bool)
        new[1:] = (at[whole[1:]] != at[whole[:-1]]) | (owner[whole[1:]] != owner[whole[:-1]])
        begin = np.flatnonzero(new)
        self.count = np.diff(np.append(begin, len(whole)))
        start = whole[begin]
        self.text, self.anchor = owner[start], least[start]
        self.first = start - bounds[self.text]
        self.path = mix(self.edges[start] + mix(self.edges[start + self.count - 1] + self.count.astype(np.uint64)))
        self.start = start


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64) if values.dtype == np.uint64 else values)


def _keys(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return batch.column("doc_id").to_numpy(), batch.column("version").to_numpy()


def _with_keys(docs: DataFrame) -> DataFrame:
    """Texts with their id and `version`, a hash that tells texts of one id apart."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("version"), "text")


def _paths(batches: Iterator[pa.RecordBatch], anchors_only: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, versions, (data, offsets) = *_keys(batch), buffers(batch.column("text"))
        for a, b in chunks(offsets):
            p = Paths(Words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]))
            columns = {"doc_id": ids[a:b][p.text], "anchor": p.anchor}
            if not anchors_only:
                columns |= {"version": versions[a:b][p.text], "path": p.path, "first": p.first.astype(np.int32), "count": p.count.astype(np.int32)}
            yield pa.RecordBatch.from_arrays([_signed(v) for v in columns.values()], names=list(columns))


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of the paths listed in `open` (their first word numbers)."""
    for batch in batches:
        ids, versions, (data, offsets) = *_keys(batch), buffers(batch.column("text"))
        listed = batch.column("open")
        for a, b in chunks(offsets):
            p = Paths(Words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]))
            part = listed.slice(a, b - a)
            wanted = np.repeat(np.arange(b - a), part.value_lengths().to_numpy()) << 32 | part.flatten().to_numpy().astype(np.int64)
            chosen = np.flatnonzero(np.isin(p.text << 32 | p.first, wanted))
            count = p.count[chosen]
            step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            of = np.repeat(chosen, count)
            columns = {"doc_id": ids[a:b][p.text[of]], "version": versions[a:b][p.text[of]], "anchor": p.anchor[of], "edge": p.edges[p.start[of] + step], "first": (p.first[of] + step).astype(np.int32)}
            yield pa.RecordBatch.from_arrays([_signed(v) for v in columns.values()], names=list(columns))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """`doc_id`, `version` (a hash of the text), `first` (word number), `count` of
    windows, and the smallest `source_id` that has the same windows; all of
    documents with an integer id."""
    texts = _with_keys(docs).filter("doc_id is not null and text is not null")
    anchors = texts.mapInArrow(lambda it: _paths(it, True), "doc_id long, anchor long")
    shared = anchors.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).filter("low < high").select("anchor")
    shared = materialize(shared, "shared-anchors")
    paths = texts.mapInArrow(lambda it: _paths(it, False), "doc_id long, anchor long, version long, path long, first int, count int")
    paths = materialize(paths.join(shared.hint("shuffle_hash"), "anchor"), "paths")
    # stored, so that Spark can split the join below where very many documents share a path
    sources = materialize(paths.groupBy("anchor", "path").agg(F.min("doc_id").alias("source_id")), "path-sources")
    traced = materialize(paths.join(sources, ["anchor", "path"]).select("doc_id", "version", "first", "count", "source_id"), "traced-paths")
    first_seen = traced.filter("source_id = doc_id").groupBy("doc_id", "version").agg(F.collect_list("first").alias("open"))
    opened = texts.join(first_seen.hint("merge"), ["doc_id", "version"])
    edges = materialize(opened.mapInArrow(_edges, "doc_id long, version long, anchor long, edge long, first int"), "edges")
    owners = edges.groupBy("anchor", "edge").agg(F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last")).filter("source_id < last")
    branches = edges.join(owners, ["anchor", "edge"]).filter("source_id < doc_id")
    return traced.filter("source_id < doc_id").union(branches.select("doc_id", "version", "first", F.lit(1).alias("count"), "source_id"))


def _remove(texts: pa.Array, firsts: pa.Array, counts: pa.Array) -> Iterator[tuple[int, int, str]]:
    """Words, removed words and the text of the kept words of each document."""
    data, offsets = buffers(texts)
    for a, b in chunks(offsets):
        words = Words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
        raw = words.data.tobytes()
        for k in range(a, b):
            low, high = words.bounds[k - a], words.bounds[k - a + 1]
            change = np.zeros(high - low + 1, np.int64)
            if firsts[k].is_valid:
                first = firsts[k].values.to_numpy()
                np.add.at(change, first, 1)
                np.add.at(change, first + counts[k].values.to_numpy() + WINDOW - 1, -1)
            keep = np.flatnonzero(np.cumsum(change)[:-1] == 0) + low
            kept = b" ".join(raw[s:e] for s, e in zip(words.starts[keep].tolist(), words.ends[keep].tolist(), strict=True))
            yield int(high - low), int(high - low - len(keep)), kept.decode()


def remove_repeated_spans(docs: DataFrame) -> DataFrame:
    """`doc_id`, `n_words`, `n_removed` and `kept`, the other words joined by blanks."""
    spans = repeated_spans(docs).groupBy("doc_id", "version").agg(F.collect_list("first").alias("firsts"), F.collect_list("count").alias("counts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                n, removed, kept = zip(*_remove(*(batch.column(c) for c in ("text", "firsts", "counts"))), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(n), pa.array(removed), pa.array(kept)], names=["doc_id", "n_words", "n_removed", "kept"]
                )

    joined = _with_keys(docs).join(materialize(spans, "spans").hint("merge"), ["doc_id", "version"], "left")
    return joined.select("doc_id", "text", "firsts", "counts").mapInArrow(run, "doc_id long, n_words long, n_removed long, kept string")


def run_repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 13 words or more that a document
    with a smaller id has; one checksum of what is kept."""
    cut = remove_repeated_spans(spark.read.parquet(f"{folder}/documents.parquet"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
