"""Token ids in compressed files: an adaptive context-mixing range coder.

A block holds the ids of whole documents and is coded on its own, with a fresh
model and a checksum. Its ids lie in up to LANES lanes that are coded side by
side, so each step codes an id of every lane with one set of array operations.
Three predictions are mixed for each id: the id that last followed the two ids
before it, the id that last followed the one before it, and the counts of all
ids so far. How much the first two count depends on how often they were right
lately in such a place. The mixed distribution drives a 64-bit range coder; the
decoder makes the same predictions and so needs no tables.

Files are Parquet, one row per block, so any storage that Spark writes to will
do and a damaged block loses only its own documents.

Defined cases: null and empty texts have only the end id; an empty table gives
no rows; rows with equal ids lie next to each other.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tambon.llm.tokens import encoder
from tambon.session import scratch_path

LANES = 4096
#: Ids of a block; a longer document is a block of its own.
BLOCK_IDS = 1 << 21
#: Ids are below this.
VOCABULARY = 1 << 16
_TOTAL, _COUNTED = 24, 20  # bits of the mixed and of the counted distribution
_SURE_BITS = 3
_SURE = 1 << _SURE_BITS  # levels of trust in a prediction


def _u(value: int) -> np.uint64:
    return np.uint64(value)


class _Model:
    """Predictions for all lanes at one step, learnt from the steps before."""

    def __init__(self, lanes: int):
        # the id that last followed one and two ids, times _SURE, plus how often it was right lately
        self.one, self.two = np.zeros(VOCABULARY, np.int64), np.zeros(1 << 18, np.int64)
        # by trust in both: how often neither was right, the second was, and only the first was
        self.outcomes = np.repeat([[3.0], [0.5], [0.5]], _SURE * _SURE, axis=1)
        self.counts, self.recent = np.zeros(VOCABULARY, np.int64), []
        self.last, self.before = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
        self.step = 0

    def predict(self) -> None:
        if self.step & (self.step - 1) == 0 or self.step % 32 == 0:
            if self.recent:
                self.counts += np.bincount(np.concatenate(self.recent), minlength=VOCABULARY)
                self.recent = []
            spare = (1 << _COUNTED) - VOCABULARY
            share = self.counts * spare // max(1, int(self.counts.sum()))
            self.below = np.concatenate([[0], np.cumsum(share + 1)])
            self.below[-1] = 1 << _COUNTED
            self.holder = None
        self.place = (self.before * 40503 + self.last * 9973) & ((1 << 18) - 1)
        one, two = self.one.take(self.last), self.two.take(self.place)
        self.guess_one, self.guess_two = one >> _SURE_BITS, two >> _SURE_BITS
        self.sure_one, self.sure_two = one & (_SURE - 1), two & (_SURE - 1)
        self.level = self.sure_two * _SURE + self.sure_one
        mass_two, mass_one = (self.outcomes[1:] / self.outcomes.sum(axis=0) * (0.9 * (1 << _TOTAL))).astype(np.int64)
        self.mass_two, self.mass_one = mass_two.take(self.level), mass_one.take(self.level)
        self.rest = (1 << _TOTAL) - self.mass_one - self.mass_two

    def base(self, ids: np.ndarray) -> np.ndarray:
        return self.below.take(ids) * self.rest >> _COUNTED

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of the part of the mixed distribution that belongs to `ids`."""
        self.hit_one, self.hit_two = self.guess_one == ids, self.guess_two == ids
        low = self.base(ids)
        width = self.base(ids + 1) - low + self.mass_one * self.hit_one + self.mass_two * self.hit_two
        return low + self.mass_one * (self.guess_one < ids) + self.mass_two * (self.guess_two < ids), width

    def find(self, target: np.ndarray) -> np.ndarray:
        """The id whose interval holds `target`."""
        # without the masses of both guesses, points lie as in the counted distribution
        at_one = self.base(self.guess_one)
        at_two = self.base(self.guess_two) + self.mass_one * (self.guess_one < self.guess_two)
        target = np.maximum(np.minimum(target, at_two), target - self.mass_two)
        target = np.maximum(np.minimum(target, at_one), target - self.mass_one)
        if self.holder is None:  # the id that each point of the counted distribution belongs to
            self.holder = np.repeat(np.arange(VOCABULARY, dtype=np.uint16), np.diff(self.below))
        return self.holder.take((((target + 1) << _COUNTED) - 1) // self.rest).astype(np.int64)

    def learn(self, ids: np.ndarray) -> None:
        """Takes in `ids`, those last given to `interval`."""
        outcome = np.where(self.hit_two, 1, 2 * self.hit_one)
        self.outcomes += np.bincount(outcome * (_SURE * _SURE) + self.level, minlength=3 * _SURE * _SURE).reshape(3, -1)
        known = ids * _SURE
        self.two[self.place] = known + self.hit_two * np.minimum(self.sure_two + 1, _SURE - 1)
        self.one[self.last] = known + self.hit_one * np.minimum(self.sure_one + 1, _SURE - 1)
        self.recent.append(ids)
        self.before, self.last = self.last, ids
        self.step += 1


def _narrow(low: np.ndarray, width: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cuts the lanes' intervals down to a part of them. Where little is left, the top
    32 bits are shifted out: returns those lanes and bits."""
    unit = width >> _u(_TOTAL)
    low += unit * start.view(np.uint64)
    np.multiply(unit, size.view(np.uint64), out=width)
    lane = np.flatnonzero(width < _u(1 << 32))
    first, left = low[lane], width[lane]
    # an interval across a change of these bits keeps its larger side
    below = (~first & _u((1 << 32) - 1)) + _u(1)
    above = left - below
    upper = above.view(np.int64) > below.view(np.int64)
    first += below * upper
    left = np.where(upper, above, np.minimum(left, below))
    low[lane], width[lane] = first << _u(32), left << _u(32)
    return lane, first >> _u(32)


def _shape(n: int) -> tuple[int, int]:
    lanes = max(1, min(LANES, n // 64))
    return lanes, -(-n // lanes)


def encode_block(ids: np.ndarray) -> bytes:
    """`ids` (below VOCABULARY) as bytes for `decode_block`."""
    lanes, steps = _shape(len(ids))
    table = np.zeros(lanes * steps, np.uint16)
    table[: len(ids)] = ids
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, (1 << 64) - 1, np.uint64)
    model, sent = _Model(lanes), []
    for column in np.ascontiguousarray(table.reshape(lanes, steps).T):
        ids_now = column.astype(np.int64)
        model.predict()
        sent.append(_narrow(low, width, *model.interval(ids_now)))
        model.learn(ids_now)
    sent += [(np.arange(lanes), low >> _u(32)), (np.arange(lanes), low & _u((1 << 32) - 1))]
    lane, words = (np.concatenate(part) for part in zip(*sent, strict=True))
    head = np.array([len(ids), zlib.crc32(ids.astype("<u4").tobytes())], "<u4")
    used = np.bincount(lane, minlength=lanes)
    return head.tobytes() + used.astype("<u4").tobytes() + words[np.argsort(lane.astype(np.uint16), kind="stable")].astype("<u4").tobytes()


def decode_block(data: bytes) -> np.ndarray:
    """The ids of a block; a ValueError if it is damaged."""
    n, checksum = (int(x) for x in np.frombuffer(data, "<u4", 2))
    lanes, steps = _shape(n)
    used = np.frombuffer(data, "<u4", lanes, 8).astype(np.int64)
    words = np.frombuffer(data, "<u4", offset=8 + 4 * lanes).astype(np.uint64)
    at = np.cumsum(used) - used
    code = words.take(at, mode="clip") << _u(32) | words.take(at + 1, mode="clip")
    at += 2
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, (1 << 64) - 1, np.uint64)
    table, model = np.zeros((steps, lanes), np.uint16), _Model(lanes)
    for step in range(steps):
        model.predict()
        ids = model.find(np.minimum((code - low) // (width >> _u(_TOTAL)), _u((1 << _TOTAL) - 1)).view(np.int64))
        lane, _ = _narrow(low, width, *model.interval(ids))
        code[lane] = code[lane] << _u(32) | words.take(at[lane], mode="clip")
        at[lane] += 1
        model.learn(ids)
        table[step] = ids
    ids = table.T.reshape(-1)[:n].astype("<u4")
    if zlib.crc32(ids.tobytes()) != checksum:
        raise ValueError("a block of token ids is damaged")
    return ids


def write_ids(docs: DataFrame, path: str, tokenizer: str, end: int) -> None:
    """Writes the ids of all documents to `path`, in ascending order of `doc_id`
    over the rows' (`part`, `block`)."""
    last = end.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, block = encoder(tokenizer).encode, TaskContext.get().partitionId(), 0
        names, ids, size = [], [], 0

        def row() -> pa.RecordBatch:
            payload = encode_block(np.frombuffer(b"".join(ids), "<u4"))
            values = [[part], [block], [names], [[len(i) // 4 for i in ids]], [size // 4], [payload]]
            kinds = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.int64(), pa.binary()]
            return pa.RecordBatch.from_arrays(
                [pa.array(v, k) for v, k in zip(values, kinds, strict=True)], names=["part", "block", "doc_ids", "sizes", "n_ids", "payload"]
            )

        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                piece = batch.slice(at, 2048)
                for name, made in zip(piece.column(0).to_pylist(), encode(piece.column(1)), strict=True):
                    if ids and size + len(made) >= 4 * BLOCK_IDS:
                        yield row()
                        names, ids, size, block = [], [], 0, block + 1
                    names.append(name)
                    ids.append(made + last)
                    size += len(made) + 4
        if ids:
            yield row()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    schema = "part int, block int, doc_ids array<long>, sizes array<int>, n_ids long, payload binary"
    ordered.mapInArrow(run, schema).write.parquet(path)


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """`doc_id`, `start` (ids of all documents before it) and `ids` of every
    document of the files in `path`."""
    blocks = spark.read.parquet(path)
    totals = sorted((r["part"], r["n"]) for r in blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).collect())  # one number per file
    before = accumulate((n for _, n in totals), initial=0)
    files = F.broadcast(spark.createDataFrame([(part, first) for (part, _), first in zip(totals, before, strict=False)], "part int, before long"))
    running = F.sum("n_ids").over(Window.partitionBy("part").orderBy("block")) - F.col("n_ids")
    starts = blocks.select("part", "block", "n_ids").withColumn("inside", running).join(files, "part")
    placed = blocks.join(starts.select("part", "block", (F.col("before") + F.col("inside")).alias("first")), ["part", "block"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for names, sizes, first, payload in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ends = np.cumsum(sizes)
                ids = decode_block(payload).tobytes()
                starts = ends - sizes
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, pa.int64()), pa.array(first + starts), pa.array([ids[4 * a : 4 * b] for a, b in zip(starts, ends, strict=True)], pa.binary())],
                    names=["doc_id", "start", "ids"],
                )

    return placed.select("doc_ids", "sizes", "first", "payload").mapInArrow(run, "doc_id long, start long, ids binary")


def run_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the ids of all documents, reads the files back, and returns the
    place and a checksum of each document's ids."""
    path = scratch_path(spark, "token-ids")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_ids(spark.read.parquet(f"{folder}/documents.parquet"), path, tokenizer, end=2)
    return read_ids(spark, path).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
