"""Packing token sequences of one length by bounded-space online bin packing.

Every partition keeps a fixed number of open windows. A document goes to the
fullest window that it fits in. When it fits in none, the fullest window is
topped up with the document's head and emitted, and the tail opens the next
one. At the end the leftover windows are merged, the emptiest into the fullest,
so at most one window of a partition is not full. Nothing is shuffled, and
memory is bounded by the open windows.

Defined cases: a null or empty text is only its end token; equal documents are
packed one by one; an empty table gives no rows.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tambon.llm.tokens import encoder

#: Texts that are tokenized together.
TEXTS_AT_ONCE = 1024


class Packer:
    """Windows of `length` tokens. `emitted` holds the full ones as lists of
    (key, start, ids, document tokens)."""

    def __init__(self, length: int, most_open: int):
        self.length, self.most_open = length, most_open
        self.open: list[tuple[int, list]] = []  # tokens used, pieces
        self.emitted: list[list] = []

    def add(self, key: object, ids: bytes) -> None:
        tokens, start = len(ids) // 4, 0
        while tokens - start >= self.length:
            self.emitted.append([(key, start, ids[4 * start : 4 * (start + self.length)], tokens)])
            start += self.length
        rest = tokens - start
        if not rest:
            return
        fits = [k for k, (used, _) in enumerate(self.open) if used + rest <= self.length]
        if fits:
            used, pieces = self.open.pop(max(fits, key=lambda k: self.open[k][0]))
        elif len(self.open) < self.most_open:
            used, pieces = 0, []
        else:
            used, pieces = self.open.pop(max(range(len(self.open)), key=lambda k: self.open[k][0]))
            cut = start + self.length - used
            if cut > start:
                pieces.append((key, start, ids[4 * start : 4 * cut], tokens))
            self.emitted.append(pieces)
            used, pieces, start, rest = 0, [], cut, tokens - cut
        pieces.append((key, start, ids[4 * start :], tokens))
        self._keep(used + rest, pieces)

    def _keep(self, used: int, pieces: list) -> None:
        if used == self.length:
            self.emitted.append(pieces)
        else:
            self.open.append((used, pieces))

    def finish(self) -> None:
        """Merges the leftover windows and emits all."""
        left = sorted(self.open, key=lambda w: -w[0])
        self.open = []
        while left:
            used, pieces = left.pop(0)
            while left and used < self.length:
                size, others = left.pop()
                while others and used < self.length:
                    key, start, ids, tokens = others.pop()
                    take = min(self.length - used, len(ids) // 4)
                    pieces.append((key, start, ids[: 4 * take], tokens))
                    used, size = used + take, size - take
                    if 4 * take < len(ids):
                        others.append((key, start + take, ids[4 * take :], tokens))
                if others:
                    left.append((size, others))
            self.emitted.append(pieces)


def pack(docs: DataFrame, tokenizer: str, end: int, length: int = 2048, most_open: int = 64, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece: `key`, `start` (tokens of its document before it),
    `ids` (little-endian unsigned 32-bit), `doc_tokens`, `sequence_id` and
    `offset` in that sequence. `tokenizer` is a file that all executors see;
    every document ends with the id `end`."""
    kind = docs.schema[key].dataType.simpleString()
    last = end.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, encode = Packer(length, most_open), encoder(tokenizer).encode
        first = TaskContext.get().partitionId() << 40
        made = 0

        def rows() -> pa.RecordBatch:
            nonlocal made
            columns = [[], [], [], [], [], []]
            for pieces in packer.emitted:
                offset = 0
                for name, start, ids, tokens in pieces:
                    for column, value in zip(columns, (name, start, ids, tokens, first + made, offset), strict=True):
                        column.append(value)
                    offset += len(ids) // 4
                made += 1
            packer.emitted = []
            types = [key_type, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                names=[key, "start", "ids", "doc_tokens", "sequence_id", "offset"],
            )

        key_type = None
        for batch in batches:
            key_type = batch.column(0).type
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                for name, ids in zip(part.column(0).to_pylist(), encode(part.column(1).to_pylist()), strict=True):
                    packer.add(name, ids + last)
                yield rows()
        if key_type is not None:
            packer.finish()
            yield rows()

    return docs.select(key, text).mapInArrow(
        run, f"`{key}` {kind}, start long, ids binary, doc_tokens long, sequence_id long, offset long"
    )


def packed_documents(docs: DataFrame, tokenizer_folder: str) -> DataFrame:
    return pack(docs, os.path.join(tokenizer_folder, "byte_bpe_50k.tiktoken"), end=1)


def run_packing(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 2,048 tokens; one row per piece with its
    place and a checksum of its ids."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return packed_documents(docs, os.environ["TOKENIZER_DIR"]).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def pack_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The packed pieces with their token ids, ready for training."""
    return packed_documents(docs, os.environ["TOKENIZER_DIR"])
