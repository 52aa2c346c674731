"""Near-duplicate documents by SuperMinHash, banding, verification and grouping.

A document's set holds its distinct shingles of five words. SuperMinHash gives
every shingle one random order of the signature's positions; the k-th position
in it gets rank k plus a fraction, and each position keeps the smallest value
of all shingles. Once every position holds a rank below k, later ranks cannot
win, so long texts stop after one or two. Documents that share a band of the
signature are candidates; each candidate is confirmed on the full sets.

Candidates come in groups of thousands of copies, so pairs are never listed.
Equal sets are one node. The nodes that bands connect form a family; all of it
is compared with its hub, the node with most band matches. Only nodes that are
not linked to the hub are then compared with the rest of the family, in blocks
that hold a few hundred sets each. Confirmed links are grouped by connected
components.

Defined cases: texts with fewer than five words have one shingle, the whole
sequence; null texts and texts without words have none and stand alone; rows
with equal ids are one node; a row without an id is never linked and stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tambon.llm.batches import with_text_columns
from tambon.llm.texts import Words, buffers, chunks, grams, mix
from tambon.operators.components import connected_components
from tambon.session import materialize

SHINGLE = 5
#: Two sets with similarity s share a band with probability 1 - (1 - s**ROWS)**BANDS:
#: all but 3 in 10 million pairs at 0.85, 1 in 16,000 pairs missed at 0.8.
BANDS, ROWS = 32, 6
#: Sets that one task holds while it compares others with them.
BLOCK = 256
#: Sets that are compared with one block in one group.
CHUNK = 4096


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, with A-Z lowered."""
    data, offsets = buffers(texts)
    for a, b in chunks(offsets):
        words = Words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], lower=True)
        full = words.grams(SHINGLE)
        for first, end in zip(words.bounds[:-1], words.bounds[1:], strict=True):
            if end - first >= SHINGLE:
                yield np.unique(full[first : end - SHINGLE + 1])
            elif end > first:
                yield mix(grams(words.hashes[first:end], int(end - first))[:1] + np.uint64(end - first))
            else:
                yield np.zeros(0, np.uint64)


def super_min_hash(sets: list[np.ndarray], size: int = BANDS * ROWS) -> np.ndarray:
    """Signatures of `size` positions (at most 255), one row per set, as the rank
    in the high 16 bits and its fraction below. Empty sets have the largest value."""
    lengths = np.array([len(s) for s in sets])
    out = np.full((len(sets), size), np.iinfo(np.uint64).max, np.uint64)
    items = np.concatenate([*sets, np.zeros(0, np.uint64)])
    owner = np.repeat(np.arange(len(sets)), lengths)
    order = None
    for rank in range(size):
        drawn = mix(items + np.uint64(rank * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
        pick = rank + (((drawn & np.uint64(0xFFFF)) * np.uint64(size - rank)) >> np.uint64(16)).astype(np.int64)
        if order is None:
            place = pick
        else:
            row = np.arange(len(items))
            place = order[row, pick].astype(np.int64)
            order[row, pick] = order[:, rank]
        np.minimum.at(out.reshape(-1), owner * size + place, np.uint64(rank << 48) | (drawn >> np.uint64(16)))
        open_sets = (out >= np.uint64((rank + 1) << 48)).any(1)
        going = open_sets[owner]
        if not going.any():
            break
        items, owner = items[going], owner[going]
        if order is None:
            order = np.tile(np.arange(size, dtype=np.uint8), (len(items), 1))
            order[np.arange(len(items)), pick[going]] = 0  # position 0 moved to where the first pick was
        else:
            order = order[going]
    return out


def _signature_columns(texts: pa.Array) -> list[pa.Array]:
    sizes, digests, bands = [], [], []
    for at in range(0, len(texts), 64):
        sets = list(shingle_sets(texts.slice(at, 64)))
        signature = super_min_hash(sets).reshape(len(sets), BANDS, ROWS)
        band = np.tile(np.arange(BANDS, dtype=np.uint64), (len(sets), 1))
        for row in range(ROWS):
            band = mix(band + signature[:, :, row])
        sizes += [len(s) for s in sets]
        digests += [int(mix(s).sum(dtype=np.uint64).astype(np.int64)) for s in sets]
        bands.append(band.astype(np.int64).reshape(-1))
    flat = np.concatenate([*bands, np.zeros(0, np.int64)])
    lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, BANDS), pa.int32()), pa.array(flat))
    return [pa.array(sizes, pa.int64()), pa.array(digests, pa.int64()), lists]


def _links(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links between documents from rows sorted by `cell` and `role`: in each cell
    the held sets (role 0) come first, then the sets to compare.

    A set is linked to one of the held sets that it is similar to. These are
    linked to each other where no earlier link connects them, so the links grow
    with the sets and not with the pairs, and connect the same documents."""
    cell, held_ids, held_sets, index, groups = None, [], [], None, []

    def group(k: int) -> int:
        while groups[k] != k:
            groups[k] = k = groups[groups[k]]
        return k

    for batch in batches:
        found_a, found_b = [], []
        rows = zip(*(batch.column(k).to_pylist() for k in ("cell", "role", "id")), shingle_sets(batch.column("text")), strict=True)
        for key, role, name, shingles in rows:
            if key != cell:
                cell, held_ids, held_sets, index, groups = key, [], [], None, []
            if role == 0:
                groups.append(len(held_ids))
                held_ids.append(name)
                held_sets.append(shingles)
                continue
            if not held_ids:
                continue
            if index is None:
                sizes = np.array([len(s) for s in held_sets])
                items = np.concatenate(held_sets)
                by = np.argsort(items, kind="stable")
                index = items[by], np.repeat(np.arange(len(sizes)), sizes)[by], sizes
            items, owners, sizes = index
            low, high = np.searchsorted(items, shingles), np.searchsorted(items, shingles, "right")
            hits = high - low
            at = np.repeat(low - np.cumsum(hits) + hits, hits) + np.arange(hits.sum())
            shared = np.bincount(owners[at], minlength=len(sizes))
            similar = np.flatnonzero(100 * shared >= percent * (sizes + len(shingles) - shared)).tolist()
            if similar and held_ids[similar[0]] != name:
                found_a.append(name)
                found_b.append(held_ids[similar[0]])
            for k in similar[1:]:
                if group(k) != group(similar[0]):
                    groups[group(k)] = group(similar[0])
                    found_a.append(held_ids[similar[0]])
                    found_b.append(held_ids[k])
        yield pa.RecordBatch.from_arrays([pa.array(found_a, pa.int64()), pa.array(found_b, pa.int64())], names=["a", "b"])


def _compare(members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) of the `held` rows of each family with all its rows
    (`family`, `id`, `text`, `held`)."""
    sizes = members.groupBy("family").agg(F.count("*").alias("size"), F.count_if("held").alias("n_held")).filter("n_held > 0")
    sized = members.join(
        sizes.select("family", F.ceil(F.col("size") / CHUNK).alias("chunks"), F.ceil(F.col("n_held") / BLOCK).alias("blocks")), "family"
    )
    spread = F.xxhash64("id", F.lit(1))
    held = sized.filter("held").select(
        "family", F.pmod(spread, "blocks").alias("block"), F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"), F.lit(0).alias("role"), "id", "text"
    )
    others = sized.select(
        "family", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.pmod(spread, "chunks").alias("chunk"), F.lit(1).alias("role"), "id", "text"
    )
    cells = held.union(others).select(F.concat_ws(":", "family", "block", "chunk").alias("cell"), "role", "id", "text")
    return cells.repartition("cell").sortWithinPartitions("cell", "role").mapInArrow(lambda it: _links(it, percent), "a long, b long")


def group_near_duplicates(docs: DataFrame, percent: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """`doc_id`, `n_shingles` and `component_id` of each row of `docs`: the
    smallest integer id that links of at least `percent` similarity reach."""
    texts = docs.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"))
    signed = materialize(
        with_text_columns(texts, ["text"], "n_shingles long, digest long, bands array<long>", _signature_columns, ["id"]), "signatures"
    )
    with_words = signed.filter("n_shingles > 0 and id is not null")
    nodes = materialize(with_words.groupBy("digest", "n_shingles").agg(F.min("id").alias("node"), F.first("bands").alias("bands")), "nodes")
    banded = nodes.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n"), F.min("node").alias("first")).filter("n > 1")
    matches = materialize(banded.join(shared, "band").select("node", "first", "n"), "band-matches")
    # A node's partners are linked to the smallest of them: large families have the same few partners.
    partners = matches.groupBy("node").agg(F.collect_set("first").alias("partners"))
    joined = partners.select(F.explode(F.array_union("partners", F.array("node"))).alias("node"), F.array_min("partners").alias("first"))
    families = connected_components(joined.filter("node != first").distinct(), "node", "first")
    degree = matches.groupBy(F.col("node").alias("id")).agg(F.sum("n").alias("degree"))
    scored = families.join(degree, "id")
    hubs = scored.groupBy("label").agg(F.max_by("id", F.struct("degree", -F.col("id"))).alias("hub"))
    placed = families.join(hubs, "label").select("id", F.col("label").alias("family"), "hub")
    members = materialize(texts.join(placed.hint("merge"), "id").dropDuplicates(["id"]), "families")
    to_hub = materialize(_compare(members.withColumn("held", F.col("id") == F.col("hub")), percent), "hub-links")
    linked = to_hub.select(F.col("a").alias("id"), F.lit(True).alias("linked"))
    rest = members.join(linked, "id", "left").withColumn("held", F.col("linked").isNull() & (F.col("id") != F.col("hub"))).filter("id != hub")
    others = materialize(_compare(rest, percent), "other-links")
    labels = connected_components(to_hub.union(others), "a", "b").select(F.col("id").alias("node"), "label")
    named = nodes.select("digest", "n_shingles", "node").join(labels, "node", "left")
    component = named.select("digest", "n_shingles", F.coalesce("label", "node").alias("component"))
    return signed.join(component, ["digest", "n_shingles"], "left").select(
        F.col("id").alias("doc_id"), "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "id")).otherwise(F.col("id")).alias("component_id")
    )


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document at a similarity of 0.85, and
    whether it is the one that a corpus keeps."""
    found = group_near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), 85)
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """`docs` with one row of each group of near copies at a similarity of 0.8,
    the one with the smallest id. Rows are told apart by a number of their own, so
    copies with equal or missing ids count as copies too."""
    numbered = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    groups = group_near_duplicates(numbered, 80, key="_row").select(F.col("doc_id").alias("_row"), "component_id")
    members = materialize(groups.join(numbered.select("_row", "doc_id"), "_row"), "group-members")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"].alias("_row"))
    copies = members.join(first, "_row", "left_anti").select("_row")
    return numbered.join(copies, "_row", "left_anti").select(*docs.columns)
