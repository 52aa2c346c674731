"""Most similar cases by vector, to back a category suggestion with neighbours.

Unit vectors are sorted into cells around centres: k-means first finds coarse
cells, then splits each of them. The number of cells grows with the square root
of the table while a query searches a fixed number of them, so the share of rows
that it is compared with falls as the table grows. The cells are stored as a
table: the index. A query is compared with every row of the cells nearest to it,
in blocks of bounded size, so a cell that holds a large part of all rows is
shared out over many tasks. The result is nearly exact: what it misses lies in
cells that were not searched, and searching all cells gives the exact answer.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tambon.functions.time import ts_lit
from tambon.plans.common import EXTRACT_TIME, current_complaints
from tambon.session import materialize
from tambon.sources.tables import Tables

#: Rows, and queries, that one task compares at a time.
BLOCK = 20_000
#: Vectors of the sample for each cell.
PER_CELL = 40


def unit_vectors(table: DataFrame, dimensions: int) -> DataFrame:
    """(vec_id, label, q, c, unit): one row per id, its vector scaled to length one.

    Of several rows with one id the smallest counts. Rows without an id, or whose
    vector is null, all zero, not finite or of another size, have no direction
    and are left out.
    """
    one = table.where("vec_id is not null").groupBy("vec_id").agg(F.min(F.struct("embedding", "label", "q", "c")).alias("row"))
    length = F.sqrt(F.aggregate("row.embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    usable = (F.size("row.embedding") == dimensions) & (F.col("length") > 0) & (F.col("length") < float("inf"))
    return one.withColumn("length", length).where(usable).select(
        "vec_id", "row.label", "row.q", "row.c", F.transform("row.embedding", lambda x: x / F.col("length")).alias("unit")
    )


@dataclass
class Cells:
    """Centres of the coarse cells, and those of the cells within each."""

    coarse: np.ndarray
    fine: list[np.ndarray]

    def nearest(self, units: np.ndarray, most: int) -> list[np.ndarray]:
        """The numbers of about the `most` cells nearest to each vector, nearest
        first, sought in as many coarse cells."""
        starts = np.cumsum([0, *map(len, self.fine)])
        inside = np.argsort(-(units @ self.coarse.T), axis=1, kind="stable")[:, :most]
        scores = np.full((len(units), inside.shape[1] * most), -np.inf)
        cells = np.zeros(scores.shape, np.int32)
        for c in np.unique(inside):
            row, place = np.nonzero(inside == c)
            close = units[row] @ self.fine[c].T
            best = np.argsort(-close, axis=1, kind="stable")[:, :most]
            at = row[:, None], place[:, None] * most + np.arange(best.shape[1])
            scores[at], cells[at] = np.take_along_axis(close, best, 1), starts[c] + best
        order = np.argsort(-scores, axis=1, kind="stable")[:, :most]
        known = np.isfinite(np.take_along_axis(scores, order, 1))
        return [row[own] for row, own in zip(np.take_along_axis(cells, order, 1), known, strict=True)]


def _split(units: np.ndarray, parts: int) -> np.ndarray:
    """Centres of up to `parts` groups of unit vectors, by k-means from distinct rows."""
    centres = np.unique(units, axis=0)
    centres = centres[np.linspace(0, len(centres) - 1, min(parts, len(centres))).astype(int)]
    for _ in range(10):
        group = (units @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, group, units)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.maximum(length, 1e-12), centres)
    return centres


def find_cells(vectors: DataFrame, cells: int) -> Cells:
    """About `cells` cells, from PER_CELL times as many of the `vectors`, drawn by a
    hash of their ids."""
    share = min(1.0, PER_CELL * cells / max(1, vectors.count()))
    drawn = vectors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < share * 1_000_000)
    drawn = materialize(drawn.select("unit", array_to_vector("unit").alias("features")), "vector-sample")
    if drawn.isEmpty():
        return Cells(np.zeros((0, 0)), [])
    most = math.isqrt(cells - 1) + 1
    model = KMeans(k=most, seed=1, distanceMeasure="cosine").fit(drawn) if most > 1 else None
    coarse = np.array(model.clusterCenters()) if model else np.array(drawn.select("unit").first())
    grouped = model.transform(drawn).select("unit", "prediction") if model else drawn.select("unit", F.lit(0).alias("prediction"))

    def split(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"part": rows.prediction.iloc[0], "centre": list(_split(np.stack(rows.unit), -(-cells // most)))})

    found = grouped.groupBy("prediction").applyInPandas(split, "part int, centre array<double>").toPandas()
    held = sorted(found.part.unique())
    return Cells(coarse[held], [np.stack(found.centre[found.part == part]) for part in held])


def nearest_cells(unit: Column, cells: Cells, most: int) -> Column:
    @F.pandas_udf("array<int>")
    def nearest(vectors: pd.Series) -> pd.Series:
        return pd.Series(cells.nearest(np.stack(vectors), most) if len(vectors) else [], dtype=object)

    return nearest(unit)


def _best_of_block(k: int):
    """Compares the queries of a block with its rows: the k best rows of each query."""

    def compare(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        rows, found = rows.sort_values("vec_id"), []
        if len(queries) and len(rows):
            ids, units = rows.vec_id.to_numpy(), np.stack(rows.unit)
            for at in range(0, len(queries), 256):
                some = queries.iloc[at : at + 256]
                own = some.query_id.to_numpy()
                scores = np.round(np.stack(some.sought) @ units.T, 6)
                scores[own[:, None] == ids] = -np.inf
                least = np.partition(scores, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
                query, row = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
                order = np.lexsort((row, -scores[query, row], query))
                query, row = query[order], row[order]
                place = np.arange(len(query)) - np.searchsorted(query, query)
                query, row = query[place < k], row[place < k]
                found.append(pd.DataFrame({"vec_id": own[query], "similar_id": ids[row], "similarity": scores[query, row], "similar_label": rows.label.array[row]}))
        return pd.concat(found) if found else pd.DataFrame({"vec_id": [], "similar_id": [], "similarity": [], "similar_label": []})

    return compare


def similar_cases(
    table: DataFrame, is_query: Column, is_candidate: Column | None = None, k: int = 5, dimensions: int = 64, cells: int | None = None, probes: int = 8
) -> DataFrame:
    """The `k` rows most similar to each row of `table` for which `is_query` holds,
    among those for which `is_candidate` does (all by default): (vec_id, rank,
    similar_id, similarity, similar_label), by cosine to six places, ties to the
    smaller id.

    `table` has vec_id, embedding, label and what the conditions need. A query
    searches `probes` of the `cells`, of which there are by default as many as the
    square root of the rows. That finds nearly all neighbours where vectors cluster;
    where they hardly do, more probes are needed. An empty table gives no rows.
    """
    is_candidate = F.lit(True) if is_candidate is None else is_candidate
    vectors = materialize(unit_vectors(table.withColumn("q", is_query).withColumn("c", is_candidate), dimensions), "unit-vectors")
    centres = find_cells(vectors, cells or max(1, math.isqrt(vectors.count())))
    kind = {f.name: f.dataType.simpleString() for f in table.schema.fields}
    schema = f"vec_id {kind['vec_id']}, similar_id {kind['vec_id']}, similarity double, similar_label {kind['label']}"
    if not centres.fine:
        return table.sparkSession.createDataFrame([], schema.replace(", ", ", rank int, ", 1))
    index = materialize(vectors.withColumn("cells", nearest_cells(F.col("unit"), centres, probes)), "vector-cells")
    rows = index.where("c").select("vec_id", "label", "unit", F.col("cells")[0].alias("cell"))
    queries = index.where("q").select(F.col("vec_id").alias("query_id"), F.col("unit").alias("sought"), F.explode("cells").alias("cell"))

    def parts(side: DataFrame, name: str) -> DataFrame:
        return side.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))

    # one row per cell
    sizes = F.broadcast(parts(rows, "row_parts").join(parts(queries, "query_parts"), "cell"))

    def placed(side: DataFrame, key: str, own: str, other: str) -> DataFrame:
        """Each row in its own part of the cell, once for every part of the other side."""
        return (
            side.join(sizes, "cell")
            .withColumn(own, F.pmod(F.xxhash64(key), F.col(own)).cast("int"))
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
        )

    block = ["cell", "row_parts", "query_parts"]
    found = (
        placed(queries, "query_id", "query_parts", "row_parts")
        .groupBy(*block)
        .cogroup(placed(rows, "vec_id", "row_parts", "query_parts").groupBy(*block))
        .applyInPandas(_best_of_block(k), schema)
    )
    best = Window.partitionBy("vec_id").orderBy(F.desc("similarity"), "similar_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("vec_id", "rank", "similar_id", "similarity", "similar_label")


def run_similar_cases(spark: SparkSession, folder: str, since: str = "2026-06-01 00:00:00", until: str = EXTRACT_TIME) -> DataFrame:
    """For each complaint created from `since` to `until`, the most similar earlier
    ones with their categories."""
    t = Tables(spark, folder)
    cases = current_complaints(t.complaints).select("complaint_id", "category_id", "created_at")
    table = t.complaint_records.select("complaint_id", "embedding").join(cases, "complaint_id")
    table = table.select(F.col("complaint_id").alias("vec_id"), "embedding", F.col("category_id").alias("label"), "created_at")
    made = F.col("created_at")
    found = similar_cases(table, (made >= ts_lit(since)) & (made < ts_lit(until)), made < ts_lit(since))
    return found.toDF("complaint_id", "rank", "similar_id", "similarity", "similar_category_id")
