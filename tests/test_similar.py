"""Similar cases by vector against brute force."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from tambon.plans import similar
from tests.conftest import data_root

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(rows, k: int) -> dict[int, list[tuple[int, float]]]:
    """The k most similar rows of every row whose id is divisible by 20."""
    ids = np.array([r[0] for r in rows])
    vectors = np.array([r[1] for r in rows], np.float32).astype(float)
    units = vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))
    out = {}
    for at in np.flatnonzero(ids % 20 == 0):
        scores = np.round(units @ units[at], 6)
        order = [n for n in np.lexsort((ids, -scores)) if n != at][:k]
        out[int(ids[at])] = [(int(ids[n]), float(scores[n])) for n in order]
    return out


def test_all_cells_in_small_blocks_give_the_exact_answer(spark, monkeypatch):
    """A third of the rows are equal; odd rows have no direction and drop out."""
    monkeypatch.setattr(similar, "BLOCK", 7)
    rng = np.random.default_rng(2)
    rows = [(n, [1.0, 2.0, 3.0, 4.0] if n % 3 == 0 else rng.normal(size=4).tolist(), n % 5 or None) for n in range(150)]
    odd = [(200, None, 1), (220, [0.0] * 4, 1), (240, [1.0, None, 1.0, 1.0], 1), (260, [1.0], 1), (280, [float("nan")] * 4, 1), (None, [1.0] * 4, 1), rows[20], rows[0]]
    table = spark.createDataFrame(rows + odd, SCHEMA).withColumn("cell", F.lit("x"))
    found = similar.similar_cases(table, F.col("vec_id") % 20 == 0, k=4, dimensions=4, cells=5, probes=5).collect()
    expected = brute_force(rows, 4)
    got = {}
    for r in sorted(found, key=lambda r: (r.vec_id, r.rank)):
        got.setdefault(r.vec_id, []).append((r.similar_id, r.similarity))
        assert r.similar_label == rows[r.similar_id][2]
    assert got == expected


def test_no_rows_give_no_rows(spark):
    assert similar.similar_cases(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 20 == 0).count() == 0


def test_searched_cells_hold_nine_of_ten_neighbours(spark):
    """Vectors that hardly cluster need more than half of the cells."""
    folder = os.path.join(data_root(), "sf0.1")
    table = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding", "label")
    rows = [tuple(r) for r in table.collect()]
    expected = {(q, n) for q, found in brute_force(rows, 5).items() for n, _ in found}
    got = {(r.vec_id, r.similar_id) for r in similar.similar_cases(table, F.col("vec_id") % 20 == 0, cells=64, probes=36).collect()}
    recall = len(got & expected) / len(expected)
    assert len(got) == len(expected) and recall >= 0.9, recall


def test_larger_tables_are_searched_in_smaller_shares():
    """Made-up vectors around 300 topics: nearly all neighbours are found."""
    rng, shares = np.random.default_rng(4), []
    topics = rng.normal(size=(300, 16))
    for size in (900, 14_400):
        units = topics[rng.integers(0, 300, size)] + 0.15 * rng.normal(size=(size, 16))
        units /= np.linalg.norm(units, axis=1, keepdims=True)
        coarse = similar._split(units, int(size**0.25))
        group = (units @ coarse.T).argmax(1)
        cells = similar.Cells(coarse, [similar._split(units[group == c], int(size**0.25)) for c in range(len(coarse))])
        own = np.array([found[0] for found in cells.nearest(units, 1)])
        searched = np.array([np.isin(own, found) for found in cells.nearest(units[:200], 8)])
        scores = np.where(np.eye(200, size, dtype=bool), -1, units[:200] @ units.T)
        best = np.argsort(-scores, axis=1)[:, :5]
        assert np.take_along_axis(searched, best, 1).mean() >= 0.9
        shares.append(searched.mean())
    assert shares[1] < shares[0] / 2


def test_new_complaints_find_earlier_ones(spark, mid_dir):
    found = similar.run_similar_cases(spark, mid_dir).collect()
    made = {r.complaint_id: str(r.created_at) for r in spark.read.parquet(f"{mid_dir}/complaints.parquet").select("complaint_id", "created_at").collect()}
    assert found and all(made[r.complaint_id] >= "2026-06-01" > made[r.similar_id] for r in found)
    assert np.mean([r.similarity for r in found if r["rank"] == 1]) > 0.8
