"""Joins on keys of which a few hold much of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Heavy keys that are looked for, and items that the sketch tracks to find them.
MOST_HEAVY, TRACKED = 1000, 20_000


def heavy_keys(rows: DataFrame, key: str, share: float) -> list:
    """The values of ``key`` that about ``share`` of all rows or more have, by a
    frequent-items sketch of fixed size. There can be at most 1 / share of them."""
    found = rows.agg(F.expr(f"approx_top_k({key}, {MOST_HEAVY}, {TRACKED})").alias("top"), F.count(key).alias("n")).first()
    return [item for item, count in found["top"] or [] if item is not None and count >= share * found["n"]]


def skewed_join(rows: DataFrame, other: DataFrame, key: str, how: str = "inner", share: float = 0.002, parts: int = 64) -> DataFrame:
    """``rows`` joined with ``other`` on ``key`` (inner or left), with the rows of
    heavy keys dealt over ``parts`` groups.

    Only heavy keys are split: their few rows in ``other`` are repeated for each
    group. Which keys are split changes how evenly the work is spread, not the
    result. ``rows`` is read twice, so it should be a stored table.
    """
    if how not in ("inner", "left"):
        raise ValueError("rows of the other side are repeated, so only inner and left joins are right")
    heavy = heavy_keys(rows, key, share)
    if not heavy:
        return rows.join(other, key, how)
    is_heavy = F.coalesce(F.col(key).isin(heavy), F.lit(False))
    # From the row itself, so a task that is run again deals its rows as before.
    dealt = rows.withColumn("_part", F.when(is_heavy, F.pmod(F.xxhash64(*rows.columns), F.lit(parts))).otherwise(0))
    every = F.sequence(F.lit(0).cast("long"), F.when(is_heavy, parts - 1).otherwise(0).cast("long"))
    repeated = other.withColumn("_part", F.explode(every))
    return dealt.join(repeated, [key, "_part"], how).drop("_part")
