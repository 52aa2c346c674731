"""Keyed de-duplication: one row per natural key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_desc: Sequence[str | Column]
) -> DataFrame:
    """Keep the first row per key by the given descending order.

    ``order_desc`` lists columns or sort expressions; plain names sort
    descending. Add a unique column last so the pick is deterministic.
    The plan is one hash shuffle on the keys and a sort inside each key
    group; keys here are entity ids, so groups stay small.
    """
    order = [F.col(c).desc() if isinstance(c, str) else c for c in order_desc]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def distinct_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key, for tables whose repeats are identical copies.

    ``dropDuplicates`` aggregates map-side first, so repeated deliveries
    are collapsed before the shuffle.
    """
    return df.dropDuplicates(list(keys))


def newest_version(df: DataFrame, key: str, version_col: str) -> DataFrame:
    """Current state of a change extract: the row with the greatest version
    per key. Rows equal in (key, version) are identical copies, so which of
    them survives does not matter."""
    return latest_per_key(df, [key], [version_col])
