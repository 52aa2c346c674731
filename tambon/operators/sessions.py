"""Gap-based sessionisation that stays parallel when one key is hot.

A plain window ``lag(ts) over (partition by key order by ts)`` sends all
rows of a key to one task. Here time is cut into buckets: the gap test
and the running session number are computed inside (key, bucket)
partitions, and only the small per-(key, bucket) summaries (first and
last time, number of session starts) go through a window over a key's
buckets to carry state across bucket edges. A hot key is thereby spread
over as many tasks as it has busy buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def gap_sessions(
    df: DataFrame,
    key: str,
    ts: str,
    gap_seconds: int,
    bucket_seconds: int = 3600,
    tiebreak: str | None = None,
) -> DataFrame:
    """Add ``session_no`` (1-based per key, in time order): a new session
    starts at a key's first row and whenever the time since the key's
    previous row exceeds ``gap_seconds`` (exactly the gap continues).

    ``tiebreak`` orders rows with equal times deterministically.
    """
    us = F.unix_micros(F.col(ts).cast("timestamp"))
    b_us = bucket_seconds * 1_000_000
    gap_us = gap_seconds * 1_000_000
    order = [F.col("_us")] + ([F.col(tiebreak)] if tiebreak else [])
    x = df.withColumn("_us", us).withColumn("_bucket", F.floor(F.col("_us") / b_us))

    inner = Window.partitionBy(key, "_bucket").orderBy(*order)
    x = x.withColumn("_prev", F.lag("_us").over(inner))

    # last time of the previous non-empty bucket of the same key
    edges = x.groupBy(key, "_bucket").agg(F.max("_us").alias("_last"))
    by_bucket = Window.partitionBy(key).orderBy("_bucket")
    edges = edges.withColumn("_prev_last", F.lag("_last").over(by_bucket)).select(key, "_bucket", "_prev_last")
    x = x.join(edges, [key, "_bucket"])

    prev = F.coalesce(F.col("_prev"), F.col("_prev_last"))
    x = x.withColumn("_start", (prev.isNull() | (F.col("_us") - prev > gap_us)).cast("int"))

    # session starts before each bucket, carried along the key's buckets
    starts = x.groupBy(key, "_bucket").agg(F.sum("_start").alias("_n"))
    cum = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.withColumn("_offset", F.coalesce(F.sum("_n").over(cum), F.lit(0))).select(key, "_bucket", "_offset")
    x = x.join(starts, [key, "_bucket"])
    running = F.sum("_start").over(inner.rowsBetween(Window.unboundedPreceding, 0))
    x = x.withColumn("session_no", (F.col("_offset") + running).cast("long"))
    return x.drop("_us", "_bucket", "_prev", "_prev_last", "_start", "_offset")
