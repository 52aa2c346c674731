"""Late arrivals: rows whose event time is more than an allowed delay
behind the highest event time that arrived before them.

Arrival order is the order rows were read (``arrival_order``). The running
high mark is a prefix maximum, computed without funnelling the feed
through one task: each input split gets its own maximum, the small table
of split maxima gets a prefix maximum, and within a split a window over
that split alone adds its running maximum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tambon.functions.time import minutes_between


def arrival_order(df: DataFrame, name: str = "_seq") -> DataFrame:
    """Number rows in read order (input split, then position in it)."""
    return df.withColumn(name, F.monotonically_increasing_id())


def file_order(scan: DataFrame, name: str = "_seq") -> DataFrame:
    """Number the rows of a scan of parquet files by file name and then by
    their place in the file. Spark reads large files first, so its read order
    is not that of several files. A stretch of a million rows is one split."""
    rows = scan.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    # one row per file: the window over all of them is small
    files = rows.select("_file").distinct().withColumn("_n", F.row_number().over(Window.orderBy("_file")))
    split = F.col("_n").cast("long") * (1 << 14) + F.shiftright("_row", 20)
    number = F.shiftleft(split, 33) + F.col("_row") % (1 << 20)
    return rows.join(files, "_file").withColumn(name, number).drop("_file", "_row", "_n")


def late_rows(
    df: DataFrame, delay_hours: float = 6.0, id_col: str = "workflow_log_id", ts: str = "action_datetime",
    seq: str = "_seq", initial_high=None,
) -> DataFrame:
    """Rows (first arrival per id) later than ``delay_hours`` behind the
    high mark of the rows that arrived before them, with the high mark and
    the lateness in minutes. ``df`` must carry the arrival order in ``seq``;
    ``initial_high`` is the high mark of everything that arrived earlier
    (for a stream, the previous micro-batches)."""
    first = df.withColumn("_r", F.row_number().over(Window.partitionBy(id_col).orderBy(seq))).where("_r = 1")
    first = first.withColumn("_split", F.shiftright(F.col(seq), 33))
    split_max = first.groupBy("_split").agg(F.max(ts).alias("_m"))
    # one row per input split: the prefix window is small
    before = Window.orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    split_max = split_max.withColumn("_prev", F.max("_m").over(before)).select("_split", "_prev")
    inside = Window.partitionBy("_split").orderBy(seq).rowsBetween(Window.unboundedPreceding, -1)
    x = first.withColumn("_run", F.max(ts).over(inside)).join(F.broadcast(split_max), "_split")
    high = F.greatest(F.col("_run"), F.col("_prev"), F.lit(initial_high).cast("timestamp_ntz"))
    x = x.withColumn("high_mark", high)
    late = x.where(F.col(ts) < F.timestamp_add("MICROSECOND", F.lit(int(-delay_hours * 3_600_000_000)), F.col("high_mark")))
    return late.select(id_col, ts, "high_mark", minutes_between(ts, "high_mark", 12, 2).alias("lateness_minutes"))
