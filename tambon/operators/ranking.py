"""Row numbers inside groups that may be huge, without a per-group window.

``Window.partitionBy(group).orderBy(...)`` sends a whole group to one
task. Here the rows are sorted globally instead (a range-partitioned sort
splits a large group over many tasks), each row gets its read position
(``monotonically_increasing_id`` right after the sort: split index in the
high bits, position inside the split below), and the group-local number
is rebuilt from two small tables: the rows each split holds per group and
their first position. Only those per-(split, group) summaries are
broadcast; their size is bounded by splits x groups, never by rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tambon.session import materialize


def group_row_number(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                     name: str = "_rn") -> DataFrame:
    """Add ``name`` = 1-based position of each row inside its group in
    ``order_cols`` order (which must make rows unique within a group), and
    ``_n`` = the group's size."""
    keys = list(group_cols)
    ordered = df.sort(*keys, *order_cols).select(
        "*", F.spark_partition_id().alias("_split"), F.monotonically_increasing_id().alias("_pos")
    )
    # positions are fixed once written; both branches below read the same rows
    ordered = materialize(ordered, "group-row-number")
    per_split = ordered.groupBy("_split", *keys).agg(F.count("*").alias("_c"), F.min("_pos").alias("_first"))
    before = Window.partitionBy(*keys).orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    per_split = per_split.select(
        "_split", *keys, "_first",
        F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_offset"),
        F.sum("_c").over(whole).alias("_n"),
    )
    out = ordered.join(F.broadcast(per_split), ["_split", *keys])
    rn = F.col("_offset") + (F.col("_pos") - F.col("_first")) + 1
    return out.withColumn(name, rn.cast("long")).drop("_split", "_pos", "_first", "_offset")


def ntile_of(rn: F.Column, n: F.Column, buckets: int) -> F.Column:
    """ntile(buckets) from a 1-based row number and the group size: the
    first n % buckets tiles hold one row more."""
    base = F.floor(n / buckets)
    extra = n % buckets
    big = extra * (base + 1)
    return F.when(base == 0, rn).when(rn <= big, F.floor((rn - 1) / (base + 1)) + 1).otherwise(
        extra + F.floor((rn - big - 1) / base) + 1
    ).cast("int")
