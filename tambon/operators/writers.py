"""Idempotent writes of partitioned result tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tambon.session import scratch_path


def in_partitions(rows: DataFrame, part_col: str) -> Column:
    """The condition that ``part_col`` has one of its values in ``rows``, as
    literals, so that a scan opens only those partitions. Callers touch few
    partitions; their values are all that comes to the driver."""
    values = [r[0] for r in rows.select(part_col).distinct().collect()]
    known = F.col(part_col).isin([v for v in values if v is not None])
    return known | F.col(part_col).isNull() if None in values else known


def write_partitions(df: DataFrame, path: str, part_col: str) -> None:
    """Replace only the partitions of ``path`` that ``df`` holds (dynamic
    partition overwrite), e.g. the summary dates a run recomputed; the other
    dates stay untouched and a re-run of the same dates changes nothing."""
    spread = df.hint("rebalance", part_col)  # few files a partition, and large partitions over several tasks
    spread.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part_col).parquet(path)


def store_by_date(rows: DataFrame, name: str, date_col: str, table: str | None = None,
                  days: tuple[str, str] | None = None) -> DataFrame:
    """Store ``rows`` by ``date_col`` in the parquet table at ``table`` (a new
    one in the checkpoint folder by default) and return the whole table.

    ``days`` (first, last) restricts the run to those dates. Dates that the
    run does not compute keep their rows; a repeated run changes nothing.
    """
    table = table or scratch_path(rows.sparkSession, name)
    chosen = rows if days is None else rows.where(F.col(date_col).between(*(F.lit(d).cast("date") for d in days)))
    write_partitions(chosen, table, date_col)
    return rows.sparkSession.read.schema(rows.schema).parquet(table).select(*rows.columns)
