"""Lookup-table exports in CSV: quoted fields with doubled quotes, a bare
NULL for null, True/False booleans, JSON inside quoted cells and
timestamps with 0 to 6 fraction digits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SEED_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "NULL",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def seed_csv_scan(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a lookup export with its declared schema; a malformed row fails
    the read instead of turning into nulls."""
    return spark.read.options(**SEED_CSV_OPTIONS).schema(schema).csv(path)
