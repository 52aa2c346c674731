"""Parquet scans of the complaint-system tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tambon.sources.schemas import SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    """Location of one table under a data folder (``<dir>/<name>.parquet``)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one table. Known tables are read with their declared schema so
    filters and column pruning reach the parquet reader unchanged."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, d).complaints``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)
