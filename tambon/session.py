"""Spark session settings the jobs rely on.

All timestamps in the complaint tables are local city time without a zone,
so the session time zone is pinned to UTC: casts between zoned and zone-free
timestamps then never shift a value.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job expects; a cluster deployment may add more.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "tambon",
    shuffle_partitions: int = 8,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    A cluster names it in ``spark.checkpoint.dir``; that setting is always
    used when present. Only when it is unset (a local test session) is a new
    scratch folder created and registered.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="tambon-ckpt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the checkpoint folder for one run's outputs."""
    base = checkpoint_dir(spark)
    # unique per call so re-runs never collide with earlier outputs
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")


@contextmanager
def shuffle_files_removed(spark: SparkSession):
    """Within the block, Spark deletes a query's shuffle files when it ends, so
    a job of many written steps needs the disk of its largest step only."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def materialize(df, name: str):
    """Write ``df`` once as parquet under the checkpoint folder and read it
    back: the result is computed a single time, later branches read the
    files, and the lineage is cut (a lost executor does not replay the
    upstream plan)."""
    path = scratch_path(df.sparkSession, name)
    with shuffle_files_removed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
