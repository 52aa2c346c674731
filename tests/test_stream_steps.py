"""Steps of the stream jobs. All rows are made up."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from tambon.plans.sla import with_ends
from tambon.session import scratch_path
from tambon.sources.schemas import WORKFLOW_LOGS
from tambon.streaming.jobs import daily_action_counts_stream, read_action_counts, upsert_by_key


@pytest.fixture
def counted(spark):
    """300 rows of 10 days in 6 tasks, and how often a row was computed."""
    seen = spark.sparkContext.accumulator(0)

    def day(n):
        seen.add(1)
        return n % 10

    rows = spark.range(0, 300, 1, 6).select(F.col("id").cast("string"), F.udf(day, "int")("id").alias("day"))
    return rows, seen


def test_upserted_rows_are_computed_once(spark, counted):
    rows, seen = counted
    path = scratch_path(spark, "upsert-test")
    for _ in range(2):
        seen.value = 0
        upsert_by_key(spark, rows, path, "id")
        assert seen.value == 300
    assert spark.read.parquet(path).count() == 300


def log_rows(spark, rows):
    """Workflow log rows of (id, complaint, action, time); the other columns are null."""
    made = spark.createDataFrame(rows, "workflow_log_id string, complaint_id string, action_type string, at string")
    made = made.withColumn("action_datetime", F.col("at").cast("timestamp_ntz"))
    return made.select(*[F.col(f.name) if f.name in made.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in WORKFLOW_LOGS])


def test_action_counts_keep_only_what_they_count(spark, tmp_path):
    src, out, ckpt = (str(tmp_path / name) for name in ("src", "out", "ckpt"))
    runs = [
        [("a", "c1", " submit", "2026-01-01 08:00:00"), ("a", "c1", " submit", "2026-01-01 08:00:00"), ("b", "c1", "CLOSE", "2026-01-02 08:00:00")],
        [("a", "c1", " submit", "2026-01-01 08:00:00"), ("d", "c2", "SUBMIT", "2026-01-01 09:00:00")],
    ]
    for k, rows in enumerate(runs):
        log_rows(spark, rows).write.parquet(f"{src}/{k}")
        daily_action_counts_stream(spark, src, None, out, ckpt)
    found = read_action_counts(spark, out, with_tenant=False).collect()
    assert sorted((str(r.day), r.action, r.actions) for r in found) == [("2026-01-01", "SUBMIT", 2), ("2026-01-02", "CLOSE", 1)]
    assert set(spark.read.parquet(f"{out}/action_ledger").columns) == {"workflow_log_id", "action", "day"}


def test_ends_shuffle_the_log_once(spark):
    close = ("b", "c1", "close ", "2026-01-02 08:00:00")
    logs = log_rows(spark, [("a", "c1", "ASSIGNED", "2026-01-01 08:00:00"), close, close, ("e", "c1", "CLOSE", "2026-03-01 08:00:00")])
    current = spark.sql("SELECT 'c1' AS complaint_id, TIMESTAMP_NTZ '2026-01-01 00:00:00' AS created_at")
    ends = with_ends(current, logs, "2026-02-01 00:00:00")
    assert [(str(r.response_end), str(r.resolution_end)) for r in ends.collect()] == [("2026-01-01 08:00:00", "2026-01-02 08:00:00")]
    plan = with_ends(current, logs, "2026-02-01 00:00:00")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(") <= 2  # one of the log, one of the complaints
