"""Seed CSV scans, deterministic keys, the update stamp and partition
rewrites, on small rows built here."""

from __future__ import annotations

import datetime as dt
import os
import tempfile


from tambon.functions.keys import uuid_key
from tambon.operators.writers import write_partitions
from tambon.plans.history import touch_updated_at
from tambon.sources.schemas import CHANNELS
from tambon.sources.seed_csv import seed_csv_scan


def test_seed_csv_scan_reads_export_conventions(spark):
    # made-up rows in the export's format: bare NULL, True/False, JSON with doubled quotes
    text = (
        '"channel_id","tenant_id","channel_code","channel_name","config","is_active","created_at","updated_at"\n'
        '"c1","t1","WEB","เว็บไซต์","{""a"": [1, 2], ""s"": ""x, y""}",True,"2026-01-08 10:03:19.43157",'
        '"2026-01-08 10:03:19"\n'
        '"c2","t1","WALK_IN","Counter",NULL,False,"2026-01-08 10:03:19.1","2026-01-08 10:03:19.123456"\n'
    )
    folder = tempfile.mkdtemp(prefix="run-")
    with open(os.path.join(folder, "channels.csv"), "w", encoding="utf-8") as f:
        f.write(text)
    rows = {r.channel_id: r for r in seed_csv_scan(spark, folder, CHANNELS).collect()}
    assert rows["c1"].config == '{"a": [1, 2], "s": "x, y"}'
    assert rows["c1"].is_active is True and rows["c2"].is_active is False
    assert rows["c2"].config is None
    assert rows["c1"].created_at == dt.datetime(2026, 1, 8, 10, 3, 19, 431570)
    assert rows["c2"].updated_at == dt.datetime(2026, 1, 8, 10, 3, 19, 123456)


def test_uuid_key_is_stable_and_separates_null(spark):
    df = spark.createDataFrame([("t1", "2026-01-01"), ("t1", None), ("t1", ""), ("t1", "2026-01-01")], "a string, b string")
    ids = [r[0] for r in df.select(uuid_key("a", "b")).collect()]
    assert ids[0] == ids[3] and len({ids[0], ids[1], ids[2]}) == 3
    assert all(len(i) == 36 and i.count("-") == 4 for i in ids)


def test_touch_updated_at_only_on_change(spark):
    t0 = dt.datetime(2026, 1, 1)
    old = spark.createDataFrame([("a", "x", t0), ("b", None, t0)], "k string, v string, updated_at timestamp_ntz")
    new = spark.createDataFrame([("a", "x", t0), ("b", "y", t0), ("c", "z", t0)], "k string, v string, updated_at timestamp_ntz")
    got = {r.k: r.updated_at for r in touch_updated_at(old, new, "k", "2026-02-01 00:00:00").collect()}
    assert got == {"a": t0, "b": dt.datetime(2026, 2, 1), "c": dt.datetime(2026, 2, 1)}


def test_write_partitions_replaces_only_given_dates(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "summary")
    d1, d2 = dt.date(2026, 1, 1), dt.date(2026, 1, 2)
    write_partitions(spark.createDataFrame([("t", d1, 1), ("t", d2, 2)], "tenant_id string, summary_date date, n int"),
                     path, "summary_date")
    write_partitions(spark.createDataFrame([("t", d2, 5)], "tenant_id string, summary_date date, n int"),
                     path, "summary_date")
    write_partitions(spark.createDataFrame([("t", d2, 5)], "tenant_id string, summary_date date, n int"),
                     path, "summary_date")
    got = sorted((r.summary_date, r.n) for r in spark.read.parquet(path).collect())
    assert got == [(d1, 1), (d2, 5)]


def test_hooks_run_user_code_per_batch_and_group(spark):
    import pandas as pd

    from tambon.operators.hooks import group_apply_hook, score_batch_hook

    df = spark.createDataFrame([(f"c{i}", "t1" if i % 2 else "t2", i) for i in range(50)], "id string, t string, v int")

    def scorer(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"id": pdf["id"], "score": pdf["v"] * 2.0})

    scored = {r.id: r.score for r in score_batch_hook(df.repartition(4), scorer, "id string, score double").collect()}
    assert scored == {f"c{i}": i * 2.0 for i in range(50)}

    def rule(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"t": [pdf["t"].iloc[0]], "top": [int(pdf["v"].max())], "rows": [len(pdf)]})

    got = {r.t: (r.top, r.rows) for r in group_apply_hook(df, ["t"], rule, "t string, top int, rows long").collect()}
    assert got == {"t1": (49, 25), "t2": (48, 25)}


def test_writers_round_trip(spark, small_dir):
    from tambon.plans import quality, text, workflow
    from tambon.sources.schemas import LOOKUP_TABLES
    from tambon.sources.tables import Tables

    t = Tables(spark, small_dir)
    out = tempfile.mkdtemp(prefix="run-")
    valid, bad = workflow.workflow_log_ingest(t.workflow_logs, t.complaints)
    workflow.write_ingested(valid, bad, out)
    workflow.write_ingested(valid, bad, out)  # a re-run adds nothing
    assert spark.read.parquet(f"{out}/workflow_logs").count() == valid.count()
    assert (spark.read.parquet(f"{out}/workflow_logs").count()
            + spark.read.parquet(f"{out}/workflow_logs_quarantine").count()
            == t.workflow_logs.select("workflow_log_id").distinct().count())
    index = text.inverted_index(t.complaints)
    text.write_inverted_index(index, f"{out}/index", buckets=8)
    assert spark.read.parquet(f"{out}/index").drop("term_bucket").count() == index.count()
    lookups = {n: t[n] for n in LOOKUP_TABLES}
    quality.publish_lookup_tables(lookups, f"{out}/lookups")
    assert spark.read.parquet(f"{out}/lookups/teams").count() == t.teams.count()
    names = ("complaints", "workflow_logs", "complaint_feedback", "ai_analysis", "audit_logs")
    tables = {n: t[n] for n in names}
    quality.write_purged(tables, f"{out}/purged")
    report = {r.table_name: r.rows_after for r in quality.retention_purge(tables).collect()}
    for n in names:
        assert spark.read.parquet(f"{out}/purged/{n}").count() == report[n]


def test_checkpoint_folder_comes_from_the_session(spark):
    from tambon.session import checkpoint_dir, materialize

    folder = checkpoint_dir(spark)
    named = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    assert folder == (named or spark.sparkContext.getCheckpointDir())
    df = materialize(spark.range(10), "probe")
    assert df.count() == 10
    assert all(folder.replace("file:", "") in f for f in df.inputFiles())
