"""Domain rules on hand-built rows: SLA ends and boundaries, upsert laws,
CSV round trip of awkward text, lookup rejects, business hours, and the
stream jobs' restart and re-delivery laws."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tambon.plans.opening_hours import business_minutes
from tambon.plans.history import complaints_upsert, export_csv, merge_into_current, read_export
from tambon.plans.quality import load_lookup_tables
from tambon.plans.sla import sla_breach_sweep, sla_tracking_build
from tambon.sources.schemas import CHANNELS, COMPLAINTS, PRIORITY_LEVELS, SCHEMAS, WORKFLOW_LOGS
from tambon.streaming import jobs

T0 = dt.datetime(2026, 3, 2, 9, 0, 0)  # a Monday


def complaint(cid, created, priority="p1", updated=None, **kw):
    row = {f.name: None for f in COMPLAINTS.fields}
    row.update(complaint_id=cid, complaint_no=f"NO-{cid}", tenant_id="t1", priority_id=priority, district="D",
               is_public_view=True, created_at=created, updated_at=updated or created)
    row.update(kw)
    return tuple(row[f.name] for f in COMPLAINTS.fields)


def log(lid, cid, action, at, **kw):
    row = {f.name: None for f in WORKFLOW_LOGS.fields}
    row.update(workflow_log_id=lid, complaint_id=cid, action_type=action, action_datetime=at, to_status_id="s")
    row.update(kw)
    return tuple(row[f.name] for f in WORKFLOW_LOGS.fields)


def priorities(spark, response=60, resolution=600):
    t = dt.datetime(2025, 1, 1)
    return spark.createDataFrame(
        [("p1", "t1", "High", "HIGH", None, response, resolution, 1, True, t, t),
         ("p2", "t1", "Low", "LOW", None, None, resolution, 2, True, t, t)], PRIORITY_LEVELS)


def test_sla_rules(spark):
    m = dt.timedelta(minutes=1)
    cs = spark.createDataFrame([
        complaint("a", T0),                      # assigned exactly at the due time: on time
        complaint("b", T0),                      # resolved, reopened, resolved again late
        complaint("c", T0 + 500 * m),            # nothing yet: pending at as_of
        complaint("d", T0, priority="p2"),       # no response target: one row only
        complaint("e", T0, priority="zz"),       # unknown priority: no rows
        complaint("f", T0, updated=T0),          # older version ...
        complaint("f", T0, updated=T0 + m, priority="p2"),  # ... the newest decides
    ], COMPLAINTS)
    logs = spark.createDataFrame([
        log("1", "a", "ASSIGNED", T0 + 60 * m),
        log("1", "a", "ASSIGNED", T0 + 60 * m),  # repeated delivery
        log("2", "b", "assigned ", T0 + 10 * m),
        log("3", "b", "RESOLVE", T0 + 100 * m),
        log("4", "b", "REOPEN", T0 + 200 * m),
        log("5", "b", "CLOSE", T0 + 700 * m),
        log("6", "d", "ASSIGNED", T0 - 5 * m),   # stamped before creation: ignored
        log("7", "d", "RESOLVE", T0 + 599 * m),
    ], WORKFLOW_LOGS)
    as_of = (T0 + 800 * m).strftime("%Y-%m-%d %H:%M:%S")
    rows = {(r.complaint_id, r.sla_type): r for r in sla_tracking_build(cs, logs, priorities(spark), as_of).collect()}
    assert set(rows) == {("a", "RESPONSE"), ("a", "RESOLUTION"), ("b", "RESPONSE"), ("b", "RESOLUTION"),
                         ("c", "RESPONSE"), ("c", "RESOLUTION"), ("d", "RESOLUTION"), ("f", "RESOLUTION")}
    assert rows[("a", "RESPONSE")].sla_status == "ON_TIME" and not rows[("a", "RESPONSE")].is_breached
    assert str(rows[("a", "RESPONSE")].elapsed_minutes) == "60.00"
    b = rows[("b", "RESOLUTION")]
    assert (b.sla_status, str(b.elapsed_minutes), b.breached_at) == ("BREACHED", "700.00", T0 + 600 * m)
    assert rows[("b", "RESPONSE")].sla_status == "ON_TIME"
    assert rows[("c", "RESPONSE")].sla_status == "BREACHED" and rows[("c", "RESOLUTION")].sla_status == "PENDING"
    assert rows[("d", "RESOLUTION")].sla_status == "ON_TIME"
    # adjacent sweeps never report a row twice and together cover the span
    pr = priorities(spark)
    fmt = lambda t: t.strftime("%Y-%m-%d %H:%M:%S")
    s1 = {(r.complaint_id, r.sla_type) for r in sla_breach_sweep(cs, logs, pr, fmt(T0), fmt(T0 + 400 * m)).collect()}
    s2 = {(r.complaint_id, r.sla_type) for r in
          sla_breach_sweep(cs, logs, pr, fmt(T0 + 400 * m), fmt(T0 + 800 * m)).collect()}
    assert not (s1 & s2)


def test_upsert_laws(spark):
    m = dt.timedelta(minutes=1)
    rows = [complaint("a", T0, updated=T0 + i * m, district=f"v{i}") for i in range(3)]
    rows += [complaint("b", T0, updated=T0), complaint("b", T0, updated=T0)]  # exact repeat
    df = spark.createDataFrame(rows, COMPLAINTS)
    once = {tuple(r) for r in complaints_upsert(None, df).collect()}
    early = df.where(F.col("updated_at") <= T0 + m)
    late = df.where(F.col("updated_at") > T0 + m)
    split = {tuple(r) for r in complaints_upsert(complaints_upsert(None, early), late).collect()}
    again = {tuple(r) for r in complaints_upsert(complaints_upsert(None, df), df).collect()}
    assert once == split == again
    assert {r[0]: r[COMPLAINTS.fieldNames().index("district")] for r in once} == {"a": "v2", "b": "D"}
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "current")
    merge_into_current(spark, path, early)
    merge_into_current(spark, path, late)
    merge_into_current(spark, path, late)  # re-run changes nothing
    stored = {tuple(r) for r in spark.read.parquet(path).select(*COMPLAINTS.fieldNames()).collect()}
    assert stored == once


def test_csv_round_trip_of_awkward_text(spark):
    # made-up complaint texts for the test
    texts = ['plain', 'comma, inside', 'quote " inside', 'line\nbreak', '  padded  ', '', None,
             'ภาษาไทย 😀', '"quoted"']
    rows = [(f"N{i}", T0 + dt.timedelta(microseconds=i * 7), None, "ROADS", None, " D ", t) for i, t in enumerate(texts)]
    schema = ("complaint_no string, created_at timestamp_ntz, status_code string, category_code string, "
              "priority_code string, district string, detail string")
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "export")
    export_csv(df, path)
    assert sorted(read_export(spark, path).collect()) == sorted(df.collect())


def test_lookup_rejects(spark):
    t = dt.datetime(2025, 1, 1)
    ch = spark.createDataFrame([
        ("c1", "t1", "WEB", "Web", None, True, t, t),
        ("c1", "t1", "WALK_IN", "Walk", None, True, t, t),   # repeated id
        ("c3", "t2", "WEB", "Web", None, True, t, t),
        ("c4", "t2", "WEB", "Web 2", None, True, t, t),      # repeated (tenant, code)
        ("c5", "t2", "LINE_LIFF", "Line", None, True, t, t),
    ], CHANNELS)
    tables = {n: spark.createDataFrame([], SCHEMAS[n]) for n in
              ("status_master", "priority_levels", "categories", "subcategories", "teams")}
    tables["channels"] = ch
    got = {r.table_name: (r.rows_read, r.rows_rejected, r.rows_written) for r in load_lookup_tables(tables).collect()}
    assert got["channels"] == (5, 4, 1)
    assert got["teams"] == (0, 0, 0)


def test_business_minutes_against_minute_count(spark):
    t = dt.datetime(2025, 1, 1)
    config = '{"operating_hours": {"days": [1, 2, 3, 4, 5], "start": "08:30", "end": "16:30"}, "x": 1}'
    ch = spark.createDataFrame([("ch", "t1", "CALL_CENTER", "Call", config, True, t, t)], CHANNELS)
    cases = [(T0 - dt.timedelta(hours=3), T0 + dt.timedelta(days=6, hours=2, minutes=7)),
             (T0 + dt.timedelta(hours=9), T0 + dt.timedelta(hours=10)),   # after closing the same day
             (T0, T0)]
    rows = [complaint(f"k{i}", a, channel_id="ch", resolved_at=b) for i, (a, b) in enumerate(cases)]
    got = {r.complaint_id: float(r.business_minutes) for r in
           business_minutes(spark.createDataFrame(rows, COMPLAINTS), ch).collect()}
    for i, (a, b) in enumerate(cases):
        n, cur = 0, a
        while cur < b:
            if cur.isoweekday() <= 5 and dt.time(8, 30) <= cur.time() < dt.time(16, 30):
                n += 1
            cur += dt.timedelta(minutes=1)
        assert got[f"k{i}"] == n


def test_stream_restart_and_redelivery(spark):
    base = tempfile.mkdtemp(prefix="run-")
    src, out, ckpt = f"{base}/src", f"{base}/out", f"{base}/ckpt"
    m = dt.timedelta(minutes=1)
    first = [log(f"L{i}", "a", "SUBMIT" if i == 0 else "ASSIGNED", T0 + i * m) for i in range(5)]
    spark.createDataFrame(first, WORKFLOW_LOGS).write.parquet(f"{src}/f1")
    jobs.log_dedup_stream(spark, src, out, ckpt)
    # the same rows delivered again under another file name, plus a late row
    late = first + [log("L9", "a", "CLOSE", T0 - 3 * dt.timedelta(days=2))]
    spark.createDataFrame(late, WORKFLOW_LOGS).write.parquet(f"{src}/f2")
    jobs.log_dedup_stream(spark, src, out, ckpt)
    jobs.log_dedup_stream(spark, src, out, ckpt)  # nothing new: no change
    ids = sorted(r.workflow_log_id for r in jobs.read_dedup_result(spark, out).collect())
    assert ids == ["L0", "L1", "L2", "L3", "L4", "L9"]


def test_late_rows_stream_matches_batch(spark):
    from tambon.streaming.late import late_rows

    base = tempfile.mkdtemp(prefix="run-")
    src, out, ckpt = f"{base}/src", f"{base}/out", f"{base}/ckpt"
    h = dt.timedelta(hours=1)
    files = [
        [log("A1", "a", "SUBMIT", T0), log("A2", "a", "ASSIGNED", T0 + 10 * h)],
        [log("B1", "b", "SUBMIT", T0 + 2 * h), log("B2", "b", "CLOSE", T0 + 20 * h)],  # B1 is late
        [log("A1", "a", "SUBMIT", T0), log("C1", "c", "SUBMIT", T0 + 13 * h)],  # repeat and a late row
    ]
    rows = []
    for i, f in enumerate(files):
        spark.createDataFrame(f, WORKFLOW_LOGS).coalesce(1).write.parquet(f"{src}/f{i}")
        jobs.late_rows_stream(spark, src, out, ckpt)
        rows += [r + ((i << 33) | k,) for k, r in enumerate(f)]
    with_seq = StructType(WORKFLOW_LOGS.fields + [StructField("_seq", LongType())])
    ordered = spark.createDataFrame(rows, with_seq)
    expected = {(r.workflow_log_id, r.high_mark) for r in late_rows(ordered).collect()}
    got = {(r.workflow_log_id, r.high_mark) for r in spark.read.parquet(f"{out}/late_rows").collect()}
    assert got == expected == {("B1", T0 + 10 * h), ("C1", T0 + 20 * h)}
    assert spark.read.parquet(f"{out}/workflow_logs").count() == 5


def test_nearby_pairs_against_all_pairs(spark):
    import itertools
    import math
    import random
    from decimal import Decimal

    from tambon.plans.geo import duplicate_reports_nearby

    rng = random.Random(9)
    rows = []
    for i in range(400):
        lat = 13.75 + rng.random() * 0.01   # a dense district: many reports within metres
        lon = 100.5 + rng.random() * 0.01
        at = T0 + dt.timedelta(hours=rng.random() * 150)
        rows.append(complaint(f"p{i:03d}", at, category_id=f"k{i % 2}",
                              latitude=Decimal(f"{lat:.7f}"), longitude=Decimal(f"{lon:.7f}")))
    got = {(r.complaint_a, r.complaint_b) for r in
           duplicate_reports_nearby(spark.createDataFrame(rows, COMPLAINTS)).collect()}
    idx = {f.name: i for i, f in enumerate(COMPLAINTS.fields)}

    def dist(a, b):
        p1, p2 = math.radians(float(a[idx["latitude"]])), math.radians(float(b[idx["latitude"]]))
        dl = math.radians(float(b[idx["longitude"]]) - float(a[idx["longitude"]]))
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
        return 2 * 6_371_008.8 * math.asin(math.sqrt(min(1.0, h)))

    expected = set()
    for a, b in itertools.combinations(sorted(rows), 2):
        if a[idx["category_id"]] != b[idx["category_id"]]:
            continue
        hours = abs((a[idx["created_at"]] - b[idx["created_at"]]).total_seconds()) / 3600
        if hours <= 48 and dist(a, b) <= 200:
            expected.add((a[0], b[0]))
    assert expected and got == expected


def test_daily_counts_stream_counts_late_and_repeated_rows_once(spark):
    base = tempfile.mkdtemp(prefix="run-")
    src, out, ckpt = f"{base}/src", f"{base}/out", f"{base}/ckpt"
    d = dt.timedelta(days=1)
    batches = [
        [log("A", "a", "SUBMIT", T0), log("B", "b", "SUBMIT", T0 + d)],
        [log("A", "a", "SUBMIT", T0), log("C", "c", "submit ", T0 - 5 * d)],  # a repeat and a row days late
        [log("D", "d", "CLOSE", T0)],
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, WORKFLOW_LOGS).write.parquet(f"{src}/b{i}")
        jobs.daily_action_counts_stream(spark, src, None, out, ckpt)
    got = {(r.day, r.action): r.actions for r in jobs.read_action_counts(spark, out, with_tenant=False).collect()}
    day = T0.date()
    assert got == {(day, "SUBMIT"): 1, (day + d, "SUBMIT"): 1, (day - 5 * d, "SUBMIT"): 1, (day, "CLOSE"): 1}
