"""Jobs that store their rows: repeated runs, chosen dates, sweeps, access
grants, key checks and the order of several feed files. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tambon.plans import access, history, quality, sla, summaries
from tambon.session import scratch_path
from tambon.sources.schemas import COMPLAINTS, PRIORITY_LEVELS, WORKFLOW_LOGS
from tambon.streaming import jobs
from tambon.streaming.late import file_order, late_rows

from comparison import rows_of


def made(spark, schema, rows):
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def test_summary_run_twice_and_for_one_day(spark, small_dir):
    table = scratch_path(spark, "summary-test")
    first = rows_of(summaries.run_category_summary(spark, small_dir, table))
    assert rows_of(summaries.run_category_summary(spark, small_dir, table)) == first
    day = str(summaries.run_category_summary(spark, small_dir, table).agg(F.min("summary_date")).first()[0])
    assert rows_of(summaries.run_category_summary(spark, small_dir, table, (day, day))) == first
    alone = summaries.run_category_summary(spark, small_dir, None, (day, day))
    assert {str(r.summary_date) for r in alone.collect()} == {day}


def test_upsert_twice_gives_the_same_table(spark, small_dir):
    table = scratch_path(spark, "upsert-test")
    first = rows_of(history.run_complaints_upsert(spark, small_dir, table))
    assert rows_of(history.run_complaints_upsert(spark, small_dir, table)) == first


def test_sweep_marks_only_its_rows(spark, small_dir):
    before, after, table = "2026-03-01 00:00:00", "2026-03-05 00:00:00", scratch_path(spark, "sweep-test")
    old = {(r.complaint_id, r.sla_type): r for r in sla.run_sla_tracking_build(spark, small_dir, before, table).collect()}
    found = {(r.complaint_id, r.sla_type) for r in sla.run_sla_breach_sweep(spark, small_dir, before, after, table).collect()}
    new = {(r.complaint_id, r.sla_type): r for r in spark.read.parquet(table).drop("start_month").collect()}
    assert found and new.keys() == old.keys()
    for key, row in new.items():
        if key in found:
            assert row.is_breached and row.sla_status == "BREACHED" and row.breached_at == row.due_time
        else:
            assert row == old[key]


def test_file_order_over_files_of_unequal_size(spark):
    base = scratch_path(spark, "file-order-test")
    start = dt.datetime(2026, 1, 1)
    many = [(f"b{k}", start + dt.timedelta(days=9, minutes=k)) for k in range(500)]
    spark.createDataFrame([("a", start)], "workflow_log_id string, action_datetime timestamp_ntz").coalesce(1).write.parquet(f"{base}/1")
    spark.createDataFrame(many, "workflow_log_id string, action_datetime timestamp_ntz").coalesce(1).write.parquet(f"{base}/2")
    assert late_rows(file_order(spark.read.parquet(f"{base}/1", f"{base}/2"))).count() == 0


def test_key_checks_report_each_break_once(spark, small_dir):
    tables = quality._tables(spark, small_dir)
    team = tables["teams"].limit(1).withColumn("parent_team_id", F.lit("nobody"))
    tables["teams"] = tables["teams"].unionByName(team.withColumn("team_id", F.lit("new")).withColumn("team_code", F.lit(None).cast("string")))
    orphans = quality.fk_orphans(tables).where("child_table = 'teams'").collect()
    assert [(r.fk_column, r.child_id, r.missing_value) for r in orphans] == [("parent_team_id", "new", "nobody")]
    tables["teams"] = tables["teams"].unionByName(tables["teams"].where("team_id = 'new'"))
    repeated = quality.unique_key_violations(tables).where("table_name = 'teams'").collect()
    assert [(r.key_columns, r.key_value, r.occurrences) for r in repeated] == [("team_id", "new", 2)]


@pytest.fixture(scope="module")
def grants(spark):
    return spark.createDataFrame([("a", "x"), ("a", "y"), ("b", "x")], "role_id string, permission_code string")


def test_permission_reports(spark, grants):
    rows = {r.role_id: r for r in access.permission_report(grants, ["x", "y"]).collect()}
    assert (rows["a"].x, rows["a"].y, rows["a"].shared, rows["a"].lacks) == (True, True, ["x"], [])
    assert (rows["b"].x, rows["b"].y, rows["b"].shared, rows["b"].lacks) == (True, False, ["x"], ["y"])
    users = spark.createDataFrame([("u", "a"), ("u", "b"), ("v", "b")], "user_id string, role_id string")
    assert rows_of(access.effective_permissions(users, grants)) == [("u", "a", "x"), ("u", "a", "y"), ("u", "b", "x"), ("v", "b", "x")]
    assert rows_of(access.separation_of_duty_conflicts(grants, [("x", "y")])) == [("a", "x", "y")]


def test_visibility(spark):
    teams = spark.createDataFrame(
        [("top", "t", None, None), ("low", "t", "top", None), ("other", "t", None, None), ("far", "z", None, None)],
        "team_id string, tenant_id string, parent_team_id string, department_id string")
    members = spark.createDataFrame([("boss", "top"), ("clerk", "low")], "user_id string, team_id string")
    at = dt.datetime(2026, 1, 1)
    complaints = made(spark, COMPLAINTS, [
        {"complaint_id": name, "tenant_id": tenant, "assigned_team_id": team, "is_public_view": public, "updated_at": at}
        for name, tenant, team, public in [
            ("of top", "t", "top", False), ("of low", "t", "low", False), ("of other", "t", "other", False),
            ("public", "t", None, True), ("elsewhere", "z", "far", True)]])
    seen = access.visibility_grants(teams, members)

    def ids(user):
        return {r.complaint_id for r in access.visible_complaints(complaints, seen, user).collect()}

    assert ids("boss") == {"of top", "of low", "public"}
    assert ids("clerk") == {"of low", "public"}
    counted = access.row_level_visibility(complaints, teams, members).groupBy("user_id").agg(F.sum("complaints"))
    assert rows_of(counted) == [("boss", 3), ("clerk", 2)]
