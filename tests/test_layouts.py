"""Rows of earlier layouts, changes of a table's columns, accounts of one person
and the forecast, on rows made up here and on the small tables."""

from __future__ import annotations

import datetime as dt

import duckdb
from pyspark.sql import functions as F

from tambon.plans import accounts, forecast, history, tenant_export
from tambon.sources.tables import Tables

from comparison import duck, sql_rows


def test_schema_drift_names_every_kind_of_change(spark, tmp_path):
    table = str(tmp_path / "table")
    first = spark.range(4).select("id", F.lit("a").alias("gone"), F.lit(1).alias("n"), F.lit(1).alias("same"))
    second = spark.range(4).select(F.when(F.col("id") > 0, F.col("id")).alias("id"), F.lit(1.5).alias("n"), F.lit(1).alias("same"), F.lit("b").alias("new"))
    first.write.parquet(f"{table}/day=1")
    second.write.parquet(f"{table}/day=2")
    second.write.parquet(f"{table}/day=3")
    second.drop("new").coalesce(1).write.mode("append").parquet(f"{table}/day=3")
    rows = history.schema_drift_report(spark, table).collect()
    found = {(r.from_path[-1], r.to_path[-1], r.column_name, r.change, r.old_value, r.new_value) for r in rows}
    assert len(rows) == len(found) and found == {
        ("1", "2", "id", "NULLABILITY", "false", "true"),
        ("1", "2", "gone", "DROPPED", "string", None),
        ("1", "2", "n", "RETYPED", "int32", "double"),
        ("1", "2", "new", "ADDED", None, "string"),
        ("2", "3", "new", "NULLABILITY", "false", "true"),
    }


def test_service_level_rows_of_the_earlier_layout(spark, small_dir):
    complaints = Tables(spark, small_dir).complaints
    known = complaints.first()
    t = dt.datetime(2026, 1, 1)
    rows = [(known.complaint_id, "RESPONSE", 30, 7, None, False), (known.complaint_id, "RESOLUTION", 60, None, 90, True),
            ("unknown", "RESPONSE", 30, None, None, None), ("unknown", "RESOLUTION", 30, None, None, True)]
    old = spark.createDataFrame(rows, "complaint_id string, sla_type string, target_minutes long, response_time_minutes int, resolution_time_minutes int, is_breached boolean")
    old = old.withColumns({"sla_name": F.lit("HIGH"), "start_time": F.lit(t), "due_time": F.lit(t), "breached_at": F.lit(None).cast("timestamp_ntz")})
    got = {(r.complaint_id, r.sla_type): (r.tenant_id, r.elapsed_minutes, r.is_breached, r.sla_status) for r in history.sla_to_current_layout(old, complaints).collect()}
    assert got == {
        (known.complaint_id, "RESPONSE"): (known.tenant_id, 7, False, "ON_TIME"),
        (known.complaint_id, "RESOLUTION"): (known.tenant_id, 90, True, "BREACHED"),
        ("unknown", "RESPONSE"): (None, None, False, "PENDING"),
        ("unknown", "RESOLUTION"): (None, None, True, "BREACHED"),
    }


def test_accounts_are_grouped_over_other_accounts(spark):
    """Made-up contacts: 1, 2 and 3 hang together by a number and a mail address."""
    rows = [("1", "t", "+66 812345678", None, "a"), ("2", "t", "081-234-5678", " Jo@x.org ", "b"), ("3", "t", None, "jO@X.org", "c"),
            ("4", "u", "0812345678", "jo@x.org", "a"), ("5", "t", "-", " ", ""), ("6", "t", "", "", None)]
    users = spark.createDataFrame(rows, "user_id string, tenant_id string, phone_number string, email string, line_user_id string")
    got = {r.user_id: (r.group_id, r.group_size) for r in accounts.same_person_accounts(users).collect()}
    assert got == {"1": ("1", 3), "2": ("1", 3), "3": ("1", 3), "4": ("4", 1), "5": ("5", 1), "6": ("6", 1)}
    assert accounts.same_person_accounts(users.limit(0)).count() == 0


def test_forecast_is_no_worse_than_weekday_means_and_sees_no_later_rows(spark, mid_dir):
    complaints = Tables(spark, mid_dir).complaints
    rows = forecast.complaint_volume_forecast(complaints).collect()
    columns, plain = sql_rows(duck(mid_dir), forecast.WEEKDAY_MEAN_FORECAST_SQL)
    assert columns == ["tenant_id", "forecast_date", "predicted_count", "actual_count"]
    assert {(r.tenant_id, r.forecast_date, r.actual_count) for r in rows} == {(a, b, d) for a, b, _, d in plain} and len(rows) == len(plain)
    assert sum(abs(r.predicted_count - r.actual_count) for r in rows) <= 1.05 * sum(abs(c - d) for *_, c, d in plain)
    earlier = complaints.join(complaints.where("created_at >= '2026-06-01'").select("complaint_id"), "complaint_id", "left_anti")
    again = {(r.tenant_id, r.forecast_date): r.predicted_count for r in forecast.complaint_volume_forecast(earlier).collect()}
    assert again == {(r.tenant_id, r.forecast_date): r.predicted_count for r in rows}


def test_exported_rows_keep_their_values(spark, small_dir, tmp_path):
    counts = {r.table_name: r.rows_exported for r in tenant_export.export_tenant(spark, small_dir, str(tmp_path)).collect()}
    assert counts["complaints"] > 0 and set(counts) == set(tenant_export.EXPORTED_TABLES)
    for name, column in {"complaints": "detail", "complaint_records": "CAST(embedding AS VARCHAR)", "audit_logs": "new_values"}.items():
        written, source = (
            {r[0] for r in duckdb.sql(f"SELECT {column} FROM read_parquet('{path}')").fetchall()}
            for path in (f"{tmp_path}/{name}.parquet/*.parquet", f"{small_dir}/{name}.parquet"))
        assert written and written <= source
