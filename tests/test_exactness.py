"""Values at the edges of rounding, patterns and caps."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tambon.functions.numeric import ratio_half_up
from tambon.functions.time import micros_as_minutes
from tambon.plans.access import admin_role_grants, tree_closure
from tambon.plans.documents import canonical_json
from tambon.plans.history import complaints_to_current_layout
from tambon.plans.quality import COLOR_PATTERN
from tambon.plans.reports import mask_contacts
from tambon.sources.schemas import COMPLAINTS


def test_ratios_are_rounded_once(spark):
    row = spark.range(1).select(
        ratio_half_up(F.lit(17_999_999), F.lit(3_600_000_000), 2, 10).alias("below"),
        ratio_half_up(F.lit(18_000_000), F.lit(3_600_000_000), 2, 10).alias("tie"),
        ratio_half_up(F.lit(-18_000_000), F.lit(3_600_000_000), 2, 10).alias("negative"),
        micros_as_minutes(F.lit(299_999)).alias("minutes"),
    ).first()
    assert tuple(row) == (Decimal("0.00"), Decimal("0.01"), Decimal("-0.01"), Decimal("0.00"))


def test_equal_json_numbers_have_equal_text(spark):
    texts = ["1e2", "100", "100.0", "1.5", '"100.0"', '{"b":[1e20,"1e2\\"1.0"],"a":-2.50e1}', "100000000000000000000", "1e-7", "-0.0"]
    rows = spark.createDataFrame([(t,) for t in texts], "j string").select(canonical_json(F.parse_json("j")).alias("c")).collect()
    assert [r.c for r in rows] == [
        "100", "100", "100", "1.5", '"100.0"', '{"a":-25,"b":[100000000000000000000,"1e2\\"1.0"]}', "100000000000000000000", "0.0000001", "0"]


def test_masked_text_holds_no_address(spark):
    """The addresses are made up for the test."""
    rows = spark.createDataFrame([("ask x@y.com@z.com now",), ("at @z.com",), ("a@b c",)], "t string")
    assert [r.m for r in rows.select(mask_contacts(F.col("t")).alias("m")).collect()] == ["ask [email] now", "at [email]", "a@b c"]


def test_colour_codes_end_where_the_text_ends(spark):
    rows = spark.createDataFrame([("#12ab3F",), ("#12ab3F\n",)], "c string")
    assert [r.ok for r in rows.select(F.col("c").rlike(COLOR_PATTERN).alias("ok")).collect()] == [True, False]


def test_deep_trees_keep_all_ancestors(spark):
    nodes = spark.createDataFrame([(n, n - 1 if n else None) for n in range(70)], "id int, parent int")
    assert tree_closure(nodes, "id", "parent").count() == 70 * 71 // 2


def test_old_titles_stay_whole(spark):
    old = spark.createDataFrame([], COMPLAINTS).drop("additional_detail", "location_deatails")
    row = spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in old.schema], F.lit("t" * 400).alias("title"))
    assert complaints_to_current_layout(row).first()["additional_detail"] == "t" * 400


def test_admin_grants_are_completed_once(spark):
    when = dt.datetime(2023, 1, 1)
    rows = [
        ("bb000001-1", "r1", "ADMIN", when),
        ("bb000001-1", "r1", "ADMIN", when),
        ("bb000001-2", None, None, None),
        ("bb000002-1", "r2", "OFFICER", when),
    ]
    schema = "permission_id string, role_id string, role_code string, created_at timestamp_ntz"
    grants = admin_role_grants(spark.createDataFrame(rows, schema))
    assert {(r.role_id, r.permission_id, r.is_new) for r in grants.collect()} == {
        ("r1", "bb000001-1", False), ("r1", "bb000001-2", True), ("r2", "bb000002-1", False)}
    codes = F.when(F.col("role_id") == "r1", "ADMIN").otherwise("OFFICER")
    again = admin_role_grants(grants.drop("is_new").withColumn("role_code", codes))
    assert again.count() == 3 and again.filter("is_new").count() == 0
