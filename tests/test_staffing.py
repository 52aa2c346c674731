"""Opening hours, team codes, names and skewed joins on rows made up here."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tambon.operators.skew import heavy_keys, skewed_join
from tambon.plans import opening_hours, staffing

CONFIGS = {
    "object": ({"operating_hours": {"days": [5, 1, 1, 9], "end": "16:30", "start": "08:30"}}, {(d, "08:30", "16:30") for d in (1, 5)}),
    "text": ({"operating_hours": "08:00-20:00", "operating_days": "Mon-Sun"}, {(d, "08:00", "20:00") for d in range(1, 8)}),
    "lunch": ({"lunch_break": "12:00-13:00", "operating_hours": "8:30-16:30", "operating_days": "Fri"}, {(5, "08:30", "12:00"), (5, "13:00", "16:30")}),
    "past sunday": ({"operating_hours": "00:00-24:00", "operating_days": "Sat - Monday"}, {(d, "00:00", "24:00") for d in (6, 7, 1)}),
    "lunch at the start": ({"lunch_break": "07:00-09:00", "operating_hours": {"start": "08:00", "end": "10:00", "days": [2]}}, {(2, "09:00", "10:00")}),
    "lunch outside": ({"lunch_break": "20:00-21:00", "operating_hours": "08:00-10:00", "operating_days": "Tue"}, {(2, "08:00", "10:00")}),
    "lunch all day": ({"lunch_break": "07:00-21:00", "operating_hours": "08:00-10:00", "operating_days": "Tue"}, set()),
    "bad lunch": ({"lunch_break": "noon", "operating_hours": "08:00-10:00", "operating_days": "Tue"}, {(2, "08:00", "10:00")}),
    "no days": ({"operating_hours": "08:00-10:00"}, set()),
    "bad day": ({"operating_hours": "08:00-10:00", "operating_days": "Mon-Xyz"}, set()),
    "bad hours": ({"operating_hours": "8 to 10", "operating_days": "Mon"}, set()),
    "closed": ({"operating_hours": "10:00-10:00", "operating_days": "Mon"}, set()),
    "no hours": ({"operating_days": "Mon-Fri"}, set()),
}


def test_opening_hours_in_both_forms(spark):
    rows = [(name, "t", "WEB", json.dumps(config)) for name, (config, _) in CONFIGS.items()]
    rows += [("null", "t", "WEB", None), ("broken", "t", "WEB", "{"), rows[0]]
    found = opening_hours.channel_opening_hours(spark.createDataFrame(rows, "channel_id string, tenant_id string, channel_code string, config string")).collect()
    by_channel = {name: {(r.weekday, r.opens_at, r.closes_at) for r in found if r.channel_id == name} for name, *_ in rows}
    assert by_channel == {name: expected for name, (_, expected) in CONFIGS.items()} | {"null": set(), "broken": set()}
    assert len(found) == sum(len(expected) for _, expected in CONFIGS.values())


def test_teams_and_departments_by_the_words_of_their_codes(spark):
    departments = spark.createDataFrame(
        [("env", "t", "DEPT_HEALTH_ENV"), ("road", "t", "dept-road"), ("far", "z", "DEPT_ROAD"), ("blank", "t", None), ("plain", "t", "DEPT")],
        "department_id string, tenant_id string, department_code string")
    teams = [
        ("1", "t", "TEAM_ENV", "env", "DEPT_HEALTH_ENV", ["DEPT_HEALTH_ENV"], "MATCH"),
        ("2", "t", "Team- Road ", "env", "DEPT_HEALTH_ENV", ["dept-road"], "MISPLACED"),
        ("3", "t", "TEAM_ENV_ROAD", "road", "dept-road", [], "NO_COUNTERPART"),
        ("4", "t", "TEAM", "road", "dept-road", [], "NO_CODE"),
        ("5", "t", None, None, None, [], "NO_CODE"),
        ("6", "t", "TEAM_ROAD", "far", None, ["dept-road"], "NO_DEPARTMENT"),
        ("7", "t", "__TEAM__ENV_ENV", "blank", None, ["DEPT_HEALTH_ENV"], "MISPLACED"),
    ]
    given = spark.createDataFrame([t[:4] for t in teams], "team_id string, tenant_id string, team_code string, department_id string")
    found = {tuple(r[:1]) + tuple(r[3:]) for r in staffing.team_department_mapping_check(given, departments).withColumn(
        "matching_codes", F.concat_ws(",", "matching_codes")).collect()}
    assert found == {(t[0], t[4], ",".join(t[5]), t[6]) for t in teams}


def test_names_without_blank_parts(spark):
    rows = [(" Ann ", "Lee"), ("Ann", None), ("", " Lee"), (" ", None), (None, None)]
    names = [r[0] for r in spark.createDataFrame(rows, "first_name string, last_name string").coalesce(1).select(staffing.full_name()).collect()]
    assert names == ["Ann Lee", "Ann", "Lee", None, None]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skewed_join_equals_a_plain_one_and_spreads_heavy_keys(spark, how):
    """Half of all rows have one key, a few have none, some keys have no partner."""
    rows = spark.range(4000).selectExpr("id", "case when id % 2 = 0 then 'hot' when id % 101 = 1 then null else concat('k', id % 700) end k")
    other = spark.range(600).selectExpr("concat('k', id) k", "id v").union(spark.createDataFrame([("hot", -1), ("hot", -2), (None, -3)], "k string, v long"))
    assert heavy_keys(rows, "k", 0.01) == ["hot"]
    joined = skewed_join(rows, other, "k", how, share=0.01, parts=16)
    plain = rows.join(other, "k", how)
    assert joined.columns == plain.columns
    assert joined.exceptAll(plain).isEmpty() and plain.exceptAll(joined).isEmpty()
    with pytest.raises(ValueError, match="inner and left"):
        skewed_join(rows, other, "k", "full")
