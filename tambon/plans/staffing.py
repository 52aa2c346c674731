"""Who and what a complaint belongs to: officers who can no longer work on it,
departments of the teams, its number and the file that stands for it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tambon.operators.ranking import group_row_number
from tambon.plans.common import CURRENT_COMPLAINTS_SQL, OPEN_CODES, current_complaints
from tambon.sources.tables import Tables

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def full_name(first: str = "first_name", last: str = "last_name") -> Column:
    """First and last name joined by a space, blank parts left out; null if both are."""
    parts = [F.nullif(F.trim(F.col(c)), F.lit("")) for c in (first, last)]
    return F.nullif(F.concat_ws(" ", *parts), F.lit(""))


def stale_assignments(complaints: DataFrame, statuses: DataFrame, users: DataFrame) -> DataFrame:
    """Open complaints whose assigned officer is unknown, inactive, of another
    tenant or not active in the assigned team, with the first such reason."""
    is_open = statuses.where(F.col("status_code").isin(*OPEN_CODES)).select(F.col("status_id").alias("current_status_id"))
    work = current_complaints(complaints).where("assigned_user_id is not null").join(is_open, "current_status_id", "left_semi")
    officers = users.dropDuplicates(["user_id"]).select(
        F.col("user_id").alias("assigned_user_id"), F.struct("tenant_id", "is_active", "teams", full_name().alias("name")).alias("u"))
    in_team = F.exists(F.col("u.teams"), lambda t: (t["team_id"] == F.col("assigned_team_id")) & t["is_active"])
    reason = (
        F.when(F.col("u").isNull(), "UNKNOWN_USER")
        .when(~F.col("u.is_active"), "INACTIVE_USER")
        .when(F.col("u.tenant_id") != F.col("tenant_id"), "OTHER_TENANT")
        .when(F.col("assigned_team_id").isNotNull() & ~F.coalesce(in_team, F.lit(False)), "NOT_IN_TEAM")
    )
    judged = work.select("complaint_id", "tenant_id", "assigned_team_id", "assigned_user_id").join(officers, "assigned_user_id", "left")
    return judged.withColumn("reason", reason).where("reason is not null").select(
        "complaint_id", "tenant_id", "assigned_team_id", "assigned_user_id", F.col("u.name").alias("officer_name"), "reason")


def run_stale_assignments(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return stale_assignments(t.complaints, t.status_master, t.users)


STALE_ASSIGNMENTS_SQL = "WITH " + CURRENT_COMPLAINTS_SQL + """,
u AS (SELECT DISTINCT ON (user_id) *, nullif(concat_ws(' ', nullif(trim(first_name), ''), nullif(trim(last_name), '')), '') AS name FROM users),
x AS (SELECT c.complaint_id, c.tenant_id, c.assigned_team_id, c.assigned_user_id, u.name AS officer_name,
             CASE WHEN u.user_id IS NULL THEN 'UNKNOWN_USER' WHEN NOT u.is_active THEN 'INACTIVE_USER'
                  WHEN u.tenant_id <> c.tenant_id THEN 'OTHER_TENANT'
                  WHEN c.assigned_team_id IS NOT NULL AND coalesce(len(list_filter(u.teams,
                       lambda t: t.team_id = c.assigned_team_id AND t.is_active)), 0) = 0 THEN 'NOT_IN_TEAM' END AS reason
      FROM cur c LEFT JOIN u ON u.user_id = c.assigned_user_id
      WHERE c.assigned_user_id IS NOT NULL AND c.current_status_id IN
            (SELECT status_id FROM status_master WHERE status_code IN ('PENDING', 'IN_PROGRESS', 'PAUSED')))
SELECT * FROM x WHERE reason IS NOT NULL"""


def _code_words(code: str) -> Column:
    """Distinct words of a code such as `TEAM_ENV`, without the first, which names the kind."""
    pieces = F.transform(F.split(F.translate(code, UPPER, LOWER), "[-_]"), lambda w: F.trim(w))
    words = F.filter(pieces, lambda w: w != "")
    return F.coalesce(F.array_distinct(F.slice(words, 2, F.greatest(F.size(words), F.lit(1)))), F.array().cast("array<string>"))


def team_department_mapping_check(teams: DataFrame, departments: DataFrame) -> DataFrame:
    """Whether each team points at a department whose code has all words of its own.

    Departments that hold all words of a team are found by joining on single
    words and counting, so no team is compared with every department.
    """
    t = teams.dropDuplicates(["team_id"]).select("team_id", "tenant_id", "team_code", "department_id", _code_words("team_code").alias("words"))
    d = departments.dropDuplicates(["department_id"]).select("department_id", "tenant_id", "department_code", _code_words("department_code").alias("words"))
    sought = t.select("team_id", "tenant_id", F.size("words").alias("n"), F.explode("words").alias("word"))
    offered = d.select("tenant_id", F.col("department_id").alias("found"), "department_code", F.explode("words").alias("word"))
    shared = sought.join(offered, ["tenant_id", "word"]).groupBy("team_id", "n", "found", "department_code").agg(F.count("*").alias("hits"))
    matching = shared.where("hits = n").groupBy("team_id").agg(
        F.array_sort(F.collect_set("department_code")).alias("matching_codes"), F.collect_set("found").alias("matching"))
    own = d.select("department_id", "tenant_id", "department_code", F.lit(True).alias("exists"))
    status = (
        F.when(F.size("words") == 0, "NO_CODE")
        .when(F.col("exists").isNull(), "NO_DEPARTMENT")
        .when(F.array_contains("matching", F.col("department_id")), "MATCH")
        .when(F.col("matching").isNotNull(), "MISPLACED")
        .otherwise("NO_COUNTERPART")
    )
    return t.join(own, ["department_id", "tenant_id"], "left").join(matching, "team_id", "left").select(
        "team_id", "tenant_id", "team_code", "department_code",
        F.coalesce("matching_codes", F.array().cast("array<string>")).alias("matching_codes"), status.alias("status"))


def run_team_department_mapping_check(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return team_department_mapping_check(t.teams, t.departments)


def complaint_numbers(complaints: DataFrame) -> DataFrame:
    """A number for each complaint that runs within its creation date over all
    tenants. A day of any size is numbered by many tasks."""
    days = current_complaints(complaints).select("complaint_id", "created_at", F.to_date("created_at").alias("day"))
    running = group_row_number(days, ["day"], ["created_at", "complaint_id"])
    digits = F.col("_rn").cast("string")
    padded = F.lpad(digits, 6, "0")
    return running.select("complaint_id", F.concat(
        F.date_format("day", "yyyyMMdd"), F.lit("-"), F.when(F.length(digits) > 6, digits).otherwise(padded)).alias("number"))


def run_complaint_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    return complaint_numbers(Tables(spark, base_dir).complaints)


COMPLAINT_NUMBERS_SQL = "WITH " + CURRENT_COMPLAINTS_SQL + """
SELECT complaint_id, strftime(created_at, '%Y%m%d') || '-' || printf('%06d',
       row_number() OVER (PARTITION BY CAST(created_at AS DATE) ORDER BY created_at, complaint_id)) AS number FROM cur"""


def complaint_primary_file(records: DataFrame) -> DataFrame:
    """The file that stands for each complaint: the earliest of those marked as
    primary, or of all files if none is; with how many there are of both."""
    files = records.groupBy("complaint_id").agg(F.array_distinct(F.flatten(F.collect_list("files"))).alias("files"))
    own = files.select("complaint_id", F.filter("files", lambda f: f["file_id"].isNotNull()).alias("files")).where(F.size("files") > 0)

    def rank(f: Column) -> Column:
        return F.struct(
            (~F.coalesce(f["is_primary"], F.lit(False))).alias("other"), f["created_at"].isNull().alias("undated"),
            f["created_at"].alias("created_at"), f["file_id"].alias("file_id"), f["mime_type"].alias("mime_type"))

    chosen = F.array_min(F.transform("files", rank))
    return own.select(
        "complaint_id", chosen["file_id"].alias("primary_file_id"), chosen["mime_type"].alias("mime_type"), F.size("files").cast("long").alias("file_count"),
        F.size(F.filter("files", lambda f: f["is_primary"])).cast("long").alias("primary_count"))


def run_complaint_primary_file(spark: SparkSession, base_dir: str) -> DataFrame:
    return complaint_primary_file(Tables(spark, base_dir).complaint_records)


COMPLAINT_PRIMARY_FILE_SQL = """
WITH f AS (SELECT DISTINCT complaint_id, unnest(files) AS f FROM complaint_records),
r AS (SELECT complaint_id, f, coalesce(f.is_primary, false) AS main FROM f WHERE f.file_id IS NOT NULL)
SELECT complaint_id, first(f.file_id ORDER BY main DESC, f.created_at NULLS LAST, f.file_id) AS primary_file_id,
       first(f.mime_type ORDER BY main DESC, f.created_at NULLS LAST, f.file_id) AS mime_type,
       count(*) AS file_count, count(*) FILTER (main) AS primary_count
FROM r GROUP BY complaint_id"""
