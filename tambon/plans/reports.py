"""Operational reports over the current complaints: status and channel
mixes, roll-ups and cubes, district and team views, dashboards and feeds.

All of them are grouped aggregations or ranked lists over the current
complaint rows joined to small lookup tables. Aggregations are partial
before their shuffle; top-n lists use a window group limit so each task
ships at most n rows per group, whatever a tenant's share of the data.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tambon.functions.time import month_start, ts_lit
from tambon.plans.common import (
    CURRENT_COMPLAINTS_SQL,
    EXTRACT_TIME,
    OPEN_CODES,
    current_complaints,
    long_count,
    trimmed_district,
    with_code,
)
from tambon.sources.tables import Tables


def _status(df: DataFrame, statuses: DataFrame) -> DataFrame:
    return with_code(df, statuses, "current_status_id", "status_id", {"status_code": "status_code"})


def status_breakdown(complaints: DataFrame, statuses: DataFrame) -> DataFrame:
    """Current complaints per tenant and status in display order, statuses
    without complaints included with 0."""
    counts = (
        current_complaints(complaints)
        .where(F.col("current_status_id").isNotNull())
        .groupBy("tenant_id", F.col("current_status_id").alias("status_id"))
        .agg(F.count("*").alias("complaints"))
    )
    return (
        statuses.select("tenant_id", "status_id", "status_code", "display_order")
        .join(counts, ["tenant_id", "status_id"], "left")
        .select(
            "tenant_id", "status_id", "status_code", "display_order",
            F.coalesce("complaints", F.lit(0)).cast("long").alias("complaints"),
        )
        .orderBy("tenant_id", F.asc_nulls_last("display_order"), "status_id")
    )


def run_status_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return status_breakdown(t.complaints, t.status_master)


STATUS_BREAKDOWN_SQL = "WITH " + CURRENT_COMPLAINTS_SQL + """
SELECT s.tenant_id, s.status_id, s.status_code, s.display_order,
       CAST((SELECT count(*) FROM cur c WHERE c.tenant_id = s.tenant_id AND c.current_status_id = s.status_id)
            AS BIGINT) AS complaints
FROM status_master s"""


def channel_mix_pivot(complaints: DataFrame, channels: DataFrame) -> DataFrame:
    """Monthly complaints per tenant with one column per channel code."""
    cur = current_complaints(complaints).select("tenant_id", "created_at", "channel_id")
    cur = with_code(cur, channels, "channel_id", "channel_id", {"channel_code": "code"})
    code = F.col("code")
    return cur.groupBy("tenant_id", month_start("created_at").alias("month")).agg(
        long_count(code == "LINE_LIFF").alias("line_liff"),
        long_count(code == "WEB").alias("web"),
        long_count(code == "CALL_CENTER").alias("call_center"),
        long_count(code == "WALK_IN").alias("walk_in"),
        long_count(code.isNull()).alias("no_channel"),
        F.count("*").alias("total"),
    )


def run_channel_mix_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return channel_mix_pivot(t.complaints, t.channels)


CHANNEL_MIX_PIVOT_SQL = "WITH " + CURRENT_COMPLAINTS_SQL + """
SELECT c.tenant_id, CAST(date_trunc('month', c.created_at) AS DATE) AS month,
       count(*) FILTER (WHERE h.channel_code = 'LINE_LIFF') AS line_liff,
       count(*) FILTER (WHERE h.channel_code = 'WEB') AS web,
       count(*) FILTER (WHERE h.channel_code = 'CALL_CENTER') AS call_center,
       count(*) FILTER (WHERE h.channel_code = 'WALK_IN') AS walk_in,
       count(*) FILTER (WHERE h.channel_code IS NULL) AS no_channel,
       count(*) AS total
FROM cur c LEFT JOIN channels h ON c.channel_id = h.channel_id
GROUP BY 1, 2"""


def distinct_reporters(complaints: DataFrame, logs: DataFrame) -> DataFrame:
    """Distinct reporting citizens and distinct acting staff per tenant and
    month of the complaints created that month."""
    cur = current_complaints(complaints).select("complaint_id", "tenant_id", "user_id", "created_at")
    rep = cur.groupBy("tenant_id", month_start("created_at").alias("month")).agg(
        F.count_distinct("user_id").alias("reporters")
    )
    acts = (
        logs.select("workflow_log_id", "complaint_id", "action_by", "action_datetime")
        .dropDuplicates(["workflow_log_id"])
        .where(F.col("action_by").isNotNull())
        .join(cur.select("complaint_id", "tenant_id"), "complaint_id")
        .groupBy("tenant_id", month_start("action_datetime").alias("month"))
        .agg(F.count_distinct("action_by").alias("actors"))
    )
    return rep.join(acts, ["tenant_id", "month"], "left").select(
        "tenant_id", "month", "reporters", F.coalesce("actors", F.lit(0)).cast("long").alias("actors")
    )


def run_distinct_reporters(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return distinct_reporters(t.complaints, t.workflow_logs)


DISTINCT_REPORTERS_SQL = "WITH " + CURRENT_COMPLAINTS_SQL + """,
lg AS (SELECT DISTINCT ON (workflow_log_id) * FROM workflow_logs),
r AS (SELECT tenant_id, CAST(date_trunc('month', created_at) AS DATE) AS month, count(DISTINCT user_id) AS reporters
      FROM cur GROUP BY 1, 2),
a AS (SELECT c.tenant_id, CAST(date_trunc('month', l.action_datetime) AS DATE) AS month,
             count(DISTINCT l.action_by) AS actors
      FROM lg l JOIN cur c ON l.complaint_id = c.complaint_id GROUP BY 1, 2)
SELECT r.tenant_id, r.month, r.reporters, coalesce(a.actors, 0) AS actors
FROM r LEFT JOIN a ON r.tenant_id = a.tenant_id AND r.month = a.month"""


def _coded(complaints: DataFrame, categories=None, subcategories=None, statuses=None,
           priorities=None, channels=None) -> DataFrame:
    cur = current_complaints(complaints)
    if categories is not None:
        cur = with_code(cur, categories, "category_id", "category_id", {"category_code": "category_code"})
    if subcategories is not None:
        cur = with_code(cur, subcategories, "subcategory_id", "subcategory_id", {"subcategory_code": "subcategory_code"})
    if statuses is not None:
        cur = _status(cur, statuses)
    if priorities is not None:
        cur = with_code(cur, priorities, "priority_id", "priority_id", {"priority_code": "priority_code"})
    if channels is not None:
        cur = with_code(cur, channels, "channel_id", "channel_id", {"channel_code": "channel_code"})
    return cur


def category_rollup(complaints: DataFrame, categories: DataFrame, subcategories: DataFrame) -> DataFrame:
    """Totals rolled up tenant > category > subcategory, with subtotal rows
    and a grand total; ``level`` tells the depth of each row."""
    cur = _coded(complaints, categories=categories, subcategories=subcategories)
    agg = cur.rollup("tenant_id", "category_code", "subcategory_code").agg(
        F.count("*").alias("complaints"), F.grouping_id().alias("_g")
    )
    return agg.select(
        (F.lit(3) - F.bit_count("_g")).cast("int").alias("level"),
        "tenant_id", "category_code", "subcategory_code", "complaints",
    )


def run_category_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return category_rollup(t.complaints, t.categories, t.subcategories)


CATEGORY_ROLLUP_SQL = "WITH " + CURRENT_COMPLAINTS_SQL + """
SELECT CAST(3 - bit_count(CAST(grouping(c.tenant_id, k.category_code, s.subcategory_code) AS INTEGER)) AS INTEGER) AS level,
       c.tenant_id, k.category_code, s.subcategory_code, count(*) AS complaints
FROM cur c
LEFT JOIN categories k ON c.category_id = k.category_id
LEFT JOIN subcategories s ON c.subcategory_id = s.subcategory_id
GROUP BY ROLLUP (c.tenant_id, k.category_code, s.subcategory_code)"""


def status_priority_channel_cube(
    complaints: DataFrame, statuses: DataFrame, priorities: DataFrame, channels: DataFrame
) -> DataFrame:
    """Full cube of current complaints over status, priority and channel
    codes ('UNKNOWN' for a null or unknown id), with the open share."""
    cur = _coded(complaints, statuses=statuses, priorities=priorities, channels=channels)
    is_open = F.coalesce(F.col("status_code").isin(*OPEN_CODES), F.lit(False))
    cur = cur.select(
        F.coalesce("status_code", F.lit("UNKNOWN")).alias("status_code"),
        F.coalesce("priority_code", F.lit("UNKNOWN")).alias("priority_code"),
        F.coalesce("channel_code", F.lit("UNKNOWN")).alias("channel_code"),
        is_open.alias("_open"),
    )
    agg = cur.cube("status_code", "priority_code", "channel_code").agg(
        F.grouping_id().cast("int").alias("grouping_id"),
        F.count("*").alias("complaints"),
        F.avg(F.col("_open").cast("double")).alias("open_share"),
    )
    return agg.select("grouping_id", "status_code", "priority_code", "channel_code", "complaints", "open_share")


def run_status_priority_channel_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return status_priority_channel_cube(t.complaints, t.status_master, t.priority_levels, t.channels)


STATUS_PRIORITY_CHANNEL_CUBE_SQL = "WITH " + CURRENT_COMPLAINTS_SQL + """,
x AS (
    SELECT coalesce(s.status_code, 'UNKNOWN') AS status_code, coalesce(p.priority_code, 'UNKNOWN') AS priority_code,
           coalesce(h.channel_code, 'UNKNOWN') AS channel_code,
           coalesce(s.status_code IN ('PENDING', 'IN_PROGRESS', 'PAUSED'), false) AS is_open
    FROM cur c
    LEFT JOIN status_master s ON c.current_status_id = s.status_id
    LEFT JOIN priority_levels p ON c.priority_id = p.priority_id
    LEFT JOIN channels h ON c.channel_id = h.channel_id
)
SELECT CAST(grouping(status_code, priority_code, channel_code) AS INTEGER) AS grouping_id,
       status_code, priority_code, channel_code, count(*) AS complaints,
       avg(CASE WHEN is_open THEN 1.0 ELSE 0.0 END) AS open_share
FROM x GROUP BY CUBE (status_code, priority_code, channel_code)"""


def tenant_category_grouping_sets(complaints: DataFrame, categories: DataFrame) -> DataFrame:
    """Totals for three chosen margins only: (tenant, month), (tenant,
    category) and (category)."""
    cur = _coded(complaints, categories=categories).select(
        "tenant_id",
        month_start("created_at").alias("month"),
        F.coalesce("category_code", F.lit("UNKNOWN")).alias("category_code"),
        "resolved_at",
    )
    agg = cur.groupingSets(
        [["tenant_id", "month"], ["tenant_id", "category_code"], ["category_code"]],
        "tenant_id", "month", "category_code",
    ).agg(
        F.grouping_id().alias("_g"),
        F.count("*").alias("complaints"),
        F.count("resolved_at").alias("resolved"),
    )
    set_name = (
        F.when(F.col("_g") == 1, "tenant_month").when(F.col("_g") == 2, "tenant_category").otherwise("category")
    )
    return agg.select(set_name.alias("set_name"), "tenant_id", "month", "category_code", "complaints", "resolved")


def run_tenant_category_grouping_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return tenant_category_grouping_sets(t.complaints, t.categories)


TENANT_CATEGORY_GROUPING_SETS_SQL = "WITH " + CURRENT_COMPLAINTS_SQL + """,
x AS (
    SELECT c.tenant_id, CAST(date_trunc('month', c.created_at) AS DATE) AS month,
           coalesce(k.category_code, 'UNKNOWN') AS category_code, c.resolved_at
    FROM cur c LEFT JOIN categories k ON c.category_id = k.category_id
)
SELECT 'tenant_month' AS set_name, tenant_id, month, CAST(NULL AS VARCHAR) AS category_code,
       count(*) AS complaints, count(resolved_at) AS resolved FROM x GROUP BY 2, 3
UNION ALL
SELECT 'tenant_category', tenant_id, NULL, category_code, count(*), count(resolved_at) FROM x GROUP BY 2, 4
UNION ALL
SELECT 'category', NULL, NULL, category_code, count(*), count(resolved_at) FROM x GROUP BY 4"""


def busy_districts(
    complaints: DataFrame,
    start: str = "2026-01-01 00:00:00",
    end: str = "2026-07-01 00:00:00",
    min_count: int = 50,
) -> DataFrame:
    """Districts per tenant with at least ``min_count`` complaints created
    in [start, end)."""
    cur = current_complaints(complaints).where(
        (F.col("created_at") >= ts_lit(start)) & (F.col("created_at") < ts_lit(end))
    )
    return (
        cur.groupBy("tenant_id", trimmed_district().alias("district"))
        .agg(
            F.count("*").alias("complaints"),
            F.min("created_at").alias("first_created"),
            F.max("created_at").alias("last_created"),
        )
        .where(F.col("complaints") >= min_count)
    )


def run_busy_districts(spark: SparkSession, base_dir: str) -> DataFrame:
    return busy_districts(Tables(spark, base_dir).complaints)


BUSY_DISTRICTS_SQL = "WITH " + CURRENT_COMPLAINTS_SQL + """
SELECT tenant_id, regexp_replace(district, '^\\s+|\\s+$', '', 'g') AS district, count(*) AS complaints,
       min(created_at) AS first_created, max(created_at) AS last_created
FROM cur
WHERE created_at >= TIMESTAMP '2026-01-01 00:00:00' AND created_at < TIMESTAMP '2026-07-01 00:00:00'
GROUP BY 1, 2 HAVING count(*) >= 50"""


def team_workload(
    complaints: DataFrame, teams: DataFrame, statuses: DataFrame, as_of: str = EXTRACT_TIME
) -> DataFrame:
    """Open and overdue complaints per active team (team row) and per team
    officer, at ``as_of``; active teams without complaints show zeros."""
    now = ts_lit(as_of)
    cur = _status(current_complaints(complaints).where(F.col("created_at") < now), statuses)
    open_ = cur.where(F.col("status_code").isin(*OPEN_CODES)).select(
        F.col("assigned_team_id").alias("team_id"),
        "assigned_user_id",
        (F.col("due_date").isNotNull() & (F.col("due_date") < now)).alias("_overdue"),
    )
    active = teams.where("is_active").select("team_id", "tenant_id")
    open_ = open_.join(active.select("team_id"), "team_id", "left_semi")
    per_user = (
        open_.where(F.col("assigned_user_id").isNotNull())
        .groupBy("team_id", "assigned_user_id")
        .agg(F.count("*").alias("open_cases"), long_count(F.col("_overdue")).alias("overdue_cases"))
    )
    per_team = open_.groupBy("team_id").agg(
        F.count("*").alias("open_cases"), long_count(F.col("_overdue")).alias("overdue_cases")
    )
    team_rows = active.join(per_team, "team_id", "left").select(
        "tenant_id", "team_id", F.lit(None).cast("string").alias("assigned_user_id"),
        F.coalesce("open_cases", F.lit(0)).cast("long").alias("open_cases"),
        F.coalesce("overdue_cases", F.lit(0)).cast("long").alias("overdue_cases"),
    )
    user_rows = per_user.join(active, "team_id").select(
        "tenant_id", "team_id", "assigned_user_id", "open_cases", "overdue_cases"
    )
    return team_rows.unionByName(user_rows)


def run_team_workload(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return team_workload(t.complaints, t.teams, t.status_master)


TEAM_WORKLOAD_SQL = "WITH " + CURRENT_COMPLAINTS_SQL + """,
o AS (
    SELECT c.assigned_team_id AS team_id, c.assigned_user_id,
           c.due_date IS NOT NULL AND c.due_date < TIMESTAMP '2026-07-01 00:00:00' AS overdue
    FROM cur c JOIN status_master s ON c.current_status_id = s.status_id
    WHERE c.created_at < TIMESTAMP '2026-07-01 00:00:00' AND s.status_code IN ('PENDING', 'IN_PROGRESS', 'PAUSED')
),
t AS (SELECT team_id, tenant_id FROM teams WHERE is_active)
SELECT t.tenant_id, t.team_id, CAST(NULL AS VARCHAR) AS assigned_user_id,
       count(o.team_id) AS open_cases, count(*) FILTER (WHERE o.overdue) AS overdue_cases
FROM t LEFT JOIN o ON t.team_id = o.team_id GROUP BY 1, 2
UNION ALL
SELECT t.tenant_id, t.team_id, o.assigned_user_id, count(*), count(*) FILTER (WHERE o.overdue)
FROM t JOIN o ON t.team_id = o.team_id WHERE o.assigned_user_id IS NOT NULL GROUP BY 1, 2, 3"""


def ageing_buckets(complaints: DataFrame, statuses: DataFrame, as_of: str = EXTRACT_TIME) -> DataFrame:
    """Open complaints per tenant by age band and overdue band at ``as_of``."""
    now = ts_lit(as_of)
    cur = _status(current_complaints(complaints).where(F.col("created_at") < now), statuses)
    cur = cur.where(F.col("status_code").isin(*OPEN_CODES))
    day_us = 86_400_000_000
    age = F.floor(F.timestamp_diff("MICROSECOND", F.col("created_at"), now) / day_us)
    over = F.floor(F.timestamp_diff("MICROSECOND", F.col("due_date"), now) / day_us)
    age_band = (
        F.when(age < 2, "0-1").when(age < 7, "2-6").when(age < 30, "7-29").when(age < 90, "30-89").otherwise("90+")
    )
    overdue_band = (
        F.when(F.col("due_date").isNull(), "no_due")
        .when(F.col("due_date") >= now, "not_due")
        .when(over < 7, "0-6")
        .when(over < 30, "7-29")
        .otherwise("30+")
    )
    return cur.groupBy("tenant_id", age_band.alias("age_band"), overdue_band.alias("overdue_band")).agg(
        F.count("*").alias("open_cases")
    )


def run_ageing_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return ageing_buckets(t.complaints, t.status_master)


AGEING_BUCKETS_SQL = "WITH " + CURRENT_COMPLAINTS_SQL + """,
o AS (
    SELECT c.tenant_id, c.due_date,
           floor((epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(c.created_at)) / 86400000000.0) AS age,
           floor((epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(c.due_date)) / 86400000000.0) AS over
    FROM cur c JOIN status_master s ON c.current_status_id = s.status_id
    WHERE c.created_at < TIMESTAMP '2026-07-01 00:00:00' AND s.status_code IN ('PENDING', 'IN_PROGRESS', 'PAUSED')
)
SELECT tenant_id,
       CASE WHEN age < 2 THEN '0-1' WHEN age < 7 THEN '2-6' WHEN age < 30 THEN '7-29'
            WHEN age < 90 THEN '30-89' ELSE '90+' END AS age_band,
       CASE WHEN due_date IS NULL THEN 'no_due' WHEN due_date >= TIMESTAMP '2026-07-01 00:00:00' THEN 'not_due'
            WHEN over < 7 THEN '0-6' WHEN over < 30 THEN '7-29' ELSE '30+' END AS overdue_band,
       count(*) AS open_cases
FROM o GROUP BY 1, 2, 3"""


def top_category_by_district(complaints: DataFrame, categories: DataFrame) -> DataFrame:
    """Most frequent category per (tenant, district), ties to the smallest
    code. Counts are aggregated before the ranking window, so the window
    sees one row per (tenant, district, category)."""
    cur = current_complaints(complaints).select("tenant_id", "district", "category_id")
    cur = cur.join(categories.select("category_id", "category_code"), "category_id")
    per = cur.groupBy("tenant_id", trimmed_district().alias("district"), "category_code").agg(
        F.count("*").alias("n")
    )
    w = Window.partitionBy("tenant_id", "district")
    ranked = per.withColumn("_r", F.row_number().over(w.orderBy(F.desc("n"), "category_code"))).withColumn(
        "district_total", F.sum("n").over(w)
    )
    return ranked.where("_r = 1").select(
        "tenant_id", "district", F.col("category_code").alias("top_category_code"),
        F.col("n").alias("top_count"), F.col("district_total").cast("long").alias("district_total"),
    )


def run_top_category_by_district(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return top_category_by_district(t.complaints, t.categories)


TOP_CATEGORY_BY_DISTRICT_SQL = "WITH " + CURRENT_COMPLAINTS_SQL + """,
p AS (
    SELECT c.tenant_id, regexp_replace(c.district, '^\\s+|\\s+$', '', 'g') AS district, k.category_code, count(*) AS n
    FROM cur c JOIN categories k ON c.category_id = k.category_id GROUP BY 1, 2, 3
)
SELECT tenant_id, district, category_code AS top_category_code, n AS top_count, CAST(tot AS BIGINT) AS district_total
FROM (SELECT *, row_number() OVER (PARTITION BY tenant_id, district ORDER BY n DESC, category_code) AS r,
             sum(n) OVER (PARTITION BY tenant_id, district) AS tot FROM p)
WHERE r = 1"""


def complaint_star_view(
    complaints: DataFrame, channels: DataFrame, categories: DataFrame, subcategories: DataFrame,
    priorities: DataFrame, statuses: DataFrame, teams: DataFrame,
) -> DataFrame:
    """Current complaints with every lookup code and name resolved; a null
    or unknown id gives nulls and never drops the complaint."""
    cur = current_complaints(complaints)
    cur = with_code(cur, channels, "channel_id", "channel_id", {"channel_code": "channel_code"})
    cur = with_code(cur, categories, "category_id", "category_id",
                    {"category_code": "category_code", "category_name": "category_name"})
    cur = with_code(cur, subcategories, "subcategory_id", "subcategory_id", {"subcategory_code": "subcategory_code"})
    cur = with_code(cur, priorities, "priority_id", "priority_id", {"priority_code": "priority_code"})
    cur = with_code(cur, statuses, "current_status_id", "status_id", {"status_code": "status_code", "is_final": "is_final"})
    cur = with_code(cur, teams, "assigned_team_id", "team_id", {"team_code": "team_code", "team_name": "team_name"})
    return cur.select(
        "complaint_id", "tenant_id", "created_at", "district", "channel_code", "category_code", "category_name",
        "subcategory_code", "priority_code", "status_code", "is_final", "team_code", "team_name",
    )


def run_complaint_star_view(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return complaint_star_view(
        t.complaints, t.channels, t.categories, t.subcategories, t.priority_levels, t.status_master, t.teams
    )


COMPLAINT_STAR_VIEW_SQL = "WITH " + CURRENT_COMPLAINTS_SQL + """
SELECT c.complaint_id, c.tenant_id, c.created_at, c.district, h.channel_code, k.category_code, k.category_name,
       s.subcategory_code, p.priority_code, st.status_code, st.is_final, t.team_code, t.team_name
FROM cur c
LEFT JOIN channels h ON c.channel_id = h.channel_id
LEFT JOIN categories k ON c.category_id = k.category_id
LEFT JOIN subcategories s ON c.subcategory_id = s.subcategory_id
LEFT JOIN priority_levels p ON c.priority_id = p.priority_id
LEFT JOIN status_master st ON c.current_status_id = st.status_id
LEFT JOIN teams t ON c.assigned_team_id = t.team_id"""


def recent_complaints(complaints: DataFrame, n: int = 20) -> DataFrame:
    """The newest n complaints of each tenant (ties: greater complaint_id)."""
    cur = current_complaints(complaints).select("tenant_id", "complaint_id", "complaint_no", "created_at", "current_status_id")
    w = Window.partitionBy("tenant_id").orderBy(F.desc("created_at"), F.desc("complaint_id"))
    return (
        cur.withColumn("pos", F.row_number().over(w))
        .where(F.col("pos") <= n)
        .select("tenant_id", F.col("pos").cast("int").alias("pos"), "complaint_id", "complaint_no",
                "created_at", "current_status_id")
    )


def run_recent_complaints(spark: SparkSession, base_dir: str) -> DataFrame:
    return recent_complaints(Tables(spark, base_dir).complaints)


RECENT_COMPLAINTS_SQL = "WITH " + CURRENT_COMPLAINTS_SQL + """
SELECT tenant_id, CAST(pos AS INTEGER) AS pos, complaint_id, complaint_no, created_at, current_status_id
FROM (SELECT *, row_number() OVER (PARTITION BY tenant_id ORDER BY created_at DESC, complaint_id DESC) AS pos FROM cur)
WHERE pos <= 20"""


def busiest_tenant(current: DataFrame) -> DataFrame:
    """One-row frame with the tenant that has most current complaints
    (ties to the smallest id); used to default a tenant parameter without
    bringing data to the driver."""
    counts = current.groupBy("tenant_id").count()
    most = counts.agg(F.max("count").alias("count"))
    return counts.join(F.broadcast(most), "count").agg(F.min("tenant_id").alias("tenant_id"))


def keyset_page(
    complaints: DataFrame,
    tenant_id: str | None = None,
    cursor_created_at: str = "2026-03-01 00:00:00",
    cursor_id: str = "ffffffff-ffff-4fff-bfff-ffffffffffff",
    n: int = 50,
) -> DataFrame:
    """The next n complaints of a tenant strictly before the cursor
    (created_at, complaint_id), newest first."""
    cur = current_complaints(complaints)
    if tenant_id is None:
        cur = cur.join(F.broadcast(busiest_tenant(cur)), "tenant_id", "left_semi")
    else:
        cur = cur.where(F.col("tenant_id") == tenant_id)
    cc = ts_lit(cursor_created_at)
    before = (F.col("created_at") < cc) | ((F.col("created_at") == cc) & (F.col("complaint_id") < F.lit(cursor_id)))
    page = cur.where(before).orderBy(F.desc("created_at"), F.desc("complaint_id")).limit(n)
    w = Window.orderBy(F.desc("created_at"), F.desc("complaint_id"))
    # the window runs over the n rows of the page only
    return page.select(
        F.row_number().over(w).cast("int").alias("pos"), "complaint_id", "created_at", "complaint_no"
    )


def run_keyset_page(spark: SparkSession, base_dir: str) -> DataFrame:
    return keyset_page(Tables(spark, base_dir).complaints)


KEYSET_PAGE_SQL = "WITH " + CURRENT_COMPLAINTS_SQL + """,
t AS (SELECT tenant_id FROM cur GROUP BY 1 ORDER BY count(*) DESC, tenant_id LIMIT 1),
p AS (
    SELECT * FROM cur WHERE tenant_id = (SELECT tenant_id FROM t)
      AND (created_at, complaint_id) < (TIMESTAMP '2026-03-01 00:00:00', 'ffffffff-ffff-4fff-bfff-ffffffffffff')
)
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, complaint_id DESC) AS INTEGER) AS pos,
       complaint_id, created_at, complaint_no
FROM p ORDER BY created_at DESC, complaint_id DESC LIMIT 50"""


def topk_subcategories(
    complaints: DataFrame, categories: DataFrame, subcategories: DataFrame, k: int = 3
) -> DataFrame:
    """Per (tenant, category code) the k subcategory codes with most
    complaints, ties to the smaller code."""
    cur = current_complaints(complaints).select("tenant_id", "category_id", "subcategory_id")
    cur = cur.join(categories.select("category_id", "category_code"), "category_id").join(
        subcategories.select("subcategory_id", "subcategory_code"), "subcategory_id"
    )
    per = cur.groupBy("tenant_id", "category_code", "subcategory_code").agg(F.count("*").alias("complaints"))
    w = Window.partitionBy("tenant_id", "category_code").orderBy(F.desc("complaints"), "subcategory_code")
    return (
        per.withColumn("pos", F.row_number().over(w))
        .where(F.col("pos") <= k)
        .select("tenant_id", "category_code", F.col("pos").cast("int").alias("pos"), "subcategory_code", "complaints")
    )


def run_topk_subcategories(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return topk_subcategories(t.complaints, t.categories, t.subcategories)


TOPK_SUBCATEGORIES_SQL = "WITH " + CURRENT_COMPLAINTS_SQL + """,
p AS (
    SELECT c.tenant_id, k.category_code, s.subcategory_code, count(*) AS complaints
    FROM cur c JOIN categories k ON c.category_id = k.category_id
    JOIN subcategories s ON c.subcategory_id = s.subcategory_id GROUP BY 1, 2, 3
)
SELECT tenant_id, category_code, CAST(pos AS INTEGER) AS pos, subcategory_code, complaints
FROM (SELECT *, row_number() OVER (PARTITION BY tenant_id, category_code
                                   ORDER BY complaints DESC, subcategory_code) AS pos FROM p)
WHERE pos <= 3"""


def complaints_without_feedback(complaints: DataFrame, feedback: DataFrame, statuses: DataFrame) -> DataFrame:
    """Finished (RESOLVED or CLOSED) complaints with a known reporter and no
    feedback at all, for follow-up surveys."""
    cur = _status(current_complaints(complaints), statuses)
    done = cur.where(F.col("status_code").isin("RESOLVED", "CLOSED") & F.col("user_id").isNotNull())
    done = done.join(feedback.select("complaint_id"), "complaint_id", "left_anti")
    return done.select(
        "complaint_id", "tenant_id", "user_id", F.coalesce("closed_at", "resolved_at").alias("finished_at")
    )


def run_complaints_without_feedback(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return complaints_without_feedback(t.complaints, t.complaint_feedback, t.status_master)


COMPLAINTS_WITHOUT_FEEDBACK_SQL = "WITH " + CURRENT_COMPLAINTS_SQL + """
SELECT c.complaint_id, c.tenant_id, c.user_id, coalesce(c.closed_at, c.resolved_at) AS finished_at
FROM cur c JOIN status_master s ON c.current_status_id = s.status_id
WHERE s.status_code IN ('RESOLVED', 'CLOSED') AND c.user_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM complaint_feedback f WHERE f.complaint_id = c.complaint_id)"""


def district_rank(complaints: DataFrame) -> DataFrame:
    """Districts ranked per tenant and month by complaint count (rank and
    dense rank); ranking runs over the aggregated district counts."""
    cur = current_complaints(complaints)
    per = cur.groupBy("tenant_id", month_start("created_at").alias("month"), trimmed_district().alias("district")).agg(
        F.count("*").alias("complaints")
    )
    w = Window.partitionBy("tenant_id", "month").orderBy(F.desc("complaints"))
    return per.select(
        "tenant_id", "month", "district", "complaints",
        F.rank().over(w).cast("long").alias("rnk"), F.dense_rank().over(w).cast("long").alias("dense_rnk"),
    )


def run_district_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    return district_rank(Tables(spark, base_dir).complaints)


DISTRICT_RANK_SQL = "WITH " + CURRENT_COMPLAINTS_SQL + """,
p AS (SELECT tenant_id, CAST(date_trunc('month', created_at) AS DATE) AS month,
             regexp_replace(district, '^\\s+|\\s+$', '', 'g') AS district, count(*) AS complaints
      FROM cur GROUP BY 1, 2, 3)
SELECT tenant_id, month, district, complaints,
       CAST(rank() OVER (PARTITION BY tenant_id, month ORDER BY complaints DESC) AS BIGINT) AS rnk,
       CAST(dense_rank() OVER (PARTITION BY tenant_id, month ORDER BY complaints DESC) AS BIGINT) AS dense_rnk
FROM p"""


def geo_grid_heatmap(complaints: DataFrame, step: str | float = "0.01") -> DataFrame:
    """Complaints per lat/lon grid cell, tenant and month. Cells are taken
    exactly on the decimal coordinates."""
    step_lit = F.lit(Decimal(str(step)))
    cur = current_complaints(complaints).where(valid_coordinates())
    return cur.groupBy(
        "tenant_id",
        month_start("created_at").alias("month"),
        F.floor(F.col("latitude") / step_lit).cast("long").alias("cell_lat"),
        F.floor(F.col("longitude") / step_lit).cast("long").alias("cell_lon"),
    ).agg(
        F.count("*").alias("complaints"),
        long_count(F.col("resolved_at").isNull() & F.col("closed_at").isNull()).alias("open_complaints"),
    )


def valid_coordinates() -> F.Column:
    lat, lon = F.col("latitude"), F.col("longitude")
    return (
        lat.isNotNull() & lon.isNotNull() & lat.between(-90, 90) & lon.between(-180, 180)
        & ~((lat == 0) & (lon == 0))
    )


def run_geo_grid_heatmap(spark: SparkSession, base_dir: str) -> DataFrame:
    return geo_grid_heatmap(Tables(spark, base_dir).complaints)


GEO_GRID_HEATMAP_SQL = "WITH " + CURRENT_COMPLAINTS_SQL + """
SELECT tenant_id, CAST(date_trunc('month', created_at) AS DATE) AS month,
       CAST(floor(latitude / 0.01) AS BIGINT) AS cell_lat, CAST(floor(longitude / 0.01) AS BIGINT) AS cell_lon,
       count(*) AS complaints, count(*) FILTER (WHERE resolved_at IS NULL AND closed_at IS NULL) AS open_complaints
FROM cur
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND latitude BETWEEN -90 AND 90
  AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)
GROUP BY 1, 2, 3, 4"""


GEO_ISSUES = ("MISSING", "OUT_OF_RANGE", "ZERO_POINT", "LOW_ACCURACY", "SLOW_GEOCODE", "GEOCODED_BEFORE_CREATED")


def geo_quality(complaints: DataFrame) -> DataFrame:
    """Coordinate problems per tenant, all six issues listed (zeros too),
    with the share of the tenant's complaints."""
    cur = current_complaints(complaints)
    lat, lon = F.col("latitude"), F.col("longitude")
    geo_delay = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("geocoded_at"))
    rules = {
        "MISSING": lat.isNull() | lon.isNull(),
        "OUT_OF_RANGE": ~lat.between(-90, 90) | ~lon.between(-180, 180),
        "ZERO_POINT": (lat == 0) & (lon == 0),
        "LOW_ACCURACY": F.col("location_accuracy") > 100,
        "SLOW_GEOCODE": geo_delay > 60 * 60_000_000,
        "GEOCODED_BEFORE_CREATED": F.col("geocoded_at") < F.col("created_at"),
    }
    agg = cur.groupBy("tenant_id").agg(
        F.count("*").alias("_n"), *[long_count(F.coalesce(r, F.lit(False))).alias(k) for k, r in rules.items()]
    )
    stacked = F.explode(F.array(*[F.struct(F.lit(k).alias("issue"), F.col(k).alias("complaints")) for k in rules]))
    out = agg.select("tenant_id", "_n", stacked.alias("s"))
    return out.select(
        "tenant_id", "s.issue", "s.complaints", (F.col("s.complaints") / F.col("_n")).alias("share")
    )


def run_geo_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    return geo_quality(Tables(spark, base_dir).complaints)


GEO_QUALITY_SQL = "WITH " + CURRENT_COMPLAINTS_SQL + """,
f AS (
    SELECT tenant_id,
           coalesce(latitude IS NULL OR longitude IS NULL, false) AS MISSING,
           coalesce(NOT (latitude BETWEEN -90 AND 90) OR NOT (longitude BETWEEN -180 AND 180), false) AS OUT_OF_RANGE,
           coalesce(latitude = 0 AND longitude = 0, false) AS ZERO_POINT,
           coalesce(location_accuracy > 100, false) AS LOW_ACCURACY,
           coalesce(epoch_us(geocoded_at) - epoch_us(created_at) > 3600000000, false) AS SLOW_GEOCODE,
           coalesce(geocoded_at < created_at, false) AS GEOCODED_BEFORE_CREATED
    FROM cur
),
u AS (UNPIVOT f ON MISSING, OUT_OF_RANGE, ZERO_POINT, LOW_ACCURACY, SLOW_GEOCODE, GEOCODED_BEFORE_CREATED
      INTO NAME issue VALUE flag)
SELECT tenant_id, issue, count(*) FILTER (WHERE flag) AS complaints,
       count(*) FILTER (WHERE flag) / count(*) AS share
FROM u GROUP BY 1, 2"""


def pseudonymise_reporters(complaints: DataFrame, salt: str = "share-2026") -> DataFrame:
    """Current complaints with the reporter id replaced by a salted SHA-256
    token (equal ids give equal tokens; the id itself is dropped)."""
    cur = current_complaints(complaints)
    token = F.when(F.col("user_id").isNotNull(), F.sha2(F.concat(F.lit(salt), F.col("user_id")), 256))
    return cur.select("complaint_no", "tenant_id", "district", "created_at", token.alias("reporter_token"))


def run_pseudonymise_reporters(spark: SparkSession, base_dir: str) -> DataFrame:
    return pseudonymise_reporters(Tables(spark, base_dir).complaints)


PSEUDONYMISE_REPORTERS_SQL = "WITH " + CURRENT_COMPLAINTS_SQL + """
SELECT complaint_no, tenant_id, district, created_at, sha256('share-2026' || user_id) AS reporter_token FROM cur"""


# A phone number: 0 then 8 or 9 more digits, optionally split by single
# hyphens or spaces. A mail address: a run without blanks in which an @ is
# followed by a dotted domain; text joined to it by further @ goes with it.
PHONE_PATTERN = r"0(?:[- ]?[0-9]){8,9}"
EMAIL_PATTERN = r"[^\s@]*(?:@[^\s@]+)*@[^\s@]+\.[^\s@]+(?:@[^\s@]+)*"


def mask_contacts(col: F.Column) -> F.Column:
    """Replace mail addresses with [email] and phone numbers with [phone]."""
    return F.regexp_replace(F.regexp_replace(col, EMAIL_PATTERN, "[email]"), PHONE_PATTERN, "[phone]")


def public_complaints_feed(complaints: DataFrame) -> DataFrame:
    """Publicly visible current complaints, private columns dropped and
    contact details masked in the text."""
    cur = current_complaints(complaints).where(F.col("is_public_view"))
    return cur.select(
        "complaint_no", "tenant_id", "category_id", "district", "created_at", "current_status_id",
        mask_contacts(F.col("detail")).alias("detail_public"),
    )


def run_public_complaints_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return public_complaints_feed(Tables(spark, base_dir).complaints)


PUBLIC_COMPLAINTS_FEED_SQL = "WITH " + CURRENT_COMPLAINTS_SQL + """
SELECT complaint_no, tenant_id, category_id, district, created_at, current_status_id,
       regexp_replace(regexp_replace(detail, '[^\\s@]*(?:@[^\\s@]+)*@[^\\s@]+\\.[^\\s@]+(?:@[^\\s@]+)*', '[email]', 'g'),
                      '0(?:[- ]?[0-9]){8,9}', '[phone]', 'g') AS detail_public
FROM cur WHERE is_public_view"""


def weekday_hour_heatmap(complaints: DataFrame) -> DataFrame:
    """New complaints per tenant, ISO weekday (1 = Monday) and hour of day
    (local city time), with each cell's share of the tenant's complaints:
    when citizens report, for staffing the intake desks."""
    cur = current_complaints(complaints).select("tenant_id", "created_at")
    cells = cur.groupBy(
        "tenant_id",
        (F.weekday(F.to_date("created_at")) + 1).alias("iso_weekday"),
        F.hour("created_at").alias("hour"),
    ).agg(F.count("*").alias("complaints"))
    share = F.col("complaints") / F.sum("complaints").over(Window.partitionBy("tenant_id"))
    return cells.withColumn("share", share)


def run_weekday_hour_heatmap(spark: SparkSession, base_dir: str) -> DataFrame:
    return weekday_hour_heatmap(Tables(spark, base_dir).complaints)


WEEKDAY_HOUR_HEATMAP_SQL = "WITH " + CURRENT_COMPLAINTS_SQL + """,
c AS (SELECT tenant_id, isodow(created_at) AS iso_weekday, hour(created_at) AS hour, count(*) AS complaints
      FROM cur GROUP BY 1, 2, 3)
SELECT tenant_id, CAST(iso_weekday AS INTEGER) AS iso_weekday, CAST(hour AS INTEGER) AS hour, complaints,
       complaints / sum(complaints) OVER (PARTITION BY tenant_id) AS share
FROM c"""
