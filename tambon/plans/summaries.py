"""Daily summary tables: per tenant and creation date, per category, per
area, SLA outcome and derived insights, plus daily tenant usage.

Each summary is a grouped aggregation over the current complaints with
small lookup tables joined in. Aggregations are partial (map-side) first,
so a dominant tenant or storm day costs one pre-aggregated row per task
in the shuffle, never its raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tambon.functions.numeric import ratio_half_up
from tambon.functions.time import ts_lit
from tambon.operators.writers import store_by_date
from tambon.plans.common import (
    CURRENT_COMPLAINTS_SQL,
    DEFAULT_PROVINCE,
    EXTRACT_TIME,
    OPEN_CODES,
    current_complaints,
    int_count,
    sql_avg_hours,
    sql_half_up,
    trimmed_district,
    with_code,
)
from tambon.plans.sla import sla_rows_sql, sla_tracking, with_breach_flag
from tambon.sources.tables import Tables

DAILY_MEASURES = [
    "total_complaints", "open_cases", "in_progress_cases", "resolved_cases", "closed_cases",
    "sla_breached_cases", "avg_resolution_hours", "line_liff_cases",
]


def avg_hours_2dp(start: str, end: str) -> F.Column:
    """Mean of (end - start) in hours over rows with an end, decimal(8,2)
    rounded half up from the exact microsecond total, 0 when no row has
    an end."""
    micros = F.timestamp_diff("MICROSECOND", F.col(start), F.col(end))
    mean = ratio_half_up(F.sum(micros.cast("decimal(38,0)")), F.count(end) * F.lit(3_600_000_000), 2, 8)
    return F.coalesce(mean, F.lit(0).cast("decimal(8,2)"))


def daily_complaint_summary(
    complaints: DataFrame,
    logs: DataFrame,
    priorities: DataFrame,
    statuses: DataFrame,
    channels: DataFrame,
    as_of: str = EXTRACT_TIME,
) -> DataFrame:
    """Per (tenant_id, summary_date): status counts, SLA breaches, mean
    resolution hours and messaging-app (LINE_LIFF) cases."""
    cur = current_complaints(complaints)
    return _daily_summary_of_current(cur, complaints, logs, priorities, statuses, channels, as_of)


def _daily_summary_of_current(cur, complaints, logs, priorities, statuses, channels, as_of):
    cur = cur.select("complaint_id", "tenant_id", "priority_id", "created_at", "resolved_at", "current_status_id",
                     "channel_id")
    cur = with_breach_flag(cur, logs, priorities, as_of)
    cur = with_code(cur, statuses, "current_status_id", "status_id", {"status_code": "status_code"})
    cur = with_code(cur, channels, "channel_id", "channel_id", {"channel_code": "channel_code"})
    code = F.col("status_code")
    return (
        cur.groupBy("tenant_id", F.to_date("created_at").alias("summary_date"))
        .agg(
            F.count("*").cast("int").alias("total_complaints"),
            int_count(code == "PENDING").alias("open_cases"),
            int_count(code.isin("IN_PROGRESS", "PAUSED")).alias("in_progress_cases"),
            int_count(code == "RESOLVED").alias("resolved_cases"),
            int_count(code == "CLOSED").alias("closed_cases"),
            int_count(F.col("sla_breached")).alias("sla_breached_cases"),
            avg_hours_2dp("created_at", "resolved_at").alias("avg_resolution_hours"),
            int_count(F.col("channel_code") == "LINE_LIFF").alias("line_liff_cases"),
        )
    )


def run_daily_complaint_summary(spark: SparkSession, base_dir: str, table: str | None = None,
                                days: tuple[str, str] | None = None) -> DataFrame:
    """Stores the rows by date, see ``store_by_date``, and returns the table."""
    t = Tables(spark, base_dir)
    rows = daily_complaint_summary(
        t.complaints, t.workflow_logs, t.priority_levels, t.status_master, t.channels
    )
    return store_by_date(rows, "daily-complaint-summary", "summary_date", table, days)


def category_summary(complaints: DataFrame, categories: DataFrame, statuses: DataFrame) -> DataFrame:
    """Per (tenant_id, summary_date, category_id): totals, open, closed and
    mean resolution hours; complaints without a category are left out."""
    cur = current_complaints(complaints).where(F.col("category_id").isNotNull())
    cur = cur.select("tenant_id", "created_at", "resolved_at", "category_id", "current_status_id")
    cur = with_code(cur, statuses, "current_status_id", "status_id", {"status_code": "status_code"})
    agg = cur.groupBy("tenant_id", F.to_date("created_at").alias("summary_date"), "category_id").agg(
        F.count("*").cast("int").alias("total_cases"),
        int_count(F.col("status_code").isin(*OPEN_CODES)).alias("open_cases"),
        int_count(F.col("status_code") == "CLOSED").alias("closed_cases"),
        avg_hours_2dp("created_at", "resolved_at").alias("avg_resolution_hours"),
    )
    agg = with_code(agg, categories, "category_id", "category_id", {"category_name": "category_name"})
    return agg.select(
        "tenant_id", "summary_date", "category_id", "category_name", "total_cases", "open_cases",
        "closed_cases", "avg_resolution_hours",
    )


def run_category_summary(spark: SparkSession, base_dir: str, table: str | None = None,
                         days: tuple[str, str] | None = None) -> DataFrame:
    """Stores the rows by date, see ``store_by_date``, and returns the table."""
    t = Tables(spark, base_dir)
    rows = category_summary(t.complaints, t.categories, t.status_master)
    return store_by_date(rows, "category-summary", "summary_date", table, days)


def area_summary(
    complaints: DataFrame,
    logs: DataFrame,
    priorities: DataFrame,
    statuses: DataFrame,
    as_of: str = EXTRACT_TIME,
    breach_weight: float = 0.6,
    open_weight: float = 0.4,
) -> DataFrame:
    """Per (tenant_id, summary_date, district, province): totals, open
    cases, SLA breaches and risk = 0.6 breach share + 0.4 open share."""
    cur = current_complaints(complaints).select(
        "complaint_id", "tenant_id", "priority_id", "created_at", "district", "province", "current_status_id"
    )
    cur = with_breach_flag(cur, logs, priorities, as_of)
    cur = cur.withColumn("district", trimmed_district()).withColumn(
        "province", F.coalesce(F.col("province"), F.lit(DEFAULT_PROVINCE))
    )
    cur = with_code(cur, statuses, "current_status_id", "status_id", {"status_code": "status_code"})
    agg = cur.groupBy(
        "tenant_id", F.to_date("created_at").alias("summary_date"), "district", "province"
    ).agg(
        F.count("*").cast("int").alias("total_cases"),
        int_count(F.col("status_code").isin(*OPEN_CODES)).alias("open_cases"),
        int_count(F.col("sla_breached")).alias("sla_breach_cases"),
    )
    # weights in hundredths keep the score an exact ratio of integers
    wb, wo = round(breach_weight * 100), round(open_weight * 100)
    num = wb * F.col("sla_breach_cases").cast("long") + wo * F.col("open_cases").cast("long")
    risk = ratio_half_up(num, 100 * F.col("total_cases").cast("long"), 4, 8)
    return agg.withColumn("risk_score", risk)


def run_area_summary(spark: SparkSession, base_dir: str, table: str | None = None,
                     days: tuple[str, str] | None = None) -> DataFrame:
    """Stores the rows by date, see ``store_by_date``, and returns the table."""
    t = Tables(spark, base_dir)
    rows = area_summary(t.complaints, t.workflow_logs, t.priority_levels, t.status_master)
    return store_by_date(rows, "area-summary", "summary_date", table, days)


def sla_summary(
    complaints: DataFrame, logs: DataFrame, priorities: DataFrame, as_of: str = EXTRACT_TIME
) -> DataFrame:
    """Per (tenant_id, date of start): on-time and breached resolutions,
    mean response and resolution hours and the on-time percentage."""
    sla = sla_tracking(complaints, logs, priorities, as_of)
    is_res = F.col("sla_type") == "RESOLUTION"
    is_resp = F.col("sla_type") == "RESPONSE"
    centi = (F.col("elapsed_minutes") * 100).cast("long")

    def mean_hours(cond):
        # elapsed minutes carry two places: mean hours = sum(centi-minutes) / (6000 n)
        ended = cond & F.col("elapsed_minutes").isNotNull()
        mean = ratio_half_up(F.sum(F.when(ended, centi)), 6000 * F.count_if(ended), 2, 8)
        return F.coalesce(mean, F.lit(0).cast("decimal(8,2)"))

    agg = sla.groupBy("tenant_id", F.to_date("start_time").alias("summary_date")).agg(
        F.count_distinct("complaint_id").cast("int").alias("total_cases"),
        int_count(is_res & (F.col("sla_status") == "ON_TIME")).alias("on_time_cases"),
        int_count(is_res & (F.col("sla_status") == "BREACHED")).alias("breached_cases"),
        mean_hours(is_resp).alias("avg_response_hours"),
        mean_hours(is_res).alias("avg_resolution_hours"),
    )
    judged = F.col("on_time_cases") + F.col("breached_cases")
    pct = ratio_half_up(100 * F.col("on_time_cases"), judged, 2, 5)
    return agg.withColumn("sla_percentage", F.coalesce(pct, F.lit(0).cast("decimal(5,2)")))


def run_sla_summary(spark: SparkSession, base_dir: str, table: str | None = None,
                    days: tuple[str, str] | None = None) -> DataFrame:
    """Stores the rows by date, see ``store_by_date``, and returns the table."""
    t = Tables(spark, base_dir)
    rows = sla_summary(t.complaints, t.workflow_logs, t.priority_levels)
    return store_by_date(rows, "sla-summary", "summary_date", table, days)


def tenant_usage(complaints: DataFrame, analyses: DataFrame, api_logs: DataFrame) -> DataFrame:
    """Daily usage per tenant: new complaints, distinct reporters, model
    analyses and API requests. The four measures are aggregated separately
    and combined with a union and a second grouping, which needs no outer
    join and keeps each input's aggregation partial."""
    cur = current_complaints(complaints).select("complaint_id", "tenant_id", "user_id", "created_at")
    c = cur.groupBy("tenant_id", F.to_date("created_at").alias("usage_date")).agg(
        F.count("*").alias("c"), F.count_distinct("user_id").alias("u")
    )
    a = (
        analyses.select("complaint_id", "analyzed_at")
        .join(cur.select("complaint_id", "tenant_id"), "complaint_id")
        .groupBy("tenant_id", F.to_date("analyzed_at").alias("usage_date"))
        .agg(F.count("*").alias("a"))
    )
    r = (
        api_logs.where(F.col("tenant_id").isNotNull())
        .select("log_id", "tenant_id", "request_time")
        .dropDuplicates(["log_id"])
        .groupBy("tenant_id", F.to_date("request_time").alias("usage_date"))
        .agg(F.count("*").alias("r"))
    )
    zero = F.lit(0).cast("long")
    parts = [
        c.select("tenant_id", "usage_date", "c", "u", zero.alias("a"), zero.alias("r")),
        a.select("tenant_id", "usage_date", zero.alias("c"), zero.alias("u"), "a", zero.alias("r")),
        r.select("tenant_id", "usage_date", zero.alias("c"), zero.alias("u"), zero.alias("a"), "r"),
    ]
    u = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return u.groupBy("tenant_id", "usage_date").agg(
        F.sum("c").cast("int").alias("total_complaints"),
        F.sum("u").cast("int").alias("total_users"),
        F.sum("a").cast("int").alias("ai_analysis_count"),
        F.sum("r").cast("long").alias("api_requests"),
    )


def run_tenant_usage(spark: SparkSession, base_dir: str, table: str | None = None,
                     days: tuple[str, str] | None = None) -> DataFrame:
    """Stores the rows by date, see ``store_by_date``, and returns the table."""
    t = Tables(spark, base_dir)
    rows = tenant_usage(t.complaints, t.ai_analysis, t.api_logs)
    return store_by_date(rows, "tenant-usage", "usage_date", table, days)


def summary_reconcile(stored: DataFrame, recomputed: DataFrame, keys=("tenant_id", "summary_date"),
                      measures=tuple(DAILY_MEASURES)) -> DataFrame:
    """Keys and measures where a stored summary and a recomputed one differ.

    Both sides are unpivoted to (key, measure, value) and full-outer joined
    on key and measure; a key on one side only gives one row per measure
    with the other side null.
    """
    def long_form(df, name):
        stack = F.explode(
            F.array(*[
                F.struct(F.lit(m).alias("measure"), F.col(m).cast("decimal(12,2)").alias("v"))
                for m in measures
            ])
        )
        return df.select(*keys, stack.alias("s")).select(*keys, "s.measure", F.col("s.v").alias(name))

    a = long_form(stored, "stored_value")
    b = long_form(recomputed, "recomputed_value")
    j = a.join(b, list(keys) + ["measure"], "full_outer")
    return j.where(~F.col("stored_value").eqNullSafe(F.col("recomputed_value"))).select(
        *keys, "measure", "stored_value", "recomputed_value"
    )


def run_summary_reconcile(spark: SparkSession, base_dir: str, stale_before: str = "2026-04-01 00:00:00") -> DataFrame:
    """Reconcile a stale summary (from rows saved before ``stale_before``)
    with one recomputed from the full extract."""
    t = Tables(spark, base_dir)
    stale = t.complaints.where(F.col("updated_at") < ts_lit(stale_before))
    stored = daily_complaint_summary(stale, t.workflow_logs, t.priority_levels, t.status_master, t.channels)
    fresh = daily_complaint_summary(t.complaints, t.workflow_logs, t.priority_levels, t.status_master, t.channels)
    return summary_reconcile(stored, fresh)


def ai_insight_summary(
    complaints: DataFrame,
    logs: DataFrame,
    priorities: DataFrame,
    statuses: DataFrame,
    channels: DataFrame,
    feedback: DataFrame,
    as_of: str = EXTRACT_TIME,
    spike_z: float = 3.0,
    drop_points: float = 10.0,
    low_score: float = 3.0,
) -> DataFrame:
    """Daily insight rows per tenant: SPIKE, SLA_DROP, TOP_AREA, LOW_SCORE.

    All rules run over already-aggregated daily series (one row per tenant
    and day), so their windows are small whatever the raw volume.
    """
    daily = daily_complaint_summary(complaints, logs, priorities, statuses, channels, as_of)
    # SPIKE: today's total against the 7 preceding calendar days (missing = 0).
    counts = daily.select("tenant_id", "summary_date", F.col("total_complaints").cast("long").alias("x"))
    spine = _date_spine_per_tenant(counts, "summary_date")
    series = spine.join(counts, ["tenant_id", "summary_date"], "left").fillna(0, ["x"])
    w7 = Window.partitionBy("tenant_id").orderBy(F.unix_date("summary_date")).rangeBetween(-7, -1)
    # exact integer moments: 42 * sample variance = 7 * sum(x^2) - sum(x)^2
    s1 = F.coalesce(F.sum("x").over(w7), F.lit(0))
    s2 = F.coalesce(F.sum(F.col("x") * F.col("x")).over(w7), F.lit(0))
    series = series.withColumn("s1", s1).withColumn("v42", 7 * s2 - s1 * s1)
    series = series.withColumn("m", F.col("s1") / 7.0).withColumn("s", F.sqrt(F.col("v42") / 42.0))
    spike = series.where(
        (F.col("v42") > 0)
        & (7 * F.col("x") >= F.col("s1"))
        & (42 * (7 * F.col("x") - F.col("s1")) ** 2 >= 49 * spike_z * spike_z * F.col("v42"))
    ).select(
        "tenant_id", "summary_date", F.lit("SPIKE").alias("insight_type"),
        F.format_string("%d complaints against a weekly mean of %.1f", F.col("x").cast("int"), F.col("m")).alias("insight_message"),
        F.lit("HIGH").alias("priority_level"),
    )
    # SLA_DROP: percentage at least 10 points below that of 7 days earlier.
    ss = sla_summary(complaints, logs, priorities, as_of).select("tenant_id", "summary_date", "sla_percentage")
    prev = ss.select(
        "tenant_id",
        F.date_add("summary_date", 7).alias("summary_date"),
        F.col("sla_percentage").alias("prev_pct"),
    )
    drop = ss.join(prev, ["tenant_id", "summary_date"]).where(
        F.col("prev_pct") - F.col("sla_percentage") >= drop_points
    ).select(
        "tenant_id", "summary_date", F.lit("SLA_DROP").alias("insight_type"),
        F.format_string("on-time share fell from %s%% to %s%%", F.col("prev_pct"), F.col("sla_percentage")).alias("insight_message"),
        F.lit("MEDIUM").alias("priority_level"),
    )
    # TOP_AREA: district with most cases that day, ties to the smallest name.
    cur = current_complaints(complaints).select("tenant_id", "created_at", trimmed_district().alias("district"))
    per_d = cur.groupBy("tenant_id", F.to_date("created_at").alias("summary_date"), "district").count()
    wd = Window.partitionBy("tenant_id", "summary_date").orderBy(F.desc("count"), "district")
    top = per_d.withColumn("_r", F.row_number().over(wd)).where("_r = 1").select(
        "tenant_id", "summary_date", F.lit("TOP_AREA").alias("insight_type"),
        F.format_string("%s has the most complaints (%d)", F.col("district"), F.col("count")).alias("insight_message"),
        F.lit("LOW").alias("priority_level"),
    )
    # LOW_SCORE: mean feedback score of the day below 3.
    cur_t = current_complaints(complaints).select("complaint_id", "tenant_id")
    fb = (
        feedback.dropDuplicates(["feedback_id"])
        .where(F.col("score_overall").between(1, 5))
        .join(cur_t, "complaint_id")
        .groupBy("tenant_id", F.to_date("submitted_at").alias("summary_date"))
        .agg(F.avg("score_overall").alias("mean_score"))
    )
    low = fb.where(F.col("mean_score") < low_score).select(
        "tenant_id", "summary_date", F.lit("LOW_SCORE").alias("insight_type"),
        F.format_string("mean feedback score %.2f", F.col("mean_score")).alias("insight_message"),
        F.lit("MEDIUM").alias("priority_level"),
    )
    return spike.unionByName(drop).unionByName(top).unionByName(low)


def _date_spine_per_tenant(df: DataFrame, date_col: str) -> DataFrame:
    """Every calendar day from each tenant's first to last date (per-tenant
    bounds are one aggregated row each; the spine is generated on executors)."""
    bounds = df.groupBy("tenant_id").agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))
    return bounds.select("tenant_id", F.explode(F.sequence("lo", "hi")).alias(date_col))


def run_ai_insight_summary(spark: SparkSession, base_dir: str, table: str | None = None,
                           days: tuple[str, str] | None = None) -> DataFrame:
    """Stores the rows by date, see ``store_by_date``, and returns the table."""
    t = Tables(spark, base_dir)
    rows = ai_insight_summary(
        t.complaints, t.workflow_logs, t.priority_levels, t.status_master, t.channels, t.complaint_feedback
    )
    return store_by_date(rows, "ai-insight-summary", "summary_date", table, days)


# Reference SQL (DuckDB dialect) of the summaries at the extract time.
_BREACHED_SQL = """,
br AS (SELECT DISTINCT complaint_id FROM sla_j WHERE is_breached)"""

DAILY_COMPLAINT_SUMMARY_SQL = sla_rows_sql() + _BREACHED_SQL + """
SELECT c.tenant_id, CAST(c.created_at AS DATE) AS summary_date,
       CAST(count(*) AS INTEGER) AS total_complaints,
       CAST(count(*) FILTER (WHERE s.status_code = 'PENDING') AS INTEGER) AS open_cases,
       CAST(count(*) FILTER (WHERE s.status_code IN ('IN_PROGRESS', 'PAUSED')) AS INTEGER) AS in_progress_cases,
       CAST(count(*) FILTER (WHERE s.status_code = 'RESOLVED') AS INTEGER) AS resolved_cases,
       CAST(count(*) FILTER (WHERE s.status_code = 'CLOSED') AS INTEGER) AS closed_cases,
       CAST(count(br.complaint_id) AS INTEGER) AS sla_breached_cases,
       """ + sql_avg_hours("c.created_at", "c.resolved_at") + """ AS avg_resolution_hours,
       CAST(count(*) FILTER (WHERE ch.channel_code = 'LINE_LIFF') AS INTEGER) AS line_liff_cases
FROM cur c
LEFT JOIN status_master s ON c.current_status_id = s.status_id
LEFT JOIN channels ch ON c.channel_id = ch.channel_id
LEFT JOIN br ON c.complaint_id = br.complaint_id
GROUP BY 1, 2"""

CATEGORY_SUMMARY_SQL = "WITH " + CURRENT_COMPLAINTS_SQL + """
SELECT c.tenant_id, CAST(c.created_at AS DATE) AS summary_date, c.category_id,
       any_value(k.category_name) AS category_name,
       CAST(count(*) AS INTEGER) AS total_cases,
       CAST(count(*) FILTER (WHERE s.status_code IN ('PENDING', 'IN_PROGRESS', 'PAUSED')) AS INTEGER) AS open_cases,
       CAST(count(*) FILTER (WHERE s.status_code = 'CLOSED') AS INTEGER) AS closed_cases,
       """ + sql_avg_hours("c.created_at", "c.resolved_at") + """ AS avg_resolution_hours
FROM cur c
LEFT JOIN status_master s ON c.current_status_id = s.status_id
LEFT JOIN categories k ON c.category_id = k.category_id
WHERE c.category_id IS NOT NULL
GROUP BY 1, 2, 3"""

AREA_SUMMARY_SQL = sla_rows_sql() + _BREACHED_SQL + """,
a AS (
    SELECT c.*, regexp_replace(c.district, '^\\s+|\\s+$', '', 'g') AS d,
           coalesce(c.province, 'กรุงเทพมหานคร') AS p, s.status_code,
           br.complaint_id IS NOT NULL AS breached
    FROM cur c
    LEFT JOIN status_master s ON c.current_status_id = s.status_id
    LEFT JOIN br ON c.complaint_id = br.complaint_id
),
g AS (
    SELECT tenant_id, CAST(created_at AS DATE) AS summary_date, d AS district, p AS province,
           count(*) AS total_cases,
           count(*) FILTER (WHERE status_code IN ('PENDING', 'IN_PROGRESS', 'PAUSED')) AS open_cases,
           count(*) FILTER (WHERE breached) AS sla_breach_cases
    FROM a GROUP BY 1, 2, 3, 4
)
SELECT tenant_id, summary_date, district, province, CAST(total_cases AS INTEGER) AS total_cases,
       CAST(open_cases AS INTEGER) AS open_cases, CAST(sla_breach_cases AS INTEGER) AS sla_breach_cases,
       CAST(((6 * sla_breach_cases + 4 * open_cases) * 20000 + 10 * total_cases) // (20 * total_cases)
            / 10000.0 AS DECIMAL(8,4)) AS risk_score
FROM g"""

SLA_SUMMARY_SQL = sla_rows_sql() + """
SELECT tenant_id, CAST(start_time AS DATE) AS summary_date,
       CAST(count(DISTINCT complaint_id) AS INTEGER) AS total_cases,
       CAST(count(*) FILTER (WHERE sla_type = 'RESOLUTION' AND sla_status = 'ON_TIME') AS INTEGER) AS on_time_cases,
       CAST(count(*) FILTER (WHERE sla_type = 'RESOLUTION' AND sla_status = 'BREACHED') AS INTEGER) AS breached_cases,
       coalesce(""" + sql_half_up("CAST(sum(elapsed_minutes * 100) FILTER (WHERE sla_type = 'RESPONSE') AS HUGEINT)",
                              "(6000 * count(elapsed_minutes) FILTER (WHERE sla_type = 'RESPONSE'))",
                              2, "DECIMAL(8,2)") + """, 0) AS avg_response_hours,
       coalesce(""" + sql_half_up("CAST(sum(elapsed_minutes * 100) FILTER (WHERE sla_type = 'RESOLUTION') AS HUGEINT)",
                              "(6000 * count(elapsed_minutes) FILTER (WHERE sla_type = 'RESOLUTION'))",
                              2, "DECIMAL(8,2)") + """, 0) AS avg_resolution_hours,
       CAST(CASE WHEN count(*) FILTER (WHERE sla_type = 'RESOLUTION' AND sla_status IN ('ON_TIME', 'BREACHED')) > 0
                 THEN 100.0 * count(*) FILTER (WHERE sla_type = 'RESOLUTION' AND sla_status = 'ON_TIME')
                      / count(*) FILTER (WHERE sla_type = 'RESOLUTION' AND sla_status IN ('ON_TIME', 'BREACHED'))
                 ELSE 0 END AS DECIMAL(5,2)) AS sla_percentage
FROM sla_j
GROUP BY 1, 2"""

TENANT_USAGE_SQL = "WITH " + CURRENT_COMPLAINTS_SQL + """,
c AS (SELECT tenant_id, CAST(created_at AS DATE) AS d, count(*) AS n, count(DISTINCT user_id) AS u
      FROM cur GROUP BY 1, 2),
a AS (SELECT c.tenant_id, CAST(a.analyzed_at AS DATE) AS d, count(*) AS n
      FROM ai_analysis a JOIN cur c ON a.complaint_id = c.complaint_id GROUP BY 1, 2),
r AS (SELECT tenant_id, CAST(request_time AS DATE) AS d, count(DISTINCT log_id) AS n
      FROM api_logs WHERE tenant_id IS NOT NULL GROUP BY 1, 2),
k AS (SELECT tenant_id, d FROM c UNION SELECT tenant_id, d FROM a UNION SELECT tenant_id, d FROM r)
SELECT k.tenant_id, k.d AS usage_date, CAST(coalesce(c.n, 0) AS INTEGER) AS total_complaints,
       CAST(coalesce(c.u, 0) AS INTEGER) AS total_users, CAST(coalesce(a.n, 0) AS INTEGER) AS ai_analysis_count,
       CAST(coalesce(r.n, 0) AS BIGINT) AS api_requests
FROM k LEFT JOIN c USING (tenant_id, d) LEFT JOIN a USING (tenant_id, d) LEFT JOIN r USING (tenant_id, d)"""
