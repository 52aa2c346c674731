"""Operational health built from what the extract records: staff console
sessions from audit logins, and the freshness of the messaging webhook
integration from the API log.

The system keeps dedicated session and integration tables, which the
extract does not carry; these jobs derive the same measures from the
login audit rows, the channels' configured session timeout and the
webhook calls, and take those tables' place until they are provided.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tambon.functions.time import hours_between, ts_lit
from tambon.plans.common import EXTRACT_TIME
from tambon.sources.tables import Tables

WEBHOOK_ROUTE = "/webhook/msg"


def staff_sessions(audit: DataFrame, channels: DataFrame, default_timeout_min: int = 30) -> DataFrame:
    """One session per LOGIN audit row: it starts at the login and ends at
    the same user's next login or after the tenant's web session timeout
    (``session_timeout_min`` of its WEB channel), whichever comes first."""
    logins = audit.where((F.col("action") == "LOGIN") & F.col("user_id").isNotNull()).select(
        "audit_id", "tenant_id", "user_id", F.col("created_at").alias("session_start"))
    timeout = channels.where(F.col("channel_code") == "WEB").select(
        "tenant_id",
        F.try_variant_get(F.try_parse_json("config"), "$.session_timeout_min", "int").alias("_timeout"),
    ).groupBy("tenant_id").agg(F.max("_timeout").alias("_timeout"))
    s = logins.join(timeout, "tenant_id", "left").withColumn("_day", F.to_date("session_start"))
    # The next login only matters within the timeout (under a day), so each
    # login is placed on its own day and, as context, on the day before:
    # the window then spans one user-day plus the next day's logins, and a
    # user who logs in constantly never lands whole in one task.
    placed = s.select("*", F.explode(F.array(
        F.struct(F.col("_day").alias("_bucket"), F.lit(True).alias("_own")),
        F.struct(F.date_sub("_day", 1).alias("_bucket"), F.lit(False).alias("_own")),
    )).alias("_p")).select("*", "_p._bucket", "_p._own").drop("_p")
    w = Window.partitionBy("user_id", "_bucket").orderBy("session_start", "audit_id")
    s = placed.withColumn("_next", F.lead("session_start").over(w)).where("_own")
    limit = F.timestamp_add("MINUTE", F.coalesce("_timeout", F.lit(default_timeout_min)), F.col("session_start"))
    end = F.when(F.col("_next").isNotNull(), F.least("_next", limit)).otherwise(limit)
    return s.select("audit_id", "tenant_id", "user_id", "session_start", end.alias("session_end"))


def session_stats(audit: DataFrame, channels: DataFrame, as_of: str = "2026-06-30 12:00:00") -> DataFrame:
    """Staff sessions per tenant and login day: count, mean length in
    minutes, distinct users and sessions still open at ``as_of``."""
    s = staff_sessions(audit, channels)
    now = ts_lit(as_of)
    minutes = F.timestamp_diff("SECOND", F.col("session_start"), F.col("session_end")) / 60.0
    return s.groupBy("tenant_id", F.to_date("session_start").alias("day")).agg(
        F.count("*").alias("sessions"),
        F.avg(minutes).alias("mean_minutes"),
        F.count_distinct("user_id").alias("users"),
        F.count_if((F.col("session_start") <= now) & (F.col("session_end") > now)).alias("open_at_as_of"),
    )


def run_session_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return session_stats(t.audit_logs, t.channels)


SESSION_STATS_SQL = """
WITH l AS (SELECT audit_id, tenant_id, user_id, created_at AS s FROM audit_logs
           WHERE action = 'LOGIN' AND user_id IS NOT NULL),
t AS (SELECT tenant_id, max(TRY_CAST(json_extract(config, '$.session_timeout_min') AS INTEGER)) AS tm
      FROM channels WHERE channel_code = 'WEB' GROUP BY 1),
x AS (SELECT l.*, lead(s) OVER (PARTITION BY user_id ORDER BY s, audit_id) AS nxt,
             s + to_minutes(coalesce(t.tm, 30)) AS lim
      FROM l LEFT JOIN t ON l.tenant_id = t.tenant_id),
y AS (SELECT *, CASE WHEN nxt IS NOT NULL THEN least(nxt, lim) ELSE lim END AS e FROM x)
SELECT tenant_id, CAST(s AS DATE) AS day, count(*) AS sessions,
       avg((epoch(e) - epoch(s)) / 60.0) AS mean_minutes, count(DISTINCT user_id) AS users,
       count(*) FILTER (WHERE s <= TIMESTAMP '2026-06-30 12:00:00' AND e > TIMESTAMP '2026-06-30 12:00:00')
           AS open_at_as_of
FROM y GROUP BY 1, 2"""


def integration_freshness(api: DataFrame, as_of: str = EXTRACT_TIME, stale_hours: float = 24.0) -> DataFrame:
    """Per tenant, the messaging webhook integration's last successful call
    (2xx), the hours since it at ``as_of``, calls in the last day and a
    stale flag when no successful call came within ``stale_hours``."""
    from tambon.plans.api import clean_requests

    now = ts_lit(as_of)
    r = clean_requests(api).where(
        (F.col("route") == WEBHOOK_ROUTE) & F.col("tenant_id").isNotNull() & (F.col("request_time") <= now))
    ok = F.col("status_code").between(200, 299)
    agg = r.groupBy("tenant_id").agg(
        F.max(F.when(ok, F.col("request_time"))).alias("last_success_at"),
        F.max("request_time").alias("last_call_at"),
        F.count_if(F.col("request_time") > F.timestamp_add("HOUR", F.lit(-24), now)).alias("calls_last_day"),
    )
    hours = hours_between("last_success_at", now)
    return agg.select(
        "tenant_id", F.lit("messaging_webhook").alias("integration"), "last_success_at", "last_call_at",
        hours.alias("hours_since_success"), "calls_last_day",
        F.coalesce(hours > stale_hours, F.lit(True)).alias("is_stale"),
    )


def run_integration_freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    return integration_freshness(Tables(spark, base_dir).api_logs)


INTEGRATION_FRESHNESS_SQL = """
WITH r AS (SELECT DISTINCT ON (log_id) * FROM api_logs),
w AS (SELECT * FROM r WHERE regexp_replace(regexp_replace(endpoint, '\\?.*$', ''), '/+$', '') = '/webhook/msg'
        AND tenant_id IS NOT NULL AND request_time <= TIMESTAMP '2026-07-01 00:00:00'),
a AS (SELECT tenant_id, max(request_time) FILTER (WHERE status_code BETWEEN 200 AND 299) AS last_success_at,
             max(request_time) AS last_call_at,
             count(*) FILTER (WHERE request_time > TIMESTAMP '2026-06-30 00:00:00') AS calls_last_day
      FROM w GROUP BY 1)
SELECT tenant_id, 'messaging_webhook' AS integration, last_success_at, last_call_at,
       (epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(last_success_at)) / 3600000000.0 AS hours_since_success,
       calls_last_day,
       coalesce((epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(last_success_at)) / 3600000000.0 > 24, true)
           AS is_stale
FROM a"""
