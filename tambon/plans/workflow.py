"""Workflow-log analysis: ingestion with quarantine, status dwell and
transitions, chain checks, type-2 history, assignment and reopen
statistics, and the status of every complaint as of month ends.

Every per-complaint sequence step (lag, lead, running order) is a window
partitioned by complaint_id: a complaint has a handful of actions, so no
group can grow with the data, and the hash partitioning is shared by the
aggregations that follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tambon.functions.time import micros_as_minutes, month_start, ts_lit
from tambon.operators.writers import write_partitions
from tambon.plans.common import (
    CLEAN_LOGS_SQL,
    CURRENT_COMPLAINTS_SQL,
    EXTRACT_TIME,
    KNOWN_ACTIONS,
    clean_logs,
    current_complaints,
    long_count,
    sql_half_up,
    with_code,
)
from tambon.session import scratch_path
from tambon.sources.schemas import WORKFLOW_LOGS
from tambon.sources.tables import Tables

LOG_ORDER = ["action_datetime", "workflow_log_id"]


def _per_complaint() -> Window:
    return Window.partitionBy("complaint_id").orderBy(*LOG_ORDER)


# ---------------------------------------------------------------- ingestion

QUARANTINE_RULES = ("UNKNOWN_ACTION", "ORPHAN", "ASSIGNED_NO_TEAM", "PAUSED_NO_REASON")


def validate_logs(logs: DataFrame, complaints: DataFrame) -> DataFrame:
    """Cleaned log rows with ``rule`` = the first quarantine rule they break
    (null for valid rows) and ``action_date``."""
    lg = clean_logs(logs)
    known = complaints.select("complaint_id").distinct().withColumn("_known", F.lit(True))
    lg = lg.join(known, "complaint_id", "left")
    rule = (
        F.when(~F.col("action").isin(*KNOWN_ACTIONS), "UNKNOWN_ACTION")
        .when(F.col("_known").isNull(), "ORPHAN")
        .when((F.col("action") == "ASSIGNED") & F.col("assigned_team_id").isNull(), "ASSIGNED_NO_TEAM")
        .when((F.col("action") == "PAUSED") & F.col("pending_reason").isNull(), "PAUSED_NO_REASON")
    )
    return lg.withColumn("rule", rule).withColumn("action_date", F.to_date("action_datetime")).drop("_known")


def _valid_columns(df: DataFrame) -> DataFrame:
    cols = [F.col("action").alias("action_type") if f.name == "action_type" else F.col(f.name)
            for f in WORKFLOW_LOGS.fields]
    return df.select(*cols, "action_date")


def workflow_log_ingest(logs: DataFrame, complaints: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the raw log into valid rows (normalised action, action_date)
    and quarantined rows (all source columns plus the broken rule)."""
    checked = validate_logs(logs, complaints)
    valid = _valid_columns(checked.where(F.col("rule").isNull()))
    quarantine = checked.where(F.col("rule").isNotNull()).drop("action", "action_date")
    return valid, quarantine


def write_ingested(valid: DataFrame, quarantine: DataFrame, out_dir: str) -> None:
    """Write valid rows partitioned by action_date and the quarantine beside
    them. Dynamic partition overwrite makes a re-run over the same input
    replace the same dates instead of adding rows."""
    write_partitions(valid, f"{out_dir}/workflow_logs", "action_date")
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/workflow_logs_quarantine")


def run_workflow_log_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the valid and the quarantined rows and returns the valid ones."""
    t = Tables(spark, base_dir)
    out_dir = out_dir or scratch_path(spark, "workflow-ingest")
    valid, quarantine = workflow_log_ingest(t.workflow_logs, t.complaints)
    write_ingested(valid, quarantine, out_dir)
    return spark.read.schema(valid.schema).parquet(f"{out_dir}/workflow_logs").select(*valid.columns)


WORKFLOW_LOG_INGEST_SQL = "WITH " + CLEAN_LOGS_SQL + """
SELECT workflow_log_id, complaint_id, from_status_id, to_status_id, action AS action_type, action_by,
       action_role_id, action_note, action_datetime, pending_reason, assigned_team_id, assigned_user,
       CAST(action_datetime AS DATE) AS action_date
FROM lg
WHERE action IN ('SUBMIT', 'ASSIGNED', 'RESOLVE', 'CLOSE', 'REJECT', 'REOPEN', 'PAUSED')
  AND complaint_id IN (SELECT complaint_id FROM complaints)
  AND NOT (action = 'ASSIGNED' AND assigned_team_id IS NULL)
  AND NOT (action = 'PAUSED' AND pending_reason IS NULL)"""


# -------------------------------------------------------------- status dwell


def status_dwell(logs: DataFrame, statuses: DataFrame, as_of: str = EXTRACT_TIME) -> DataFrame:
    """Minutes spent in each status per complaint; each action opens its
    to-status until the next action, the last until ``as_of``."""
    now = ts_lit(as_of)
    lg = clean_logs(logs).where(F.col("action_datetime") <= now)
    nxt = F.lead("action_datetime").over(_per_complaint())
    lg = lg.withColumn("_until", F.coalesce(nxt, now))
    lg = with_code(lg, statuses, "to_status_id", "status_id", {"status_code": "status_code"})
    micros = F.timestamp_diff("MICROSECOND", F.col("action_datetime"), F.col("_until"))
    return lg.groupBy("complaint_id", "status_code").agg(
        micros_as_minutes(F.sum(micros)).alias("minutes"),
        F.count("*").alias("visits"),
    )


def run_status_dwell(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return status_dwell(t.workflow_logs, t.status_master)


STATUS_DWELL_SQL = "WITH " + CLEAN_LOGS_SQL + """,
x AS (
    SELECT complaint_id, to_status_id, action_datetime,
           coalesce(lead(action_datetime) OVER (PARTITION BY complaint_id ORDER BY action_datetime, workflow_log_id),
                    TIMESTAMP '2026-07-01 00:00:00') AS until
    FROM lg WHERE action_datetime <= TIMESTAMP '2026-07-01 00:00:00'
)
SELECT x.complaint_id, s.status_code,
       """ + sql_half_up("sum(epoch_us(until) - epoch_us(action_datetime))", "60000000", 2, "DECIMAL(12,2)") + """
           AS minutes,
       count(*) AS visits
FROM x LEFT JOIN status_master s ON x.to_status_id = s.status_id
GROUP BY 1, 2"""


# --------------------------------------------------------- transition matrix


def transition_matrix(logs: DataFrame, statuses: DataFrame) -> DataFrame:
    """Counts and probabilities of status moves per tenant, with a flag for
    moves the workflow does not allow."""
    lg = clean_logs(logs).select("complaint_id", "workflow_log_id", "action_datetime", "to_status_id")
    lg = with_code(lg, statuses, "to_status_id", "status_id", {"status_code": "to_code", "tenant_id": "tenant_id"})
    prev = F.lag("to_code").over(_per_complaint())
    first = F.row_number().over(_per_complaint()) == 1
    lg = lg.withColumn("from_code", F.when(first, F.lit("START")).otherwise(prev))
    moves = lg.groupBy("tenant_id", "from_code", "to_code").agg(F.count("*").alias("moves"))
    total = F.sum("moves").over(Window.partitionBy("tenant_id", "from_code"))
    fr, to = F.col("from_code"), F.col("to_code")
    bad = (
        (fr.eqNullSafe(to) & ~to.eqNullSafe(F.lit("IN_PROGRESS")))
        | (fr.isin("REJECTED", "CLOSED") & ~to.eqNullSafe(F.lit("IN_PROGRESS")))
        | ((fr == "START") & ~to.eqNullSafe(F.lit("PENDING")))
    )
    return moves.select(
        "tenant_id", "from_code", "to_code", "moves",
        (F.col("moves") / total).alias("probability"),
        (~F.coalesce(bad, F.lit(False))).alias("allowed"),
    )


def run_transition_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return transition_matrix(t.workflow_logs, t.status_master)


TRANSITION_MATRIX_SQL = "WITH " + CLEAN_LOGS_SQL + """,
x AS (
    SELECT s.tenant_id, s.status_code AS to_code,
           CASE WHEN row_number() OVER w = 1 THEN 'START' ELSE lag(s.status_code) OVER w END AS from_code
    FROM lg LEFT JOIN status_master s ON lg.to_status_id = s.status_id
    WINDOW w AS (PARTITION BY lg.complaint_id ORDER BY lg.action_datetime, lg.workflow_log_id)
),
m AS (SELECT tenant_id, from_code, to_code, count(*) AS moves FROM x GROUP BY 1, 2, 3)
SELECT tenant_id, from_code, to_code, moves,
       moves / sum(moves) OVER (PARTITION BY tenant_id, from_code) AS probability,
       NOT coalesce((from_code IS NOT DISTINCT FROM to_code AND to_code IS DISTINCT FROM 'IN_PROGRESS')
                    OR (from_code IN ('REJECTED', 'CLOSED') AND to_code IS DISTINCT FROM 'IN_PROGRESS')
                    OR (from_code = 'START' AND to_code IS DISTINCT FROM 'PENDING'), false) AS allowed
FROM m"""


# ---------------------------------------------------------------- chain breaks


def status_chain_breaks(logs: DataFrame) -> DataFrame:
    """Rows whose from-status is not the previous row's to-status (or is set
    on a complaint's first row)."""
    lg = clean_logs(logs)
    w = _per_complaint()
    lg = lg.withColumn("expected_status_id", F.lag("to_status_id").over(w)).withColumn(
        "_first", F.row_number().over(w) == 1
    )
    broken = F.when(F.col("_first"), F.col("from_status_id").isNotNull()).otherwise(
        ~F.col("from_status_id").eqNullSafe(F.col("expected_status_id"))
    )
    return lg.where(broken).select(
        "workflow_log_id", "complaint_id", "expected_status_id", F.col("from_status_id").alias("found_status_id")
    )


def run_status_chain_breaks(spark: SparkSession, base_dir: str) -> DataFrame:
    return status_chain_breaks(Tables(spark, base_dir).workflow_logs)


STATUS_CHAIN_BREAKS_SQL = "WITH " + CLEAN_LOGS_SQL + """,
x AS (
    SELECT *, lag(to_status_id) OVER w AS expected_status_id, row_number() OVER w AS rn
    FROM lg WINDOW w AS (PARTITION BY complaint_id ORDER BY action_datetime, workflow_log_id)
)
SELECT workflow_log_id, complaint_id, expected_status_id, from_status_id AS found_status_id
FROM x
WHERE (rn = 1 AND from_status_id IS NOT NULL) OR (rn > 1 AND from_status_id IS DISTINCT FROM expected_status_id)"""


# ------------------------------------------------------------- SCD2 history


def status_history_scd2(logs: DataFrame) -> DataFrame:
    """Validity intervals of each complaint's statuses; the last is open."""
    lg = clean_logs(logs)
    nxt = F.lead("action_datetime").over(_per_complaint())
    return lg.select(
        "complaint_id", "workflow_log_id", F.col("to_status_id").alias("status_id"),
        F.col("action_datetime").alias("valid_from"), nxt.alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def run_status_history_scd2(spark: SparkSession, base_dir: str) -> DataFrame:
    return status_history_scd2(Tables(spark, base_dir).workflow_logs)


STATUS_HISTORY_SCD2_SQL = "WITH " + CLEAN_LOGS_SQL + """
SELECT complaint_id, workflow_log_id, to_status_id AS status_id, action_datetime AS valid_from,
       lead(action_datetime) OVER w AS valid_to, lead(action_datetime) OVER w IS NULL AS is_current
FROM lg WINDOW w AS (PARTITION BY complaint_id ORDER BY action_datetime, workflow_log_id)"""


# ------------------------------------------------------ assignment history


def first_last_assignee(logs: DataFrame) -> DataFrame:
    """First and latest team and officer assigned to each complaint, the
    number of assignments and of team changes between consecutive ones."""
    lg = clean_logs(logs).where((F.col("action") == "ASSIGNED") & F.col("assigned_team_id").isNotNull())
    w = _per_complaint()
    lg = lg.withColumn("_changed", F.lag("assigned_team_id").over(w) != F.col("assigned_team_id"))
    key = F.struct(*[F.col(c) for c in LOG_ORDER])
    return lg.groupBy("complaint_id").agg(
        F.min_by("assigned_team_id", key).alias("first_team_id"),
        F.min_by("assigned_user", key).alias("first_user"),
        F.max_by("assigned_team_id", key).alias("last_team_id"),
        F.max_by("assigned_user", key).alias("last_user"),
        F.count("*").alias("assignments"),
        long_count(F.col("_changed")).alias("team_changes"),
    )


def run_first_last_assignee(spark: SparkSession, base_dir: str) -> DataFrame:
    return first_last_assignee(Tables(spark, base_dir).workflow_logs)


FIRST_LAST_ASSIGNEE_SQL = "WITH " + CLEAN_LOGS_SQL + """,
x AS (
    SELECT *, lag(assigned_team_id) OVER w AS prev_team,
           row_number() OVER w AS rn, count(*) OVER (PARTITION BY complaint_id) AS n
    FROM lg WHERE action = 'ASSIGNED' AND assigned_team_id IS NOT NULL
    WINDOW w AS (PARTITION BY complaint_id ORDER BY action_datetime, workflow_log_id)
)
SELECT complaint_id,
       any_value(assigned_team_id) FILTER (WHERE rn = 1) AS first_team_id,
       any_value(assigned_user) FILTER (WHERE rn = 1) AS first_user,
       any_value(assigned_team_id) FILTER (WHERE rn = n) AS last_team_id,
       any_value(assigned_user) FILTER (WHERE rn = n) AS last_user,
       count(*) AS assignments,
       count(*) FILTER (WHERE prev_team <> assigned_team_id) AS team_changes
FROM x GROUP BY 1"""


# ---------------------------------------------------------------- reopen rate


def reopen_rate(logs: DataFrame, complaints: DataFrame) -> DataFrame:
    """Share of finished complaints that were reopened, and mean reopens,
    per tenant and month of creation."""
    per = clean_logs(logs).groupBy("complaint_id").agg(
        (F.count_if(F.col("action").isin("RESOLVE", "CLOSE")) > 0).alias("finished"),
        F.count_if(F.col("action") == "REOPEN").alias("reopens"),
    )
    cur = current_complaints(complaints).select("complaint_id", "tenant_id", "created_at")
    per = per.where("finished").join(cur, "complaint_id")
    return per.groupBy("tenant_id", month_start("created_at").alias("month")).agg(
        F.count("*").alias("finished"),
        long_count(F.col("reopens") > 0).alias("reopened"),
        (F.count_if(F.col("reopens") > 0) / F.count("*")).alias("reopen_rate"),
        (F.sum("reopens") / F.count("*")).alias("mean_reopens"),
    )


def run_reopen_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return reopen_rate(t.workflow_logs, t.complaints)


REOPEN_RATE_SQL = "WITH " + CURRENT_COMPLAINTS_SQL + "," + CLEAN_LOGS_SQL + """,
p AS (
    SELECT complaint_id, count(*) FILTER (WHERE action IN ('RESOLVE', 'CLOSE')) AS fin,
           count(*) FILTER (WHERE action = 'REOPEN') AS reopens
    FROM lg GROUP BY 1
)
SELECT c.tenant_id, CAST(date_trunc('month', c.created_at) AS DATE) AS month, count(*) AS finished,
       count(*) FILTER (WHERE reopens > 0) AS reopened,
       count(*) FILTER (WHERE reopens > 0) / count(*) AS reopen_rate,
       sum(reopens) / count(*) AS mean_reopens
FROM p JOIN cur c ON p.complaint_id = c.complaint_id
WHERE fin > 0 GROUP BY 1, 2"""


# ------------------------------------------------------ pending reason share


def pending_reason_share(logs: DataFrame, complaints: DataFrame) -> DataFrame:
    """Pauses per tenant and reason, with distinct complaints and the share
    of the tenant's pauses."""
    lg = clean_logs(logs).where(F.col("action") == "PAUSED")
    cur = current_complaints(complaints).select("complaint_id", "tenant_id")
    lg = lg.join(cur, "complaint_id")
    reason = F.trim(F.col("pending_reason"))
    reason = F.when(reason.isNull() | (reason == ""), F.lit("UNSPECIFIED")).otherwise(reason)
    per = lg.groupBy("tenant_id", reason.alias("reason")).agg(
        F.count("*").alias("pauses"), F.count_distinct("complaint_id").alias("complaints")
    )
    share = F.col("pauses") / F.sum("pauses").over(Window.partitionBy("tenant_id"))
    return per.withColumn("share", share)


def run_pending_reason_share(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return pending_reason_share(t.workflow_logs, t.complaints)


PENDING_REASON_SHARE_SQL = "WITH " + CURRENT_COMPLAINTS_SQL + "," + CLEAN_LOGS_SQL + """,
p AS (
    SELECT c.tenant_id, CASE WHEN trim(l.pending_reason) IS NULL OR trim(l.pending_reason) = '' THEN 'UNSPECIFIED'
                             ELSE trim(l.pending_reason) END AS reason, l.complaint_id
    FROM lg l JOIN cur c ON l.complaint_id = c.complaint_id WHERE l.action = 'PAUSED'
),
g AS (SELECT tenant_id, reason, count(*) AS pauses, count(DISTINCT complaint_id) AS complaints FROM p GROUP BY 1, 2)
SELECT tenant_id, reason, pauses, complaints, pauses / sum(pauses) OVER (PARTITION BY tenant_id) AS share FROM g"""


# -------------------------------------------------------- officer throughput


def officer_throughput(logs: DataFrame) -> DataFrame:
    """Actions, assignments, resolutions and closures per acting user, role
    and month (the automation account included)."""
    lg = clean_logs(logs).where(F.col("action_by").isNotNull())
    a = F.col("action")
    return lg.groupBy("action_by", "action_role_id", month_start("action_datetime").alias("month")).agg(
        F.count("*").alias("actions"),
        long_count(a == "ASSIGNED").alias("assigned"),
        long_count(a == "RESOLVE").alias("resolved"),
        long_count(a == "CLOSE").alias("closed"),
        F.count_distinct("complaint_id").alias("complaints"),
    )


def run_officer_throughput(spark: SparkSession, base_dir: str) -> DataFrame:
    return officer_throughput(Tables(spark, base_dir).workflow_logs)


OFFICER_THROUGHPUT_SQL = "WITH " + CLEAN_LOGS_SQL + """
SELECT action_by, action_role_id, CAST(date_trunc('month', action_datetime) AS DATE) AS month,
       count(*) AS actions, count(*) FILTER (WHERE action = 'ASSIGNED') AS assigned,
       count(*) FILTER (WHERE action = 'RESOLVE') AS resolved, count(*) FILTER (WHERE action = 'CLOSE') AS closed,
       count(DISTINCT complaint_id) AS complaints
FROM lg WHERE action_by IS NOT NULL GROUP BY 1, 2, 3"""


# ------------------------------------------------------ status as of a grid


def month_grid_between(lo: F.Column, hi: F.Column, first: str, last: str) -> F.Column:
    """Month starts t with lo < t <= hi, clipped to [first, last] (dates);
    an empty array when there are none. ``lo``/``hi`` are timestamps."""
    start = F.greatest(F.add_months(F.trunc(F.to_date(lo), "month"), 1), F.lit(first).cast("date"))
    hi_month = F.trunc(F.to_date(hi), "month")
    end = F.least(hi_month, F.lit(last).cast("date"))
    return F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))).otherwise(
        F.array().cast("array<date>")
    )


def status_as_of_grid(
    logs: DataFrame,
    complaints: DataFrame,
    statuses: DataFrame,
    first: str = "2025-08-01",
    last: str = "2026-07-01",
) -> DataFrame:
    """Counts of complaints per tenant, month start t and status at t.

    An as-of join without a cross product: each log row holds its
    to-status over (its time, next row's time], so it emits only the
    month starts inside that interval (at most the grid length); the span
    between creation and the first action emits 'NONE'.
    """
    far = ts_lit("9999-12-31 00:00:00")
    cur = current_complaints(complaints).select("complaint_id", "tenant_id", "created_at")
    lg = clean_logs(logs).select("complaint_id", "workflow_log_id", "action_datetime", "to_status_id")
    lg = lg.join(cur, "complaint_id")
    lg = lg.withColumn("_next", F.coalesce(F.lead("action_datetime").over(_per_complaint()), far))
    nxt = F.col("_next")
    lo = F.greatest(F.col("action_datetime"), F.col("created_at"))
    held = lg.select(
        "tenant_id", "to_status_id",
        F.explode(month_grid_between(lo, nxt, first, last)).alias("t"),
    )
    held = with_code(held, statuses, "to_status_id", "status_id", {"status_code": "status_code"}).drop("to_status_id")
    first_at = lg.groupBy("complaint_id").agg(F.min("action_datetime").alias("_first"))
    none = cur.join(first_at, "complaint_id", "left").select(
        "tenant_id",
        F.lit("NONE").alias("status_code"),
        F.explode(month_grid_between(F.col("created_at"), F.coalesce("_first", far), first, last)).alias("t"),
    )
    both = held.select("tenant_id", "t", "status_code").unionByName(none.select("tenant_id", "t", "status_code"))
    return both.groupBy("tenant_id", F.col("t").cast("timestamp_ntz").alias("t"), "status_code").agg(
        F.count("*").alias("complaints")
    )


def run_status_as_of_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return status_as_of_grid(t.workflow_logs, t.complaints, t.status_master)


STATUS_AS_OF_GRID_SQL = "WITH " + CURRENT_COMPLAINTS_SQL + "," + CLEAN_LOGS_SQL + """,
g AS (SELECT unnest(generate_series(TIMESTAMP '2025-08-01', TIMESTAMP '2026-07-01', INTERVAL 1 MONTH)) AS t),
x AS (
    SELECT c.tenant_id, g.t,
           (SELECT l.to_status_id FROM lg l WHERE l.complaint_id = c.complaint_id AND l.action_datetime < g.t
            ORDER BY l.action_datetime DESC, l.workflow_log_id DESC LIMIT 1) AS sid
    FROM cur c JOIN g ON c.created_at < g.t
)
SELECT x.tenant_id, x.t, CASE WHEN x.sid IS NULL THEN 'NONE' ELSE s.status_code END AS status_code,
       count(*) AS complaints
FROM x LEFT JOIN status_master s ON x.sid = s.status_id
GROUP BY 1, 2, 3"""
