"""Service-level tracking: response and resolution targets per complaint.

Each complaint gets two SLA rows, RESPONSE and RESOLUTION, whose targets
come from the complaint's priority. The clock starts at creation; the
response ends at the first assignment, the resolution at the first
RESOLVE or CLOSE after the latest REOPEN. Every status is judged at an
explicit ``as_of`` time so re-runs are reproducible.

Plan shape: logs and current complaints are both hash-partitioned by
complaint_id once; the window that finds the latest reopen and the
aggregation that finds the ends reuse that partitioning, and the small
priority table joins by broadcast. Nothing is keyed by tenant, so a
dominant tenant does not concentrate work in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tambon.functions.time import add_minutes, minutes_between, month_start, ts_lit
from tambon.operators.dedupe import distinct_by_key
from tambon.operators.writers import in_partitions, store_by_date, write_partitions
from tambon.plans.common import (
    CLEAN_LOGS_SQL,
    CURRENT_COMPLAINTS_SQL,
    EXTRACT_TIME,
    clean_logs,
    sql_minutes,
    current_complaints,
    normalised_action,
)
from tambon.session import materialize, scratch_path
from tambon.sources.tables import Tables

SLA_COLUMNS = [
    "complaint_id", "tenant_id", "sla_type", "sla_name", "start_time", "due_time",
    "target_minutes", "elapsed_minutes", "is_breached", "breached_at", "sla_status",
]


def with_ends(current: DataFrame, logs: DataFrame, as_of: str) -> DataFrame:
    """Each row of ``current`` (one per complaint, with ``created_at``) plus
    its first ASSIGNED (``response_end``) and its resolution end: the first
    RESOLVE or CLOSE after the latest REOPEN. Only log rows between the
    complaint's creation and ``as_of`` count; ``logs`` is the raw log.

    Only the actions that can end a target leave the scan. They are shuffled by
    complaint_id once: repeated deliveries name the same complaint, so removing
    them, the left join, the reopen window and the aggregation all reuse that
    partitioning (grouping by every column of ``current`` is grouping by
    complaint_id, since it is unique there).
    """
    lg = logs.select("complaint_id", "workflow_log_id", normalised_action().alias("action"), "action_datetime").where(
        F.col("action").isin("ASSIGNED", "RESOLVE", "CLOSE", "REOPEN") & (F.col("action_datetime") <= ts_lit(as_of)))
    lg = distinct_by_key(lg.repartition("complaint_id"), ["complaint_id", "workflow_log_id"]).drop("workflow_log_id")
    x = current.join(lg, "complaint_id", "left")
    t = F.col("action_datetime")
    valid = (t >= F.col("created_at")) & (t <= ts_lit(as_of))
    last_reopen = F.max(F.when(valid & (F.col("action") == "REOPEN"), t)).over(Window.partitionBy("complaint_id"))
    x = x.withColumn("_last_reopen", last_reopen)
    is_end = valid & F.col("action").isin("RESOLVE", "CLOSE") & (
        F.col("_last_reopen").isNull() | (t > F.col("_last_reopen"))
    )
    return x.groupBy(*current.columns).agg(
        F.min(F.when(valid & (F.col("action") == "ASSIGNED"), t)).alias("response_end"),
        F.min(F.when(is_end, t)).alias("resolution_end"),
    )


def priority_targets(priorities: DataFrame) -> DataFrame:
    return priorities.select("priority_id", "priority_code", "sla_response_time_min", "sla_resolution_time_min")


def response_and_resolution(ends: DataFrame, *kept: str) -> DataFrame:
    """A RESPONSE and a RESOLUTION row of each complaint that has such a target,
    from its targets and ends; the columns ``kept`` stay."""
    rows = ends.select(
        "complaint_id",
        "tenant_id",
        *kept,
        F.col("priority_code").alias("sla_name"),
        F.col("created_at").alias("start_time"),
        F.explode(
            F.array(
                F.struct(
                    F.lit("RESPONSE").alias("sla_type"),
                    F.col("sla_response_time_min").alias("target_minutes"),
                    F.col("response_end").alias("end_time"),
                ),
                F.struct(
                    F.lit("RESOLUTION").alias("sla_type"),
                    F.col("sla_resolution_time_min").alias("target_minutes"),
                    F.col("resolution_end").alias("end_time"),
                ),
            )
        ).alias("s"),
    )
    return rows.select("complaint_id", "tenant_id", *kept, "sla_name", "start_time", "s.*").where(
        F.col("target_minutes").isNotNull()
    )


def sla_tracking(
    complaints: DataFrame, logs: DataFrame, priorities: DataFrame, as_of: str = EXTRACT_TIME
) -> DataFrame:
    """SLA rows of every complaint at ``as_of``.

    ``complaints`` is the raw change extract and ``logs`` the raw workflow
    log; both are cleaned here.
    """
    cur = current_complaints(complaints).where(F.col("created_at") < ts_lit(as_of))
    cur = cur.select("complaint_id", "tenant_id", "priority_id", "created_at")
    cur = cur.join(priority_targets(priorities), "priority_id")
    return judge(response_and_resolution(with_ends(cur, logs, as_of)), as_of)


def with_breach_flag(current: DataFrame, logs: DataFrame, priorities: DataFrame,
                     as_of: str = EXTRACT_TIME) -> DataFrame:
    """Each current complaint row plus ``sla_breached``: whether any of its
    SLA rows at ``as_of`` is breached (false without a known priority, a
    target or when created at or after ``as_of``). Complaint rows and logs
    are joined once, so summaries need no second pass over complaints."""
    now = ts_lit(as_of)
    x = with_ends(current.join(priority_targets(priorities), "priority_id", "left"), logs, as_of)

    def breached(target: str, end: str) -> F.Column:
        due = F.timestamp_add("MINUTE", F.col(target), F.col("created_at"))
        late = F.when(F.col(end).isNotNull(), F.col(end) > due).otherwise(now > due)
        return F.col(target).isNotNull() & late

    flag = (F.col("created_at") < now) & (
        breached("sla_response_time_min", "response_end") | breached("sla_resolution_time_min", "resolution_end")
    )
    return x.withColumn("sla_breached", F.coalesce(flag, F.lit(False))).drop(
        "priority_code", "sla_response_time_min", "sla_resolution_time_min", "response_end", "resolution_end"
    )


def judge(rows: DataFrame, as_of: str | Column) -> DataFrame:
    """Due time, elapsed minutes, breach flag and status of SLA rows that
    carry start_time, target_minutes and end_time (null if not ended)."""
    now = as_of if isinstance(as_of, Column) else ts_lit(as_of)
    due = add_minutes("start_time", "target_minutes")
    rows = rows.withColumn("due_time", due)
    ended = F.col("end_time").isNotNull()
    breached = F.when(ended, F.col("end_time") > F.col("due_time")).otherwise(now > F.col("due_time"))
    return rows.select(
        "complaint_id",
        "tenant_id",
        "sla_type",
        "sla_name",
        "start_time",
        "due_time",
        F.col("target_minutes").cast("int").alias("target_minutes"),
        F.when(ended, minutes_between("start_time", "end_time")).alias("elapsed_minutes"),
        breached.alias("is_breached"),
        F.when(breached, F.col("due_time")).alias("breached_at"),
        F.when(~ended & (now <= F.col("due_time")), F.lit("PENDING"))
        .when(breached, F.lit("BREACHED"))
        .otherwise(F.lit("ON_TIME"))
        .alias("sla_status"),
        "end_time",
    )


def sla_tracking_build(
    complaints: DataFrame, logs: DataFrame, priorities: DataFrame, as_of: str = EXTRACT_TIME
) -> DataFrame:
    """The SLA tracking table keyed by (complaint_id, sla_type)."""
    return sla_tracking(complaints, logs, priorities, as_of).select(*SLA_COLUMNS)


def store_sla(rows: DataFrame, table: str | None = None) -> DataFrame:
    """Store SLA rows by the month of their start and return the whole table. A complaint
    never changes its start, so its rows are replaced and not added again."""
    dated = rows.withColumn("start_month", month_start("start_time"))
    return store_by_date(dated, "sla-tracking", "start_month", table)


def run_sla_tracking_build(spark: SparkSession, base_dir: str, as_of: str = EXTRACT_TIME,
                           table: str | None = None) -> DataFrame:
    """Stores the SLA rows at ``as_of`` in ``table`` and returns its rows."""
    t = Tables(spark, base_dir)
    return store_sla(sla_tracking_build(t.complaints, t.workflow_logs, t.priority_levels, as_of), table).drop("start_month")


def sla_breach_sweep(
    complaints: DataFrame,
    logs: DataFrame,
    priorities: DataFrame,
    prev_as_of: str = "2026-06-30 00:00:00",
    as_of: str = EXTRACT_TIME,
) -> DataFrame:
    """SLA rows that became breached in (prev_as_of, as_of].

    A row qualifies when it is breached at ``as_of``, its due time lies in
    the window and it had not ended by its due time. Adjacent windows never
    share a due time, so a row is reported by exactly one sweep.
    """
    sla = sla_tracking(complaints, logs, priorities, as_of)
    in_window = (F.col("due_time") > ts_lit(prev_as_of)) & (F.col("due_time") <= ts_lit(as_of))
    not_ended_by_due = F.col("end_time").isNull() | (F.col("end_time") > F.col("due_time"))
    overdue_until = F.coalesce(F.col("end_time"), ts_lit(as_of))
    return sla.where(F.col("is_breached") & in_window & not_ended_by_due).select(
        "complaint_id",
        "tenant_id",
        "sla_type",
        "due_time",
        "breached_at",
        minutes_between("due_time", overdue_until).alias("minutes_overdue"),
    )


def mark_breached(stored: DataFrame, found: DataFrame, table: str) -> None:
    """Mark the rows that a sweep found as breached in the SLA table at
    ``table``, of which ``stored`` are the rows. Only months that hold
    such a row are written, and their other rows keep their values."""
    keys = ["complaint_id", "sla_type"]
    hits = found.select(*keys, F.col("breached_at").alias("_at"))
    months = stored.join(hits, keys, "left_semi")
    rows = stored.where(in_partitions(months, "start_month")).join(hits, keys, "left")
    hit = F.col("_at").isNotNull()
    marked = rows.select(
        *[c for c in stored.columns if c not in ("is_breached", "breached_at", "sla_status")],
        (hit | F.col("is_breached")).alias("is_breached"),
        F.coalesce("_at", "breached_at").alias("breached_at"),
        F.when(hit, F.lit("BREACHED")).otherwise(F.col("sla_status")).alias("sla_status"),
    )
    # a copy first: the months are replaced in the table they are read from
    write_partitions(materialize(marked, "sla-marked"), table, "start_month")


def run_sla_breach_sweep(spark: SparkSession, base_dir: str, prev_as_of: str = "2026-06-30 00:00:00",
                         as_of: str = EXTRACT_TIME, table: str | None = None) -> DataFrame:
    """Finds the rows that became breached since the previous sweep, marks
    them in the SLA table and returns them. Without a ``table``, one is built
    as it stood at the previous sweep."""
    t = Tables(spark, base_dir)
    found = materialize(sla_breach_sweep(t.complaints, t.workflow_logs, t.priority_levels, prev_as_of, as_of), "sla-sweep")
    if table is None:
        table = scratch_path(spark, "sla-tracking")
        stored = store_sla(sla_tracking_build(t.complaints, t.workflow_logs, t.priority_levels, prev_as_of), table)
    else:
        stored = spark.read.parquet(table)
    mark_breached(stored, found, table)
    return found


def breach_queue(
    complaints: DataFrame,
    logs: DataFrame,
    priorities: DataFrame,
    as_of: str = "2026-06-25 00:00:00",
    n: int = 100,
) -> DataFrame:
    """Per tenant, the n pending SLA items due soonest at ``as_of``.

    The row_number filter is planned as a window group limit, so each task
    keeps only its own top n per tenant before the shuffle; a dominant
    tenant sends at most n rows per task across the network.
    """
    sla = sla_tracking(complaints, logs, priorities, as_of).where(F.col("sla_status") == "PENDING")
    w = Window.partitionBy("tenant_id").orderBy("due_time", "complaint_id", "sla_type")
    return (
        sla.withColumn("pos", F.row_number().over(w))
        .where(F.col("pos") <= n)
        .select(
            "tenant_id",
            F.col("pos").cast("int").alias("pos"),
            "complaint_id",
            "sla_type",
            "due_time",
            minutes_between(ts_lit(as_of), "due_time").alias("minutes_left"),
        )
    )


def run_breach_queue(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return breach_queue(t.complaints, t.workflow_logs, t.priority_levels)


def response_within_target(complaints: DataFrame, logs: DataFrame, priorities: DataFrame) -> DataFrame:
    """Whether each complaint's first assignment came within its response
    target after the first submission (a batch interval join: both ends
    come from one complaint's log rows, so it is an equi-join on
    complaint_id with a time-range condition)."""
    cur = current_complaints(complaints).select("complaint_id", "tenant_id", "priority_id")
    prio = priorities.where(F.col("sla_response_time_min").isNotNull()).select(
        "priority_id", F.col("sla_response_time_min").alias("target_minutes")
    )
    cur = cur.join(prio, "priority_id")
    lg = clean_logs(logs).select("complaint_id", "action", "action_datetime")
    submits = lg.where(F.col("action") == "SUBMIT").groupBy("complaint_id").agg(
        F.min("action_datetime").alias("submit_at")
    )
    assigned = lg.where(F.col("action") == "ASSIGNED").select(
        "complaint_id", F.col("action_datetime").alias("_at")
    )
    base = cur.join(submits, "complaint_id")
    deadline = add_minutes("submit_at", "target_minutes")
    hits = (
        base.join(assigned, "complaint_id")
        .where((F.col("_at") >= F.col("submit_at")) & (F.col("_at") <= deadline))
        .groupBy("complaint_id")
        .agg(F.min("_at").alias("assigned_at"))
    )
    return base.join(hits, "complaint_id", "left").select(
        "complaint_id",
        "tenant_id",
        "submit_at",
        "assigned_at",
        F.col("target_minutes").cast("int").alias("target_minutes"),
        F.col("assigned_at").isNotNull().alias("within_target"),
    )


def run_response_within_target(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return response_within_target(t.complaints, t.workflow_logs, t.priority_levels)


# Reference SQL (DuckDB dialect) for the SLA rows at the extract time.
# ``sla`` is a CTE usable after ``cur`` and ``lg`` of plans.common.
SLA_ROWS_SQL = """
base AS (
    SELECT c.complaint_id, c.tenant_id, c.created_at, p.priority_code,
           p.sla_response_time_min, p.sla_resolution_time_min
    FROM cur c JOIN priority_levels p ON c.priority_id = p.priority_id
    WHERE c.created_at < TIMESTAMP '{as_of}'
),
v AS (
    SELECT l.complaint_id, l.action, l.action_datetime
    FROM lg l JOIN base b ON l.complaint_id = b.complaint_id
    WHERE l.action_datetime >= b.created_at AND l.action_datetime <= TIMESTAMP '{as_of}'
),
reo AS (SELECT complaint_id, max(action_datetime) AS last_reopen FROM v WHERE action = 'REOPEN' GROUP BY 1),
ends AS (
    SELECT v.complaint_id,
           min(CASE WHEN action = 'ASSIGNED' THEN action_datetime END) AS response_end,
           min(CASE WHEN action IN ('RESOLVE', 'CLOSE')
                     AND (reo.last_reopen IS NULL OR action_datetime > reo.last_reopen)
                    THEN action_datetime END) AS resolution_end
    FROM v LEFT JOIN reo ON v.complaint_id = reo.complaint_id
    GROUP BY 1
),
raw AS (
    SELECT b.complaint_id, b.tenant_id, 'RESPONSE' AS sla_type, b.priority_code AS sla_name,
           b.created_at AS start_time, b.sla_response_time_min AS target_minutes, e.response_end AS end_time
    FROM base b LEFT JOIN ends e ON b.complaint_id = e.complaint_id
    WHERE b.sla_response_time_min IS NOT NULL
    UNION ALL
    SELECT b.complaint_id, b.tenant_id, 'RESOLUTION', b.priority_code, b.created_at,
           b.sla_resolution_time_min, e.resolution_end
    FROM base b LEFT JOIN ends e ON b.complaint_id = e.complaint_id
    WHERE b.sla_resolution_time_min IS NOT NULL
),
due AS (SELECT *, start_time + to_minutes(target_minutes) AS due_time FROM raw),
sla AS (
    SELECT complaint_id, tenant_id, sla_type, sla_name, start_time, due_time,
           CAST(target_minutes AS INTEGER) AS target_minutes,
           CASE WHEN end_time IS NOT NULL
                THEN """ + sql_minutes("start_time", "end_time") + """
           END AS elapsed_minutes,
           CASE WHEN end_time IS NOT NULL THEN end_time > due_time
                ELSE TIMESTAMP '{as_of}' > due_time END AS is_breached,
           end_time
    FROM due
),
sla_j AS (
    SELECT *, CASE WHEN is_breached THEN due_time END AS breached_at,
           CASE WHEN end_time IS NULL AND TIMESTAMP '{as_of}' <= due_time THEN 'PENDING'
                WHEN is_breached THEN 'BREACHED' ELSE 'ON_TIME' END AS sla_status
    FROM sla
)"""


def sla_rows_sql(as_of: str = EXTRACT_TIME) -> str:
    """The CTE chain ``cur, lg, ..., sla_j`` at a given time."""
    return "WITH " + CURRENT_COMPLAINTS_SQL + "," + CLEAN_LOGS_SQL + "," + SLA_ROWS_SQL.format(as_of=as_of)


SLA_TRACKING_BUILD_SQL = sla_rows_sql() + """
SELECT complaint_id, tenant_id, sla_type, sla_name, start_time, due_time, target_minutes,
       elapsed_minutes, is_breached, breached_at, sla_status
FROM sla_j"""

SLA_BREACH_SWEEP_SQL = sla_rows_sql() + """
SELECT complaint_id, tenant_id, sla_type, due_time, breached_at,
       """ + sql_minutes("due_time", "coalesce(end_time, TIMESTAMP '2026-07-01 00:00:00')") + """ AS minutes_overdue
FROM sla_j
WHERE is_breached AND due_time > TIMESTAMP '2026-06-30 00:00:00'
  AND due_time <= TIMESTAMP '2026-07-01 00:00:00'"""

BREACH_QUEUE_SQL = sla_rows_sql("2026-06-25 00:00:00") + """
SELECT tenant_id, CAST(pos AS INTEGER) AS pos, complaint_id, sla_type, due_time,
       """ + sql_minutes("TIMESTAMP '2026-06-25 00:00:00'", "due_time") + """ AS minutes_left
FROM (
    SELECT *, row_number() OVER (PARTITION BY tenant_id ORDER BY due_time, complaint_id, sla_type) AS pos
    FROM sla_j WHERE sla_status = 'PENDING'
) WHERE pos <= 100"""

RESPONSE_WITHIN_TARGET_SQL = "WITH " + CURRENT_COMPLAINTS_SQL + "," + CLEAN_LOGS_SQL + """,
base AS (
    SELECT c.complaint_id, c.tenant_id, p.sla_response_time_min AS target_minutes
    FROM cur c JOIN priority_levels p ON c.priority_id = p.priority_id
    WHERE p.sla_response_time_min IS NOT NULL
),
sub AS (SELECT complaint_id, min(action_datetime) AS submit_at FROM lg WHERE action = 'SUBMIT' GROUP BY 1),
j AS (
    SELECT b.complaint_id, b.tenant_id, s.submit_at, b.target_minutes,
           (SELECT min(l.action_datetime) FROM lg l
             WHERE l.complaint_id = b.complaint_id AND l.action = 'ASSIGNED'
               AND l.action_datetime >= s.submit_at
               AND l.action_datetime <= s.submit_at + to_minutes(b.target_minutes)) AS assigned_at
    FROM base b JOIN sub s ON b.complaint_id = s.complaint_id
)
SELECT complaint_id, tenant_id, submit_at, assigned_at, CAST(target_minutes AS INTEGER) AS target_minutes,
       assigned_at IS NOT NULL AS within_target
FROM j"""


def sla_compliance_by_priority(
    complaints: DataFrame, logs: DataFrame, priorities: DataFrame, as_of: str = EXTRACT_TIME
) -> DataFrame:
    """SLA outcome per tenant, priority, SLA type and month of the start:
    rows, on time, breached and pending, the on-time share of judged rows
    (decimal(5,2), 0 when none is judged) and the exact median elapsed
    minutes of ended rows."""
    from tambon.functions.numeric import ratio_half_up
    from tambon.functions.time import month_start

    s = sla_tracking(complaints, logs, priorities, as_of)
    st = F.col("sla_status")
    agg = s.groupBy("tenant_id", "sla_name", "sla_type", month_start("start_time").alias("month")).agg(
        F.count("*").alias("rows"),
        F.count_if(st == "ON_TIME").alias("on_time"),
        F.count_if(st == "BREACHED").alias("breached"),
        F.count_if(st == "PENDING").alias("pending"),
        F.percentile(F.col("elapsed_minutes").cast("double"), 0.5).alias("median_elapsed_minutes"),
    )
    pct = ratio_half_up(100 * F.col("on_time"), F.col("on_time") + F.col("breached"), 2, 5)
    return agg.withColumn("on_time_pct", F.coalesce(pct, F.lit(0).cast("decimal(5,2)")))


def run_sla_compliance_by_priority(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return sla_compliance_by_priority(t.complaints, t.workflow_logs, t.priority_levels)


SLA_COMPLIANCE_BY_PRIORITY_SQL = sla_rows_sql() + """
SELECT tenant_id, sla_name, sla_type, CAST(date_trunc('month', start_time) AS DATE) AS month, count(*) AS rows,
       count(*) FILTER (WHERE sla_status = 'ON_TIME') AS on_time,
       count(*) FILTER (WHERE sla_status = 'BREACHED') AS breached,
       count(*) FILTER (WHERE sla_status = 'PENDING') AS pending,
       quantile_cont(CAST(elapsed_minutes AS DOUBLE), 0.5) AS median_elapsed_minutes,
       CAST(CASE WHEN count(*) FILTER (WHERE sla_status IN ('ON_TIME', 'BREACHED')) = 0 THEN 0
                 ELSE (count(*) FILTER (WHERE sla_status = 'ON_TIME') * 20000
                       + count(*) FILTER (WHERE sla_status IN ('ON_TIME', 'BREACHED')))
                      // (2 * count(*) FILTER (WHERE sla_status IN ('ON_TIME', 'BREACHED'))) / 100.0 END
            AS DECIMAL(5,2)) AS on_time_pct
FROM sla_j GROUP BY 1, 2, 3, 4"""


def team_sla_breaches(
    complaints: DataFrame, logs: DataFrame, priorities: DataFrame, teams: DataFrame, as_of: str = EXTRACT_TIME
) -> DataFrame:
    """Breached SLA rows per tenant, currently assigned team and month of
    the due time, with how many of them are still without an end."""
    s = sla_tracking(complaints, logs, priorities, as_of).where(F.col("is_breached"))
    team = current_complaints(complaints).select("complaint_id", F.col("assigned_team_id").alias("team_id"))
    s = s.join(team, "complaint_id", "left")
    s = s.join(teams.select("team_id", "team_code"), "team_id", "left")
    return s.groupBy("tenant_id", "team_id", "team_code", F.trunc(F.to_date("due_time"), "month").alias("month")).agg(
        F.count("*").alias("breached_rows"),
        F.count_if(F.col("end_time").isNull()).alias("still_open"),
        F.count_distinct("complaint_id").alias("complaints"),
    )


def run_team_sla_breaches(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return team_sla_breaches(t.complaints, t.workflow_logs, t.priority_levels, t.teams)


TEAM_SLA_BREACHES_SQL = sla_rows_sql() + """
SELECT s.tenant_id, c.assigned_team_id AS team_id, t.team_code, CAST(date_trunc('month', s.due_time) AS DATE) AS month,
       count(*) AS breached_rows, count(*) FILTER (WHERE s.end_time IS NULL) AS still_open,
       count(DISTINCT s.complaint_id) AS complaints
FROM sla_j s JOIN cur c ON s.complaint_id = c.complaint_id LEFT JOIN teams t ON c.assigned_team_id = t.team_id
WHERE s.is_breached GROUP BY 1, 2, 3, 4"""


def channel_response_times(
    complaints: DataFrame, logs: DataFrame, channels: DataFrame, as_of: str = EXTRACT_TIME
) -> DataFrame:
    """First-response times per tenant, intake channel ('NONE' when the
    channel is null or unknown) and month of creation: complaints, those
    assigned by ``as_of``, and the exact median and 90th percentile of the
    minutes from creation to the first assignment."""
    from tambon.functions.time import month_start
    from tambon.plans.common import with_code

    cur = current_complaints(complaints).where(F.col("created_at") < ts_lit(as_of)).select(
        "complaint_id", "tenant_id", "channel_id", "created_at")
    x = with_ends(cur, logs, as_of)
    x = with_code(x, channels, "channel_id", "channel_id", {"channel_code": "channel_code"})
    minutes = F.timestamp_diff("SECOND", F.col("created_at"), F.col("response_end")) / 60.0
    return x.groupBy(
        "tenant_id", F.coalesce("channel_code", F.lit("NONE")).alias("channel_code"),
        month_start("created_at").alias("month"),
    ).agg(
        F.count("*").alias("complaints"),
        F.count("response_end").alias("responded"),
        F.percentile(minutes, 0.5).alias("median_response_minutes"),
        F.percentile(minutes, 0.9).alias("p90_response_minutes"),
    )


def run_channel_response_times(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return channel_response_times(t.complaints, t.workflow_logs, t.channels)


CHANNEL_RESPONSE_TIMES_SQL = "WITH " + CURRENT_COMPLAINTS_SQL + "," + CLEAN_LOGS_SQL + """,
c AS (SELECT complaint_id, tenant_id, channel_id, created_at FROM cur
      WHERE created_at < TIMESTAMP '2026-07-01 00:00:00'),
r AS (SELECT c.complaint_id, min(l.action_datetime) AS response_end
      FROM c JOIN lg l ON l.complaint_id = c.complaint_id
      WHERE l.action = 'ASSIGNED' AND l.action_datetime >= c.created_at
        AND l.action_datetime <= TIMESTAMP '2026-07-01 00:00:00'
      GROUP BY 1),
x AS (SELECT c.*, r.response_end, (epoch(r.response_end) - epoch(c.created_at)) / 60.0 AS m
      FROM c LEFT JOIN r ON c.complaint_id = r.complaint_id)
SELECT x.tenant_id, coalesce(h.channel_code, 'NONE') AS channel_code,
       CAST(date_trunc('month', x.created_at) AS DATE) AS month, count(*) AS complaints,
       count(x.response_end) AS responded, quantile_cont(m, 0.5) AS median_response_minutes,
       quantile_cont(m, 0.9) AS p90_response_minutes
FROM x LEFT JOIN channels h ON x.channel_id = h.channel_id GROUP BY 1, 2, 3"""


def sla_pause_adjusted(
    complaints: DataFrame, logs: DataFrame, priorities: DataFrame, statuses: DataFrame, as_of: str = EXTRACT_TIME
) -> DataFrame:
    """SLA rows with the time spent in PAUSED taken out: the minutes each
    row's clock ran while the complaint's status was PAUSED (status
    intervals from consecutive log rows, clipped to the row's start and its
    end or ``as_of``), the elapsed minutes without them and the status they
    give (BREACHED above the target, else ON_TIME when ended or PENDING)."""
    from tambon.plans.common import with_code

    now = ts_lit(as_of)
    sla = sla_tracking(complaints, logs, priorities, as_of).select(
        "complaint_id", "tenant_id", "sla_type", "target_minutes", "start_time", "elapsed_minutes", "end_time")
    lg = clean_logs(logs).where(F.col("action_datetime") <= now).select(
        "complaint_id", "workflow_log_id", "action_datetime", "to_status_id")
    w = Window.partitionBy("complaint_id").orderBy("action_datetime", "workflow_log_id")
    lg = lg.withColumn("_until", F.coalesce(F.lead("action_datetime").over(w), now))
    lg = with_code(lg, statuses, "to_status_id", "status_id", {"status_code": "_code"})
    paused = lg.where(F.col("_code") == "PAUSED").select(
        "complaint_id", F.col("action_datetime").alias("_from"), "_until")
    stop = F.coalesce(F.col("end_time"), now)
    j = sla.join(paused, "complaint_id", "left")
    overlap = F.greatest(
        F.timestamp_diff("MICROSECOND", F.greatest("_from", "start_time"), F.least("_until", stop)), F.lit(0))
    per = j.groupBy("complaint_id", "tenant_id", "sla_type", "target_minutes", "start_time", "elapsed_minutes",
                    "end_time").agg(F.coalesce(F.sum(overlap), F.lit(0)).alias("_paused_us"))
    run_us = F.timestamp_diff("MICROSECOND", F.col("start_time"), stop) - F.col("_paused_us")
    limit_us = F.col("target_minutes").cast("long") * 60_000_000
    status = F.when(run_us > limit_us, "BREACHED").when(F.col("end_time").isNotNull(), "ON_TIME").otherwise("PENDING")

    def to_min(us: F.Column) -> F.Column:
        return (us.cast("decimal(38,0)") / F.lit(60_000_000)).cast("decimal(10,2)")

    return per.select(
        "complaint_id", "tenant_id", "sla_type", "target_minutes", "elapsed_minutes",
        to_min(F.col("_paused_us")).alias("paused_minutes"),
        F.when(F.col("end_time").isNotNull(), to_min(run_us)).alias("adjusted_minutes"),
        status.alias("adjusted_status"),
    )


def run_sla_pause_adjusted(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return sla_pause_adjusted(t.complaints, t.workflow_logs, t.priority_levels, t.status_master)


SLA_PAUSE_ADJUSTED_SQL = sla_rows_sql() + """,
iv AS (
    SELECT complaint_id, action_datetime AS f, to_status_id,
           coalesce(lead(action_datetime) OVER (PARTITION BY complaint_id ORDER BY action_datetime, workflow_log_id),
                    TIMESTAMP '2026-07-01 00:00:00') AS u
    FROM lg WHERE action_datetime <= TIMESTAMP '2026-07-01 00:00:00'
),
p AS (SELECT iv.* FROM iv JOIN status_master s ON iv.to_status_id = s.status_id WHERE s.status_code = 'PAUSED'),
x AS (
    SELECT j.complaint_id, j.tenant_id, j.sla_type, j.target_minutes, j.elapsed_minutes, j.start_time, j.end_time,
           coalesce(sum(greatest(0, epoch_us(least(p.u, coalesce(j.end_time, TIMESTAMP '2026-07-01 00:00:00')))
                                    - epoch_us(greatest(p.f, j.start_time)))), 0) AS pus
    FROM sla_j j LEFT JOIN p ON j.complaint_id = p.complaint_id
    GROUP BY 1, 2, 3, 4, 5, 6, 7
),
y AS (SELECT *, epoch_us(coalesce(end_time, TIMESTAMP '2026-07-01 00:00:00')) - epoch_us(start_time) - pus AS run_us
      FROM x)
SELECT complaint_id, tenant_id, sla_type, target_minutes, elapsed_minutes,
       CAST(round(pus / 60000000.0, 2) AS DECIMAL(10,2)) AS paused_minutes,
       CASE WHEN end_time IS NOT NULL THEN CAST(round(run_us / 60000000.0, 2) AS DECIMAL(10,2)) END AS adjusted_minutes,
       CASE WHEN run_us > CAST(target_minutes AS BIGINT) * 60000000 THEN 'BREACHED'
            WHEN end_time IS NOT NULL THEN 'ON_TIME' ELSE 'PENDING' END AS adjusted_status
FROM y"""
