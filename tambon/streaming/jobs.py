"""Streaming jobs over the log feeds (Structured Streaming, file source).

Every job reads its feed as a stream of parquet files with a fixed
schema, keeps its progress in a checkpoint folder and writes through
``foreachBatch`` into ledger-backed tables (see ``streaming.ledger``), so
a run can stop at any point and resume without loss or double counting.
``trigger_once=True`` runs one scheduled pass: process what is new, then
stop (``availableNow``); otherwise the query keeps running.

Results that aggregate over time are recomputed per micro-batch only for
the dates the batch touched, from the de-duplicated ledger, which makes
late rows count no matter how late they arrive.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from tambon.operators.writers import in_partitions
from tambon.plans.common import normalised_action, with_code
from tambon.session import materialize, scratch_path
from tambon.plans.workflow import validate_logs, _valid_columns
from tambon.plans.api import clean_requests
from tambon.sources.schemas import API_LOGS, COMPLAINTS, WORKFLOW_LOGS
from tambon.streaming.ledger import append_distinct, append_new, ledger_rows, overwrite_partitions, read_or_none


PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKS = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def file_stream(spark: SparkSession, src_dir: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """A stream of the parquet files that appear under ``src_dir``."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(src_dir)


def run_stream(df: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
               trigger_once: bool = True, name: str | None = None, output_mode: str = "append"):
    """Start ``df`` with a foreachBatch handler; with ``trigger_once`` wait
    until everything available is processed and return."""
    w = df.writeStream.outputMode(output_mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    if trigger_once:
        q = w.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return w.start()


@contextmanager
def state_on_disk(spark: SparkSession):
    """Streams started within the block keep their state in RocksDB, so that it
    need not fit in memory; a started query has its own copy of the setting."""
    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKS)
    try:
        yield
    finally:
        spark.conf.set(PROVIDER, before)


# ------------------------------------------------------------ log ingestion


def log_ingest_stream(spark: SparkSession, src_dir: str, complaints: DataFrame, out_dir: str,
                      checkpoint: str, trigger_once: bool = True):
    """Validated workflow rows appended by action date to
    ``out_dir/workflow_logs``; invalid rows, with their rule, to
    ``out_dir/workflow_logs_quarantine``. Each workflow_log_id is written
    once however often or late it is delivered."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = materialize(validate_logs(batch, complaints), "checked-logs")  # each id once
        valid = _valid_columns(checked.where(F.col("rule").isNull()))
        bad = checked.where(F.col("rule").isNotNull()).drop("action")
        append_distinct(valid, f"{out_dir}/workflow_logs", ["workflow_log_id"], "action_date")
        append_distinct(bad, f"{out_dir}/workflow_logs_quarantine", ["workflow_log_id"], "action_date")

    return run_stream(file_stream(spark, src_dir, WORKFLOW_LOGS), handle, checkpoint, trigger_once)


def log_dedup_stream(spark: SparkSession, src_dir: str, out_dir: str, checkpoint: str, trigger_once: bool = True):
    """Each workflow_log_id once, all source columns unchanged, in
    ``out_dir/workflow_logs_distinct`` (partitioned by ``log_date``)."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        append_new(batch.withColumn("log_date", F.to_date("action_datetime")),
                   f"{out_dir}/workflow_logs_distinct", ["workflow_log_id"], "log_date")

    return run_stream(file_stream(spark, src_dir, WORKFLOW_LOGS), handle, checkpoint, trigger_once)


def read_dedup_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/workflow_logs_distinct").select(*[f.name for f in WORKFLOW_LOGS.fields])


# ---------------------------------------------------- daily action counts


def _action_rows(batch: DataFrame) -> DataFrame:
    return batch.select(
        "workflow_log_id", "to_status_id", "action_datetime",
        normalised_action().alias("action"), F.to_date("action_datetime").alias("day"),
    )


def daily_action_counts_stream(spark: SparkSession, src_dir: str, statuses: DataFrame | None, out_dir: str,
                               checkpoint: str, trigger_once: bool = True):
    """Distinct actions per (day, action) -- and per tenant of the row's
    to-status when ``statuses`` is given -- kept current in
    ``out_dir/action_counts`` (partitioned by day). Each micro-batch adds its
    new ids to the ledger and recounts only the days it touched. The ledger
    has each id once, so its rows are counted where they are read."""
    ledger = f"{out_dir}/action_ledger"
    unused = ["action_datetime"] + (["to_status_id"] if statuses is None else [])

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = append_new(_action_rows(batch).drop(*unused), ledger, ["workflow_log_id"], "day")
        days = new.select("day").distinct()
        rows = ledger_rows(spark, ledger, days, "day")
        keys = ["day", "action"]
        if statuses is not None:
            rows = with_code(rows, statuses, "to_status_id", "status_id", {"tenant_id": "tenant_id"})
            keys = ["tenant_id"] + keys
        counts = rows.groupBy(*keys).agg(F.count("workflow_log_id").alias("actions"))
        overwrite_partitions(counts, f"{out_dir}/action_counts", "day")

    return run_stream(file_stream(spark, src_dir, WORKFLOW_LOGS), handle, checkpoint, trigger_once)


def read_action_counts(spark: SparkSession, out_dir: str, with_tenant: bool = True) -> DataFrame:
    df = read_or_none(spark, f"{out_dir}/action_counts")
    cols = (["tenant_id"] if with_tenant else []) + ["day", "action", "actions"]
    return df.select(*cols)


# ------------------------------------------------------ sliding submit rate


def sliding_submit_rate_stream(spark: SparkSession, src_dir: str, statuses: DataFrame, out_dir: str,
                               checkpoint: str, length_min: int = 60, slide_min: int = 15,
                               threshold: int = 40, trigger_once: bool = True):
    """Submissions per tenant in sliding windows (``length_min`` long,
    starting every ``slide_min``), with an alert flag, in
    ``out_dir/submit_rate`` partitioned by the window's start date."""
    ledger = f"{out_dir}/submit_ledger"
    win = f"{length_min} minutes"
    slide = f"{slide_min} minutes"

    def handle(batch: DataFrame, batch_id: int) -> None:
        subs = _action_rows(batch).where(F.col("action") == "SUBMIT")
        new = append_new(subs, ledger, ["workflow_log_id"], "day")
        # a touched day changes windows starting that day and late on the
        # day before; those windows also hold rows of the following day
        days = new.select("day").distinct()
        target = days.unionByName(days.select(F.date_sub("day", 1).alias("day"))).distinct()
        read_days = target.unionByName(days.select(F.date_add("day", 1).alias("day"))).distinct()
        rows = ledger_rows(spark, ledger, read_days, "day")
        rows = with_code(rows, statuses, "to_status_id", "status_id", {"tenant_id": "tenant_id"})
        w = F.window(F.col("action_datetime").cast("timestamp"), win, slide)
        counts = rows.groupBy("tenant_id", w.alias("w")).agg(F.count_distinct("workflow_log_id").alias("submissions"))
        counts = counts.select(
            "tenant_id",
            F.col("w.start").cast("timestamp_ntz").alias("window_start"),
            F.col("w.end").cast("timestamp_ntz").alias("window_end"),
            "submissions", (F.col("submissions") >= threshold).alias("alert"),
        ).withColumn("start_day", F.to_date("window_start"))
        counts = counts.join(F.broadcast(target.select(F.col("day").alias("start_day"))), "start_day", "left_semi")
        overwrite_partitions(counts, f"{out_dir}/submit_rate", "start_day")

    return run_stream(file_stream(spark, src_dir, WORKFLOW_LOGS), handle, checkpoint, trigger_once)


def read_submit_rate(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/submit_rate").select(
        "tenant_id", "window_start", "window_end", "submissions", "alert")


# ------------------------------------------------------------ static enrich


def static_enrich_stream(spark: SparkSession, src_dir: str, statuses: DataFrame, teams: DataFrame, out_dir: str,
                         checkpoint: str, trigger_once: bool = True):
    """Workflow actions joined (stream-static) with status, team and tenant
    lookups, each log id once, in ``out_dir/enriched_actions``."""
    s = file_stream(spark, src_dir, WORKFLOW_LOGS)
    s = with_code(s, statuses, "to_status_id", "status_id", {"tenant_id": "tenant_id", "status_code": "to_status_code"})
    s = with_code(s, statuses, "from_status_id", "status_id", {"status_code": "from_status_code"})
    s = with_code(s, teams, "assigned_team_id", "team_id", {"team_code": "team_code", "team_name": "team_name"})
    s = s.select(
        "workflow_log_id", "complaint_id", "action_datetime", normalised_action().alias("action"), "tenant_id",
        "from_status_code", "to_status_code", "team_code", "team_name",
        F.to_date("action_datetime").alias("log_date"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_new(batch, f"{out_dir}/enriched_actions", ["workflow_log_id"], "log_date")

    return run_stream(s, handle, checkpoint, trigger_once)


def read_enriched(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/enriched_actions").drop("log_date")


# -------------------------------------------------------------- case state

CASE_STATE_SCHEMA = StructType([
    StructField("complaint_id", StringType()), StructField("actions", LongType()),
    StructField("reopens", LongType()), StructField("last_status_id", StringType()),
    StructField("last_action_at", TimestampNTZType()),
])


def case_state_stream(spark: SparkSession, src_dir: str, out_dir: str, checkpoint: str, trigger_once: bool = True):
    """Running per-complaint state (action count, reopen count, latest
    status and time). The stream's state holds, per complaint, the ids already
    counted and the latest action; every micro-batch upserts the changed
    complaints into ``out_dir/case_state`` (partitioned by a hash bucket of
    the complaint id)."""
    s = file_stream(spark, src_dir, WORKFLOW_LOGS)
    reopen = F.coalesce(normalised_action() == "REOPEN", F.lit(False))
    states = s.groupBy("complaint_id").agg(
        F.collect_set(F.struct("workflow_log_id", reopen.alias("reopen"))).alias("seen"),
        F.max(F.struct("action_datetime", "workflow_log_id", "to_status_id")).alias("last"),
    ).select(
        "complaint_id", F.size("seen").cast("long").alias("actions"),
        F.size(F.filter("seen", lambda x: x["reopen"])).cast("long").alias("reopens"),
        F.col("last.to_status_id").alias("last_status_id"), F.col("last.action_datetime").alias("last_action_at"),
    )
    path = f"{out_dir}/case_state"

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_by_key(spark, batch, path, "complaint_id")

    with state_on_disk(spark):
        return run_stream(states, handle, checkpoint, trigger_once, output_mode="update")


KEY_BUCKETS = 32


def upsert_by_key(spark: SparkSession, rows: DataFrame, path: str, key: str, buckets: int = KEY_BUCKETS,
                  replaced: DataFrame | None = None) -> None:
    """Replace the rows of ``rows``' keys in the table at ``path`` (parquet
    partitioned by a hash bucket of the key), rewriting touched buckets only.
    The merged buckets are materialised first, because they are read from
    the same path they replace. ``replaced`` has the keys whose old rows go,
    where some of them have no new row; it should be stored. Without it
    ``rows`` are stored here, as their keys are read before them."""
    rows = rows.withColumn("key_bucket", key_bucket(key, buckets))
    if replaced is None:
        rows = replaced = materialize(rows, "upsert-rows")
    old = read_or_none(spark, path)
    if old is not None:
        gone = replaced.select(key, key_bucket(key, buckets).alias("key_bucket"))
        touched = gone.select("key_bucket").distinct()
        keep = old.join(F.broadcast(touched), "key_bucket", "left_semi").join(gone.select(key), key, "left_anti")
        # written once to the checkpoint folder before it replaces the buckets it read
        rows = materialize(keep.unionByName(rows), "upsert")
    overwrite_partitions(rows, path, "key_bucket")


def read_case_state(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/case_state").select(*[f.name for f in CASE_STATE_SCHEMA.fields])


# ------------------------------------------------- daily summary upserts


def upsert_daily_summary_stream(spark: SparkSession, src_dir: str, logs: DataFrame, priorities: DataFrame,
                                statuses: DataFrame, channels: DataFrame, out_dir: str, checkpoint: str,
                                as_of: str = "2026-07-01 00:00:00", trigger_once: bool = True):
    """Daily complaint summary kept current from the complaint change
    stream. Complaint versions go to a version ledger partitioned by
    creation date (a complaint's creation date never changes); each batch
    recomputes the summary rows of the creation dates it touched from the
    newest version of every complaint of those dates, and replaces those
    date partitions. Replaying a batch changes nothing."""
    from tambon.plans.summaries import daily_complaint_summary

    ledger = f"{out_dir}/complaint_versions"

    def handle(batch: DataFrame, batch_id: int) -> None:
        b = batch.withColumn("created_day", F.to_date("created_at"))
        new = append_new(b, ledger, ["complaint_id", "updated_at"], "created_day")
        days = new.select("created_day").distinct()
        versions = ledger_rows(spark, ledger, days, "created_day").drop("created_day")
        summary = daily_complaint_summary(versions, logs, priorities, statuses, channels, as_of)
        overwrite_partitions(summary, f"{out_dir}/daily_summary", "summary_date")

    return run_stream(file_stream(spark, src_dir, COMPLAINTS), handle, checkpoint, trigger_once)


def read_daily_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    from tambon.plans.summaries import DAILY_MEASURES

    return spark.read.parquet(f"{out_dir}/daily_summary").select("tenant_id", "summary_date", *DAILY_MEASURES)


# ---------------------------------------------------- API latency windows


def api_latency_p95_stream(spark: SparkSession, src_dir: str, out_dir: str, checkpoint: str,
                           window_min: int = 10, accuracy: int = 10_000, trigger_once: bool = True):
    """Requests and approximate p95 latency per method, route and tumbling
    window, in ``out_dir/latency_p95`` partitioned by day; touched days are
    recomputed from the de-duplicated request ledger."""
    ledger = f"{out_dir}/request_ledger"

    def handle(batch: DataFrame, batch_id: int) -> None:
        b = batch.withColumn("day", F.to_date("request_time"))
        new = append_new(b, ledger, ["log_id"], "day")
        days = new.select("day").distinct()
        rows = clean_requests(ledger_rows(spark, ledger, days, "day"))
        w = F.window(F.col("request_time").cast("timestamp"), f"{window_min} minutes")
        agg = rows.groupBy("method", "route", w.alias("w")).agg(
            F.count("*").alias("requests"),
            F.percentile_approx("response_time_ms", 0.95, accuracy).cast("int").alias("p95"),
        )
        out = agg.select("method", "route", F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                         "requests", "p95").withColumn("day", F.to_date("window_start"))
        overwrite_partitions(out, f"{out_dir}/latency_p95", "day")

    return run_stream(file_stream(spark, src_dir, API_LOGS), handle, checkpoint, trigger_once)


def read_latency_p95(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/latency_p95").drop("day")


# Reference SQL (DuckDB dialect) of the final results the stream jobs must
# reach once all input is processed: the batch computations over the table.
LOG_DEDUP_FINAL_SQL = "SELECT DISTINCT ON (workflow_log_id) * FROM workflow_logs"

DAILY_ACTION_COUNTS_FINAL_SQL = """
WITH l AS (SELECT DISTINCT ON (workflow_log_id) * FROM workflow_logs)
SELECT s.tenant_id, CAST(l.action_datetime AS DATE) AS day, upper(trim(l.action_type)) AS action,
       count(DISTINCT l.workflow_log_id) AS actions
FROM l LEFT JOIN status_master s ON l.to_status_id = s.status_id GROUP BY 1, 2, 3"""

ACTION_COUNTS_FINAL_SQL = """
SELECT CAST(action_datetime AS DATE) AS action_date, upper(trim(action_type)) AS action,
       count(DISTINCT workflow_log_id) AS actions
FROM workflow_logs GROUP BY 1, 2"""

SLIDING_SUBMIT_RATE_FINAL_SQL = """
WITH l AS (SELECT DISTINCT ON (workflow_log_id) * FROM workflow_logs WHERE upper(trim(action_type)) = 'SUBMIT'),
x AS (SELECT s.tenant_id, l.workflow_log_id, l.action_datetime,
             time_bucket(INTERVAL 15 MINUTE, l.action_datetime) AS b FROM l
      LEFT JOIN status_master s ON l.to_status_id = s.status_id),
w AS (SELECT tenant_id, workflow_log_id, b - INTERVAL (15 * k) MINUTE AS window_start
      FROM x, range(0, 4) AS r(k))
SELECT tenant_id, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(DISTINCT workflow_log_id) AS submissions, count(DISTINCT workflow_log_id) >= 40 AS alert
FROM w GROUP BY 1, 2"""

STATIC_ENRICH_FINAL_SQL = """
WITH l AS (SELECT DISTINCT ON (workflow_log_id) * FROM workflow_logs)
SELECT l.workflow_log_id, l.complaint_id, l.action_datetime, upper(trim(l.action_type)) AS action, t.tenant_id,
       f.status_code AS from_status_code, t.status_code AS to_status_code, m.team_code, m.team_name
FROM l LEFT JOIN status_master t ON l.to_status_id = t.status_id
LEFT JOIN status_master f ON l.from_status_id = f.status_id LEFT JOIN teams m ON l.assigned_team_id = m.team_id"""

CASE_STATE_FINAL_SQL = """
WITH l AS (SELECT DISTINCT ON (workflow_log_id) * FROM workflow_logs)
SELECT complaint_id, count(*) AS actions, count(*) FILTER (WHERE upper(trim(action_type)) = 'REOPEN') AS reopens,
       arg_max(to_status_id, (action_datetime, workflow_log_id)) AS last_status_id,
       max(action_datetime) AS last_action_at
FROM l GROUP BY 1"""


# ------------------------------------------- keyed recompute: responses

def key_bucket(col: str, buckets: int = KEY_BUCKETS) -> F.Column:
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def _touched_rows(spark: SparkSession, ledger: str, new: DataFrame, key: str) -> DataFrame:
    """All ledger rows of the keys present in ``new`` (bucket-pruned)."""
    keys = new.select(key, "key_bucket").distinct()
    rows = ledger_rows(spark, ledger, keys.select("key_bucket").distinct(), "key_bucket")
    return rows.join(keys.select(key), key, "left_semi").drop("key_bucket")


def response_join_stream(spark: SparkSession, src_dir: str, complaints: DataFrame, priorities: DataFrame,
                         out_dir: str, checkpoint: str, trigger_once: bool = True):
    """Each complaint's first SUBMIT matched with its first ASSIGNED within
    the priority's response target, kept in ``out_dir/responses``. SUBMIT
    and ASSIGNED rows go to a ledger keyed by complaint bucket; a batch
    re-evaluates only the complaints it touched, so an assignment that
    arrives late still matches and a missed response turns into a match."""
    from tambon.plans.sla import response_within_target

    ledger = f"{out_dir}/response_ledger"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(normalised_action().isin("SUBMIT", "ASSIGNED")).withColumn("key_bucket", key_bucket("complaint_id"))
        new = append_new(rows, ledger, ["workflow_log_id"], "key_bucket")
        logs = _touched_rows(spark, ledger, new, "complaint_id")
        result = response_within_target(complaints, logs, priorities)
        upsert_by_key(spark, result, f"{out_dir}/responses", "complaint_id")

    return run_stream(file_stream(spark, src_dir, WORKFLOW_LOGS), handle, checkpoint, trigger_once)


def read_responses(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/responses").drop("key_bucket")


# ---------------------------------------------- keyed recompute: sessions

def api_sessions_stream(spark: SparkSession, src_dir: str, out_dir: str, checkpoint: str, gap_minutes: int = 30,
                        trigger_once: bool = True):
    """Client sessions (``gap_minutes`` of inactivity) kept in
    ``out_dir/sessions``. Requests go to a ledger keyed by address bucket.
    A batch re-sessionises, per touched address, only the span its rows can
    affect: from the earliest new request (or the start of a stored session
    within the gap of it) to the latest (or the end of such a session).
    Sessions outside the span are more than the gap away and cannot change,
    so a late request joins or bridges just the sessions next to it."""
    from tambon.plans.api import api_sessionize

    ledger = f"{out_dir}/session_ledger"
    path = f"{out_dir}/sessions"
    gap = F.expr(f"INTERVAL {gap_minutes} MINUTES")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("ip_address").isNotNull()).withColumn("key_bucket", key_bucket("ip_address"))
        new = append_new(rows, ledger, ["log_id"], "key_bucket")
        span = new.groupBy("ip_address", "key_bucket").agg(
            F.min("request_time").alias("_lo"), F.max("request_time").alias("_hi"))
        old = read_or_none(spark, path)
        if old is not None:
            near = old.join(span, ["ip_address", "key_bucket"]).where(
                (F.col("session_end") >= F.col("_lo") - gap) & (F.col("session_start") <= F.col("_hi") + gap))
            widen = near.groupBy("ip_address", "key_bucket").agg(
                F.min("session_start").alias("_s"), F.max("session_end").alias("_e"))
            span = span.join(widen, ["ip_address", "key_bucket"], "left").select(
                "ip_address", "key_bucket",
                F.least("_lo", F.coalesce("_s", "_lo")).alias("_lo"), F.greatest("_hi", F.coalesce("_e", "_hi")).alias("_hi"))
        span = materialize(span, "session-spans")
        buckets = span.select("key_bucket").distinct()
        in_span = ledger_rows(spark, ledger, buckets, "key_bucket").join(span, ["ip_address", "key_bucket"]).where(
            F.col("request_time").between(F.col("_lo"), F.col("_hi")))
        fresh = api_sessionize(in_span, gap_minutes).select(
            "ip_address", "session_start", "session_end", "requests", "errors"
        ).withColumn("key_bucket", key_bucket("ip_address"))
        if old is not None:
            keep = old.join(F.broadcast(buckets), "key_bucket", "left_semi").join(
                span, ["ip_address", "key_bucket"], "left").where(
                F.col("_lo").isNull() | (F.col("session_end") < F.col("_lo")) | (F.col("session_start") > F.col("_hi"))
            ).select(*fresh.columns)
            fresh = keep.unionByName(fresh)
        # touched buckets are rewritten from a copy, never while being read
        overwrite_partitions(materialize(fresh, "sessions"), path, "key_bucket")

    return run_stream(file_stream(spark, src_dir, API_LOGS), handle, checkpoint, trigger_once)


def read_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/sessions").drop("key_bucket")


SESSIONS_FINAL_SQL = """
WITH r AS (SELECT DISTINCT ON (log_id) * FROM api_logs WHERE ip_address IS NOT NULL),
g AS (SELECT *, lag(request_time) OVER (PARTITION BY ip_address ORDER BY request_time, log_id) AS prev FROM r),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(request_time) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY ip_address ORDER BY request_time, log_id) AS session_no FROM g)
SELECT ip_address, min(request_time) AS session_start, max(request_time) AS session_end, count(*) AS requests,
       count(*) FILTER (WHERE status_code IS NULL OR status_code >= 500) AS errors
FROM s GROUP BY ip_address, session_no"""


def late_rows_stream(spark: SparkSession, src_dir: str, out_dir: str, checkpoint: str, delay_hours: float = 6.0,
                     trigger_once: bool = True):
    """Deliver every workflow row once to ``out_dir/workflow_logs`` and keep
    the rows that arrive more than ``delay_hours`` behind the high mark of
    earlier arrivals apart in ``out_dir/late_rows``. The high mark carries
    over between micro-batches (``out_dir/high_mark``); inside a batch the
    arrival order is the read order of its files."""
    from tambon.streaming.late import arrival_order, late_rows

    def handle(batch: DataFrame, batch_id: int) -> None:
        b = materialize(arrival_order(batch), "late-batch")
        mark = read_or_none(spark, f"{out_dir}/high_mark")
        prev = None if mark is None else mark.agg(F.max("high_mark")).first()[0]
        top = b.agg(F.max("action_datetime")).first()[0]  # of all rows: a replayed batch has no new ones
        seen = read_or_none(spark, f"{out_dir}/workflow_logs")
        if seen is not None:  # repeated deliveries are neither new nor late
            b = b.join(seen.select("workflow_log_id"), "workflow_log_id", "left_anti")
        late = late_rows(b, delay_hours, initial_high=prev)
        append_new(late.withColumn("log_date", F.to_date("action_datetime")), f"{out_dir}/late_rows",
                   ["workflow_log_id"], "log_date")
        append_new(b.drop("_seq").withColumn("log_date", F.to_date("action_datetime")),
                   f"{out_dir}/workflow_logs", ["workflow_log_id"], "log_date")
        new_mark = max([m for m in (prev, top) if m is not None], default=None)
        if new_mark is not None:
            spark.createDataFrame([(new_mark,)], "high_mark timestamp_ntz").write.mode("overwrite").parquet(
                f"{out_dir}/high_mark")

    return run_stream(file_stream(spark, src_dir, WORKFLOW_LOGS), handle, checkpoint, trigger_once)


def run_stream_late_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Late workflow rows of the feed in file order (6-hour allowance). Every
    row goes to the main table, and the late ones also to a table of their
    own, which is returned."""
    from tambon.sources.tables import Tables
    from tambon.streaming.late import file_order, late_rows

    logs = Tables(spark, base_dir).workflow_logs
    dated = logs.dropDuplicates(["workflow_log_id"]).withColumn("log_date", F.to_date("action_datetime"))
    overwrite_partitions(dated, scratch_path(spark, "workflow-logs"), "log_date")
    return materialize(late_rows(file_order(logs)), "late-rows")


LATE_ROWS_FINAL_SQL = """
WITH r AS (SELECT *, row_number() OVER () AS seq FROM workflow_logs),
f AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY workflow_log_id ORDER BY seq) = 1),
h AS (SELECT *, max(action_datetime) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark
      FROM f)
SELECT workflow_log_id, action_datetime, high_mark,
       CAST(round((epoch_us(high_mark) - epoch_us(action_datetime)) / 60000000.0, 2) AS DECIMAL(12,2)) AS lateness_minutes
FROM h WHERE action_datetime < high_mark - INTERVAL 6 HOUR"""
