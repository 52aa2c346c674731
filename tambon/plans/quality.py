"""Integrity and data-quality checks: the source's keys, NOT NULL columns,
foreign keys, row rules, lengths and precisions, cross-tenant references,
formats and the lookup-table load with rejects.

Each check returns the violating rows (or counts) as a DataFrame. Every
check over a table is one aggregation or one anti/semi join; several
checks are combined with ``unionByName`` so a whole report is one job.
Parent key sets are deduplicated before the anti join, so a join never
multiplies child rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tambon.functions.time import ts_lit
from tambon.plans.common import CURRENT_COMPLAINTS_SQL, current_complaints
from tambon.session import scratch_path
from tambon.sources.schemas import LOOKUP_CODE, LOOKUP_TABLES, NOT_NULL, SCHEMAS
from tambon.sources.tables import Tables

ALL_TABLES = LOOKUP_TABLES + ("complaints", "workflow_logs", "complaint_feedback", "ai_analysis",
                              "audit_logs", "api_logs")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def first_column(name: str) -> str:
    return SCHEMAS[name].fields[0].name


# ------------------------------------------------------------- unique keys


def declared_keys() -> list[tuple[str, list[str]]]:
    """(table, key columns) of the declared primary and unique keys."""
    keys = [(t, [first_column(t)]) for t in ALL_TABLES]
    keys += [(t, ["tenant_id", LOOKUP_CODE[t]]) for t in LOOKUP_TABLES]
    keys.append(("complaints", ["complaint_no"]))
    return keys


def unique_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated values of every declared key over the twelve tables; keys with
    a null are skipped. Complaints are checked on their current rows, the rest
    on raw rows. Each table is read once, and all keys are counted together."""
    keys: dict[str, list[list[str]]] = {}
    for table, cols in declared_keys():
        keys.setdefault(table, []).append(cols)
    frames = []
    for table, column_sets in keys.items():
        df = current_complaints(tables[table]) if table == "complaints" else tables[table]
        values = F.explode(F.array(*[
            F.struct(F.lit(",".join(cols)).alias("key_columns"), F.array(*[F.col(c).cast("string") for c in cols]).alias("key"))
            for cols in column_sets
        ]))
        frames.append(df.select(F.lit(table).alias("table_name"), values.alias("k")).select("table_name", "k.*"))
    counts = _union(frames).where(~F.exists("key", F.isnull)).groupBy("table_name", "key_columns", "key").agg(
        F.count("*").alias("occurrences"))
    return counts.where(F.col("occurrences") > 1).select(
        "table_name", "key_columns", F.concat_ws("|", "key").alias("key_value"), "occurrences")


def _tables(spark: SparkSession, base_dir: str, names=ALL_TABLES) -> dict[str, DataFrame]:
    t = Tables(spark, base_dir)
    return {n: t[n] for n in names}


def run_unique_key_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return unique_key_violations(_tables(spark, base_dir))


def _unique_sql() -> str:
    parts = []
    for table, cols in declared_keys():
        src = "cur" if table == "complaints" else table
        nn = " AND ".join(f"{c} IS NOT NULL" for c in cols)
        val = " || '|' || ".join(f"CAST({c} AS VARCHAR)" for c in cols)
        parts.append(
            f"SELECT '{table}' AS table_name, '{','.join(cols)}' AS key_columns, {val} AS key_value, "
            f"count(*) AS occurrences FROM {src} WHERE {nn} GROUP BY {', '.join(cols)} HAVING count(*) > 1"
        )
    return "WITH " + CURRENT_COMPLAINTS_SQL + "\n" + "\nUNION ALL\n".join(parts)


UNIQUE_KEY_VIOLATIONS_SQL = _unique_sql()


# ---------------------------------------------------------------- not null


def not_null_counts(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
    """Null count per declared column and the row count, in one pass."""
    agg = df.agg(F.count("*").alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("null_count")) for c in cols
    ]))
    return agg.select(F.lit(table).alias("table_name"), stacked.alias("s"), "_rows").select(
        "table_name", "s.column_name", "s.null_count", F.col("_rows").cast("long").alias("row_count")
    )


def not_null_violations(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([not_null_counts(tables[t], t, NOT_NULL[t]) for t in ALL_TABLES])


def run_not_null_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return not_null_violations(_tables(spark, base_dir))


NOT_NULL_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"count(*) AS row_count FROM {t}"
    for t in ALL_TABLES for c in NOT_NULL[t]
)


# ---------------------------------------------------------------- foreign keys

# (child table, fk column, parent table, parent key)
FOREIGN_KEYS = [
    ("complaints", "channel_id", "channels", "channel_id"),
    ("complaints", "category_id", "categories", "category_id"),
    ("complaints", "subcategory_id", "subcategories", "subcategory_id"),
    ("complaints", "priority_id", "priority_levels", "priority_id"),
    ("complaints", "current_status_id", "status_master", "status_id"),
    ("complaints", "assigned_team_id", "teams", "team_id"),
    ("subcategories", "category_id", "categories", "category_id"),
    ("teams", "parent_team_id", "teams", "team_id"),
    ("workflow_logs", "complaint_id", "complaints", "complaint_id"),
    ("workflow_logs", "from_status_id", "status_master", "status_id"),
    ("workflow_logs", "to_status_id", "status_master", "status_id"),
    ("workflow_logs", "assigned_team_id", "teams", "team_id"),
    ("complaint_feedback", "complaint_id", "complaints", "complaint_id"),
    ("ai_analysis", "complaint_id", "complaints", "complaint_id"),
    ("ai_analysis", "category_id", "categories", "category_id"),
    ("ai_analysis", "subcategory_id", "subcategories", "subcategory_id"),
    ("ai_analysis", "priority_id", "priority_levels", "priority_id"),
]


def orphans(child: DataFrame, child_table: str, parents: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Rows of one table with a non-null foreign key that has no parent row,
    one output row per such key. ``parents`` lists (foreign key, parent table,
    its key). The child table is read once for all its keys."""
    missing = []
    for n, (fk, parent, pk) in enumerate(parents):
        found = f"_pk{n}"
        child = child.join(parent.select(F.col(pk).alias(found)).distinct(), F.col(fk) == F.col(found), "left")
        orphan = F.col(fk).isNotNull() & F.col(found).isNull()
        missing.append(F.when(orphan, F.struct(F.lit(fk).alias("fk_column"), F.col(fk).alias("missing_value"))))
    return child.select(
        F.col(first_column(child_table)).alias("child_id"), F.explode(F.array_compact(F.array(*missing))).alias("m")
    ).select(F.lit(child_table).alias("child_table"), "m.fk_column", "child_id", "m.missing_value")


def fk_orphans(tables: dict[str, DataFrame]) -> DataFrame:
    """Orphans over the foreign keys among the tables; child rows distinct
    by their first column, complaints by their current rows."""
    parents: dict[str, list[tuple[str, DataFrame, str]]] = {}
    for child_table, fk, parent_table, pk in FOREIGN_KEYS:
        parents.setdefault(child_table, []).append((fk, tables[parent_table], pk))
    frames = []
    for child_table, keys in parents.items():
        child = tables[child_table]
        distinct = current_complaints(child) if child_table == "complaints" else child.dropDuplicates([first_column(child_table)])
        frames.append(orphans(distinct, child_table, keys))
    return _union(frames)


def run_fk_orphans(spark: SparkSession, base_dir: str) -> DataFrame:
    return fk_orphans(_tables(spark, base_dir))


def _fk_sql() -> str:
    parts = []
    for child_table, fk, parent_table, pk in FOREIGN_KEYS:
        idc = first_column(child_table)
        src = "cur" if child_table == "complaints" else f"(SELECT DISTINCT ON ({idc}) * FROM {child_table})"
        parts.append(
            f"SELECT '{child_table}' AS child_table, '{fk}' AS fk_column, {idc} AS child_id, {fk} AS missing_value "
            f"FROM {src} x WHERE {fk} IS NOT NULL AND {fk} NOT IN (SELECT {pk} FROM {parent_table} "
            f"WHERE {pk} IS NOT NULL)"
        )
    return "WITH " + CURRENT_COMPLAINTS_SQL + "\n" + "\nUNION ALL\n".join(parts)


FK_ORPHANS_SQL = _fk_sql()


# ---------------------------------------------------------------- row rules

ALLOWED_ACTION_LIST = ("SUBMIT", "ASSIGNED", "RESOLVE", "CLOSE", "REJECT", "REOPEN")


def check_violations(logs: DataFrame, feedback: DataFrame) -> DataFrame:
    """Rows breaking the source's named CHECK rules (a null result passes)."""
    lg = logs.dropDuplicates(["workflow_log_id"])
    fb = feedback.dropDuplicates(["feedback_id"])
    at = F.col("action_type")
    log_rules = {
        "chk_action_type": at.isin(*ALLOWED_ACTION_LIST),
        "chk_pending_reason": (at != "PAUSED") | F.col("pending_reason").isNotNull(),
        "chk_assigned_team": (at != "ASSIGNED") | F.col("assigned_team_id").isNotNull(),
    }
    fb_rules = {"chk_score": F.col("score_overall").between(1, 5)}

    def broken(df, table, idc, rules):
        flags = F.array(*[F.when(~F.coalesce(r, F.lit(True)), F.lit(name)) for name, r in rules.items()])
        return df.select(
            F.lit(table).alias("table_name"), F.col(idc).alias("row_id"), F.explode(flags).alias("rule")
        ).where(F.col("rule").isNotNull())

    return broken(lg, "workflow_logs", "workflow_log_id", log_rules).unionByName(
        broken(fb, "complaint_feedback", "feedback_id", fb_rules)
    )


def run_check_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return check_violations(t.workflow_logs, t.complaint_feedback)


CHECK_VIOLATIONS_SQL = """
WITH l AS (SELECT DISTINCT ON (workflow_log_id) * FROM workflow_logs),
f AS (SELECT DISTINCT ON (feedback_id) * FROM complaint_feedback)
SELECT 'workflow_logs' AS table_name, workflow_log_id AS row_id, 'chk_action_type' AS rule FROM l
WHERE NOT coalesce(action_type IN ('SUBMIT', 'ASSIGNED', 'RESOLVE', 'CLOSE', 'REJECT', 'REOPEN'), true)
UNION ALL
SELECT 'workflow_logs', workflow_log_id, 'chk_pending_reason' FROM l
WHERE NOT coalesce(action_type <> 'PAUSED' OR pending_reason IS NOT NULL, true)
UNION ALL
SELECT 'workflow_logs', workflow_log_id, 'chk_assigned_team' FROM l
WHERE NOT coalesce(action_type <> 'ASSIGNED' OR assigned_team_id IS NOT NULL, true)
UNION ALL
SELECT 'complaint_feedback', feedback_id, 'chk_score' FROM f WHERE NOT coalesce(score_overall BETWEEN 1 AND 5, true)"""


# --------------------------------------------------- lengths and precision

COMPLAINT_LENGTHS = {"detail": 300, "additional_detail": 100, "location_deatails": 100, "district": 100,
                     "complaint_no": 50}
LOG_LENGTHS = {"action_type": 100, "pending_reason": 100}


def length_precision_check(complaints: DataFrame, logs: DataFrame, analyses: DataFrame) -> DataFrame:
    """Text longer than its declared limit (in code points) and numbers
    outside their declared range."""
    cur = current_complaints(complaints)
    lg = logs.dropDuplicates(["workflow_log_id"])
    ai = analyses.dropDuplicates(["analysis_id"])

    def too_long(df, table, idc, limits):
        flags = F.array(*[
            F.when(F.length(c) > n, F.struct(F.lit(c).alias("column_name"), F.length(c).alias("value_length")))
            for c, n in limits.items()
        ])
        return df.select(F.lit(table).alias("table_name"), F.col(idc).alias("row_id"), F.explode(flags).alias("s"))

    def out_of_range(df, table, idc, ranges):
        flags = F.array(*[
            F.when(~F.col(c).between(lo, hi), F.struct(F.lit(c).alias("column_name"),
                                                       F.lit(None).cast("int").alias("value_length")))
            for c, (lo, hi) in ranges.items()
        ])
        return df.select(F.lit(table).alias("table_name"), F.col(idc).alias("row_id"), F.explode(flags).alias("s"))

    frames = [
        too_long(cur, "complaints", "complaint_id", COMPLAINT_LENGTHS),
        too_long(lg, "workflow_logs", "workflow_log_id", LOG_LENGTHS),
        out_of_range(cur, "complaints", "complaint_id", {"latitude": (-90, 90), "longitude": (-180, 180)}),
        out_of_range(ai, "ai_analysis", "analysis_id", {"confidence_score": (0, 1), "sentiment_score": (-1, 1)}),
    ]
    return _union(frames).where(F.col("s").isNotNull()).select(
        "table_name", "row_id", "s.column_name", "s.value_length"
    )


def run_length_precision_check(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return length_precision_check(t.complaints, t.workflow_logs, t.ai_analysis)


def _length_sql() -> str:
    parts = []
    for c, n in COMPLAINT_LENGTHS.items():
        parts.append(f"SELECT 'complaints' AS table_name, complaint_id AS row_id, '{c}' AS column_name, "
                     f"CAST(length({c}) AS INTEGER) AS value_length FROM cur WHERE length({c}) > {n}")
    for c, n in LOG_LENGTHS.items():
        parts.append(f"SELECT 'workflow_logs', workflow_log_id, '{c}', CAST(length({c}) AS INTEGER) FROM l "
                     f"WHERE length({c}) > {n}")
    for c, lo, hi in (("latitude", -90, 90), ("longitude", -180, 180)):
        parts.append(f"SELECT 'complaints', complaint_id, '{c}', NULL FROM cur WHERE NOT ({c} BETWEEN {lo} AND {hi})")
    for c, lo, hi in (("confidence_score", 0, 1), ("sentiment_score", -1, 1)):
        parts.append(f"SELECT 'ai_analysis', analysis_id, '{c}', NULL FROM a WHERE NOT ({c} BETWEEN {lo} AND {hi})")
    return ("WITH " + CURRENT_COMPLAINTS_SQL + ",\nl AS (SELECT DISTINCT ON (workflow_log_id) * FROM workflow_logs),"
            "\na AS (SELECT DISTINCT ON (analysis_id) * FROM ai_analysis)\n" + "\nUNION ALL\n".join(parts))


LENGTH_PRECISION_CHECK_SQL = _length_sql()


# ------------------------------------------------------- parent consistency

# (complaint column, lookup table, lookup key)
TENANT_REFERENCES = [
    ("category_id", "categories", "category_id"),
    ("subcategory_id", "subcategories", "subcategory_id"),
    ("priority_id", "priority_levels", "priority_id"),
    ("current_status_id", "status_master", "status_id"),
    ("channel_id", "channels", "channel_id"),
    ("assigned_team_id", "teams", "team_id"),
]


def parent_consistency(complaints: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Complaints whose subcategory sits under another category, or whose
    references point at lookup rows of another tenant (unknown ids are
    left to the foreign-key check)."""
    cur = current_complaints(complaints)
    issues = []
    for col, table, key in TENANT_REFERENCES:
        lk = lookups[table].select(F.col(key).alias(f"_k_{col}"), F.col("tenant_id").alias(f"_t_{col}"))
        cur = cur.join(lk, F.col(col) == F.col(f"_k_{col}"), "left")
        issues.append(F.when(
            F.col(f"_t_{col}").isNotNull() & (F.col(f"_t_{col}") != F.col("tenant_id")),
            F.lit(f"TENANT_MISMATCH_{col.upper()}"),
        ))
    sub = lookups["subcategories"].select(F.col("subcategory_id").alias("_sid"), F.col("category_id").alias("_scat"))
    cur = cur.join(sub, F.col("subcategory_id") == F.col("_sid"), "left")
    issues.insert(0, F.when(
        F.col("category_id").isNotNull() & F.col("_scat").isNotNull() & (F.col("_scat") != F.col("category_id")),
        F.lit("SUB_NOT_UNDER_CATEGORY"),
    ))
    return cur.select("complaint_id", F.explode(F.array(*issues)).alias("issue")).where(F.col("issue").isNotNull())


def run_parent_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return parent_consistency(t.complaints, {n: t[n] for n in LOOKUP_TABLES})


def _parent_sql() -> str:
    parts = ["SELECT c.complaint_id, 'SUB_NOT_UNDER_CATEGORY' AS issue FROM cur c JOIN subcategories s "
             "ON c.subcategory_id = s.subcategory_id WHERE c.category_id IS NOT NULL AND s.category_id <> c.category_id"]
    for col, table, key in TENANT_REFERENCES:
        parts.append(f"SELECT c.complaint_id, 'TENANT_MISMATCH_{col.upper()}' FROM cur c JOIN {table} x "
                     f"ON c.{col} = x.{key} WHERE x.tenant_id <> c.tenant_id")
    return "WITH " + CURRENT_COMPLAINTS_SQL + "\n" + "\nUNION ALL\n".join(parts)


PARENT_CONSISTENCY_SQL = _parent_sql()


# ---------------------------------------------------------- feedback dedupe


def feedback_dedupe(feedback: DataFrame) -> DataFrame:
    """One feedback row per (complaint, round): latest submission, ties to
    the greatest feedback_id. Idempotent on its own output."""
    w = Window.partitionBy("complaint_id", "feedback_round").orderBy(F.desc("submitted_at"), F.desc("feedback_id"))
    cols = [f.name for f in SCHEMAS["complaint_feedback"].fields]
    return feedback.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(*cols)


def run_feedback_dedupe(spark: SparkSession, base_dir: str) -> DataFrame:
    return feedback_dedupe(Tables(spark, base_dir).complaint_feedback)


FEEDBACK_DEDUPE_SQL = """
SELECT feedback_id, complaint_id, user_id, score_overall, comment, feedback_round, trigger_event, submitted_at
FROM complaint_feedback
QUALIFY row_number() OVER (PARTITION BY complaint_id, feedback_round ORDER BY submitted_at DESC, feedback_id DESC) = 1"""


# ---------------------------------------------------------------- formats

COLOR_PATTERN = r"^#[0-9A-Fa-f]{6}\z"
IPV4_PATTERN = r"^[0-9]{1,3}(\.[0-9]{1,3}){3}\z"
IPV6_PATTERN = r"^[0-9A-Fa-f:.]*:[0-9A-Fa-f:.]*\z"


def valid_ipv4(col: F.Column) -> F.Column:
    """Dotted IPv4 with four numbers 0-255."""
    parts = F.split(col, r"\.")
    in_range = F.forall(parts, lambda p: p.try_cast("int") <= 255)
    return col.rlike(IPV4_PATTERN) & in_range


def regex_validate(lookups: dict[str, DataFrame], audit: DataFrame, api: DataFrame) -> DataFrame:
    """Colour codes of lookup tables and IP addresses of the logs that do
    not have the expected shape."""
    frames = []
    for table in ("status_master", "priority_levels", "categories"):
        idc = first_column(table)
        df = lookups[table].dropDuplicates([idc])
        frames.append(df.where(F.col("color_code").isNotNull() & ~F.col("color_code").rlike(COLOR_PATTERN)).select(
            F.lit(table).alias("table_name"), F.col(idc).alias("row_id"), F.lit("COLOR").alias("rule"),
            F.col("color_code").alias("value"),
        ))
    for table, df in (("audit_logs", audit), ("api_logs", api)):
        idc = first_column(table)
        df = df.dropDuplicates([idc])
        ip = F.col("ip_address")
        ok = valid_ipv4(ip) | ip.rlike(IPV6_PATTERN)
        frames.append(df.where(ip.isNotNull() & ~ok).select(
            F.lit(table).alias("table_name"), F.col(idc).alias("row_id"), F.lit("IP").alias("rule"),
            ip.alias("value"),
        ))
    return _union(frames)


def run_regex_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return regex_validate({n: t[n] for n in LOOKUP_TABLES}, t.audit_logs, t.api_logs)


def _regex_sql() -> str:
    parts = []
    for table in ("status_master", "priority_levels", "categories"):
        idc = first_column(table)
        parts.append(f"SELECT '{table}' AS table_name, {idc} AS row_id, 'COLOR' AS rule, color_code AS value "
                     f"FROM {table} WHERE color_code IS NOT NULL AND NOT regexp_matches(color_code, '{COLOR_PATTERN}')")
    for table in ("audit_logs", "api_logs"):
        idc = first_column(table)
        ok = (f"(regexp_matches(ip_address, '{IPV4_PATTERN}') AND list_bool_and(list_transform("
              f"string_split(ip_address, '.'), lambda x: TRY_CAST(x AS INTEGER) <= 255)))"
              f" OR regexp_matches(ip_address, '{IPV6_PATTERN}')")
        parts.append(f"SELECT '{table}', {idc}, 'IP', ip_address FROM (SELECT DISTINCT ON ({idc}) * FROM {table}) "
                     f"WHERE ip_address IS NOT NULL AND NOT ({ok})")
    return "\nUNION ALL\n".join(parts)


REGEX_VALIDATE_SQL = _regex_sql()


# ------------------------------------------------------ lookup-table load


def lookup_rejects(lookups: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Each lookup table's rows with ``reject_rule``: the first rule broken
    (repeated id, repeated (tenant, code), subcategory under a category of
    another tenant or none, team whose parent is not a team of its tenant),
    or null for accepted rows."""
    out = {}
    for table in LOOKUP_TABLES:
        df = lookups[table]
        idc, code = first_column(table), LOOKUP_CODE[table]
        id_n = F.count("*").over(Window.partitionBy(idc))
        code_n = F.count("*").over(Window.partitionBy("tenant_id", code))
        df = df.withColumn("_id_n", id_n).withColumn("_code_n", F.when(F.col(code).isNotNull(), code_n))
        rule = F.when(F.col("_id_n") > 1, "DUPLICATE_ID").when(F.col("_code_n") > 1, "DUPLICATE_CODE")
        if table == "subcategories":
            cats = lookups["categories"].select(F.col("category_id").alias("_cid"), F.col("tenant_id").alias("_ct")).distinct()
            df = df.join(cats, (F.col("category_id") == F.col("_cid")) & (F.col("tenant_id") == F.col("_ct")), "left")
            rule = rule.when(F.col("_cid").isNull(), "CATEGORY_NOT_IN_TENANT")
        if table == "teams":
            parents = lookups["teams"].select(F.col("team_id").alias("_pid"), F.col("tenant_id").alias("_pt")).distinct()
            df = df.join(parents, (F.col("parent_team_id") == F.col("_pid")) & (F.col("tenant_id") == F.col("_pt")), "left")
            rule = rule.when(F.col("parent_team_id").isNotNull() & F.col("_pid").isNull(), "PARENT_NOT_IN_TENANT")
        cols = [f.name for f in SCHEMAS[table].fields]
        out[table] = df.select(*cols, rule.alias("reject_rule"))
    return out


def load_lookup_tables(lookups: dict[str, DataFrame]) -> DataFrame:
    """Per lookup table: rows read, rejected and written."""
    frames = []
    for table, df in lookup_rejects(lookups).items():
        frames.append(df.agg(
            F.count("*").alias("rows_read"), F.count("reject_rule").alias("rows_rejected")
        ).select(
            F.lit(table).alias("table_name"), "rows_read", "rows_rejected",
            (F.col("rows_read") - F.col("rows_rejected")).alias("rows_written"),
        ))
    return _union(frames)


def publish_lookup_tables(lookups: dict[str, DataFrame], out_dir: str) -> None:
    """Write accepted rows as the published lookup tables and the rejected
    ones, with their rule, beside them."""
    for table, df in lookup_rejects(lookups).items():
        df.where(F.col("reject_rule").isNull()).drop("reject_rule").write.mode("overwrite").parquet(
            f"{out_dir}/{table}")
        df.where(F.col("reject_rule").isNotNull()).write.mode("overwrite").parquet(f"{out_dir}/{table}_rejected")


def run_load_lookup_tables(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publishes the accepted rows, keeps the rejected ones apart and returns
    the counts."""
    lookups = _tables(spark, base_dir, LOOKUP_TABLES)
    publish_lookup_tables(lookups, out_dir or scratch_path(spark, "lookup-tables"))
    return load_lookup_tables(lookups)


# ---------------------------------------------------------- restrict report


def restrict_report(teams: DataFrame, complaints: DataFrame, logs: DataFrame) -> DataFrame:
    """Rows that still reference teams about to be deleted (inactive teams
    and their direct children), which would block the delete."""
    inactive = teams.where(~F.col("is_active")).select("team_id")
    children = teams.join(inactive.select(F.col("team_id").alias("parent_team_id")), "parent_team_id", "left_semi")
    doomed = inactive.unionByName(children.select("team_id")).distinct()
    refs = [
        current_complaints(complaints).select(F.col("assigned_team_id").alias("team_id"), F.lit("complaints").alias("t")),
        logs.dropDuplicates(["workflow_log_id"]).select(F.col("assigned_team_id").alias("team_id"),
                                                         F.lit("workflow_logs").alias("t")),
        teams.select(F.col("parent_team_id").alias("team_id"), F.lit("teams").alias("t")),
    ]
    r = _union(refs).join(doomed, "team_id", "left_semi")
    return r.groupBy("team_id", F.col("t").alias("referencing_table")).agg(F.count("*").alias("blocking_rows"))


def run_restrict_report(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return restrict_report(t.teams, t.complaints, t.workflow_logs)


RESTRICT_REPORT_SQL = "WITH " + CURRENT_COMPLAINTS_SQL + """,
d AS (SELECT team_id FROM teams WHERE NOT is_active
      UNION SELECT team_id FROM teams WHERE parent_team_id IN (SELECT team_id FROM teams WHERE NOT is_active)),
r AS (SELECT assigned_team_id AS team_id, 'complaints' AS t FROM cur
      UNION ALL SELECT assigned_team_id, 'workflow_logs' FROM (SELECT DISTINCT ON (workflow_log_id) * FROM workflow_logs)
      UNION ALL SELECT parent_team_id, 'teams' FROM teams)
SELECT team_id, t AS referencing_table, count(*) AS blocking_rows FROM r WHERE team_id IN (SELECT team_id FROM d)
GROUP BY 1, 2"""


# ---------------------------------------------------------- retention purge

RETENTION_CUTOFF = "2025-09-01 00:00:00"


def purge_plan(tables: dict[str, DataFrame], cutoff: str = RETENTION_CUTOFF) -> dict[str, DataFrame]:
    """The five tables after purging complaints created before ``cutoff``:
    dependants are deleted along the cascades, audit references nulled.
    Each result carries a ``_purge`` column: 'deleted', 'nulled' or null."""
    purged = (
        current_complaints(tables["complaints"]).where(F.col("created_at") < ts_lit(cutoff))
        .select(F.col("complaint_id").alias("_pid"))
    )
    out = {}
    for table in ("complaints", "workflow_logs", "complaint_feedback", "ai_analysis"):
        df = tables[table].join(purged, F.col("complaint_id") == F.col("_pid"), "left")
        out[table] = df.withColumn("_purge", F.when(F.col("_pid").isNotNull(), "deleted")).drop("_pid")
    audit = tables["audit_logs"].join(
        purged, (F.col("entity_type") == "complaint") & (F.col("entity_id") == F.col("_pid")), "left"
    )
    out["audit_logs"] = audit.withColumn("_purge", F.when(F.col("_pid").isNotNull(), "nulled")).withColumn(
        "entity_id", F.when(F.col("_pid").isNull(), F.col("entity_id"))
    ).drop("_pid")
    return out


def retention_purge(tables: dict[str, DataFrame], cutoff: str = RETENTION_CUTOFF) -> DataFrame:
    """Per table: rows before, deleted, nulled and after the purge."""
    frames = []
    for table, df in purge_plan(tables, cutoff).items():
        frames.append(df.agg(
            F.count("*").alias("rows_before"),
            F.count_if(F.col("_purge") == "deleted").alias("rows_deleted"),
            F.count_if(F.col("_purge") == "nulled").alias("rows_nulled"),
        ).select(
            F.lit(table).alias("table_name"), "rows_before", "rows_deleted", "rows_nulled",
            (F.col("rows_before") - F.col("rows_deleted")).alias("rows_after"),
        ))
    return _union(frames)


def write_purged(tables: dict[str, DataFrame], out_dir: str, cutoff: str = RETENTION_CUTOFF) -> None:
    """Write each affected table without its purged rows (audit rows kept
    with the reference nulled) to a new location; the caller swaps it in."""
    for table, df in purge_plan(tables, cutoff).items():
        df.where(F.col("_purge").isNull() | (F.col("_purge") == "nulled")).drop("_purge").write.mode(
            "overwrite").parquet(f"{out_dir}/{table}")


def run_retention_purge(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the tables without the purged rows and returns the counts."""
    names = ("complaints", "workflow_logs", "complaint_feedback", "ai_analysis", "audit_logs")
    tables = _tables(spark, base_dir, names)
    write_purged(tables, out_dir or scratch_path(spark, "purged"))
    return retention_purge(tables)


RETENTION_PURGE_SQL = "WITH " + CURRENT_COMPLAINTS_SQL + """,
p AS (SELECT complaint_id FROM cur WHERE created_at < TIMESTAMP '2025-09-01 00:00:00'),
t AS (
    SELECT 'complaints' AS table_name, count(*) AS b,
           count(*) FILTER (WHERE complaint_id IN (SELECT complaint_id FROM p)) AS d, 0 AS n FROM complaints
    UNION ALL SELECT 'workflow_logs', count(*), count(*) FILTER (WHERE complaint_id IN (SELECT complaint_id FROM p)), 0
    FROM workflow_logs
    UNION ALL SELECT 'complaint_feedback', count(*),
           count(*) FILTER (WHERE complaint_id IN (SELECT complaint_id FROM p)), 0 FROM complaint_feedback
    UNION ALL SELECT 'ai_analysis', count(*), count(*) FILTER (WHERE complaint_id IN (SELECT complaint_id FROM p)), 0
    FROM ai_analysis
    UNION ALL SELECT 'audit_logs', count(*), 0,
           count(*) FILTER (WHERE entity_type = 'complaint' AND entity_id IN (SELECT complaint_id FROM p)) FROM audit_logs
)
SELECT table_name, b AS rows_before, CAST(d AS BIGINT) AS rows_deleted, CAST(n AS BIGINT) AS rows_nulled,
       b - d AS rows_after FROM t"""



def _lookup_load_sql() -> str:
    parts = []
    for table in LOOKUP_TABLES:
        idc, code = first_column(table), LOOKUP_CODE[table]
        extra = "false"
        if table == "subcategories":
            extra = ("NOT EXISTS (SELECT 1 FROM categories k WHERE k.category_id = x.category_id "
                     "AND k.tenant_id = x.tenant_id)")
        if table == "teams":
            extra = ("x.parent_team_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM teams p "
                     "WHERE p.team_id = x.parent_team_id AND p.tenant_id = x.tenant_id)")
        rejected = (f"(count(*) OVER (PARTITION BY {idc}) > 1 OR ({code} IS NOT NULL AND "
                    f"count(*) OVER (PARTITION BY tenant_id, {code}) > 1) OR {extra})")
        parts.append(
            f"SELECT '{table}' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE r) AS rows_rejected, "
            f"count(*) FILTER (WHERE NOT r) AS rows_written FROM (SELECT {rejected} AS r FROM {table} x)"
        )
    return "\nUNION ALL\n".join(parts)


LOAD_LOOKUP_TABLES_SQL = _lookup_load_sql()
