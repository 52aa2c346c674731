"""JSON-bearing columns: audit old/new values, channel configurations and
the combined case timeline.

JSON text is parsed once into Spark's VARIANT type (``try_parse_json``),
which keeps the original types, ignores key order and normalises numbers
(1.0 and 1 are the same value). Top-level members are read as a
``map<string, variant>``; the canonical text of a value is ``to_json`` of
its variant, which sorts object keys at every depth. Nothing leaves the
JVM: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tambon.sources.tables import Tables


def json_members(text: Column) -> Column:
    """Top-level members of a JSON object as map<string, variant>; null when
    the text is not a JSON object."""
    return F.try_variant_get(F.try_parse_json(text), "$", "map<string,variant>")


def json_type(v: Column) -> Column:
    """JSON type name of a variant value."""
    s = F.schema_of_variant(v)
    return (
        F.when(s.startswith("OBJECT"), "object")
        .when(s.startswith("ARRAY"), "array")
        .when(s == "BOOLEAN", "boolean")
        .when(s == "VOID", "null")
        .when(s == "STRING", "string")
        .otherwise("number")
    )


#: A string, a number, or what stands between them in JSON text.
JSON_PART = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|-?[0-9][0-9.eE+-]*|[^"0-9-]+'
NUMBER = r"^(-?)([0-9]+)\.?([0-9]*)[eE]?([+-]?[0-9]*)$"


def plain_number(text: Column) -> Column:
    """A JSON number in plain digits, so that equal numbers have equal text:
    1e2, 100.0 and 100 become 100."""
    sign, whole, fraction, power = (F.regexp_extract(text, NUMBER, k) for k in range(1, 5))
    digits = F.concat(whole, fraction)
    point = F.length(whole) + F.coalesce(power.try_cast("int"), F.lit(0))
    wide = F.rpad(F.concat(F.repeat(F.lit("0"), F.greatest(1 - point, F.lit(0))), digits), F.greatest(point, F.length(digits) + F.greatest(1 - point, F.lit(0))), "0")
    at = F.greatest(point, F.lit(1))
    before = F.regexp_replace(F.substring(wide, F.lit(1), at), "^0+(?=[0-9])", "")
    after = F.regexp_replace(F.substring(wide, at + 1, F.length(wide)), "0+$", "")
    value = F.concat(before, F.when(after != "", F.concat(F.lit("."), after)).otherwise(""))
    return F.when(value == "0", value).otherwise(F.concat(sign, value))


def canonical_json(v: Column) -> Column:
    """Compact JSON text of a variant with object keys sorted and numbers in
    plain digits at every depth, so equal values have equal text."""
    text = F.to_json(v)
    parts = F.transform(F.regexp_extract_all(text, F.lit(JSON_PART), 0), lambda p: F.when(p.rlike(NUMBER), plain_number(p)).otherwise(p))
    return F.when(text.rlike("[0-9][.eE]|-0"), F.array_join(parts, "")).otherwise(text)


# ------------------------------------------------------------------- audit


def _audit_documents(audit: DataFrame) -> DataFrame:
    sides = F.explode(F.array(
        F.struct(F.lit("old").alias("side"), json_members(F.col("old_values")).alias("m")),
        F.struct(F.lit("new").alias("side"), json_members(F.col("new_values")).alias("m")),
    ))
    return audit.select("audit_id", "entity_type", sides.alias("d")).select(
        "audit_id", "entity_type", "d.side", "d.m"
    ).where(F.col("m").isNotNull())


def audit_json_keys(audit: DataFrame) -> DataFrame:
    """Keys used in audit old/new documents per entity type, with document
    counts and the sorted JSON types of their values."""
    docs = _audit_documents(audit)
    kv = docs.select("entity_type", "side", F.explode("m").alias("key", "v"))
    return kv.groupBy("entity_type", "side", "key").agg(
        F.count("*").alias("documents"), F.array_sort(F.collect_set(json_type(F.col("v")))).alias("types")
    )


def run_audit_json_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit_json_keys(Tables(spark, base_dir).audit_logs)


def audit_json_diff(audit: DataFrame) -> DataFrame:
    """Keys added, removed or changed between old and new values of each
    audit row whose both sides are JSON objects. Both maps are zipped per
    row (no join); values compare by canonical text, so key order and
    number formatting do not count as changes."""
    old = F.transform_values(json_members(F.col("old_values")), lambda k, v: canonical_json(v))
    new = F.transform_values(json_members(F.col("new_values")), lambda k, v: canonical_json(v))
    a = audit.select("audit_id", "entity_type", "entity_id", old.alias("o"), new.alias("n")).where(
        F.col("o").isNotNull() & F.col("n").isNotNull()
    )
    z = a.select(
        "audit_id", "entity_type", "entity_id",
        F.explode(F.map_zip_with("o", "n", lambda k, x, y: F.struct(x.alias("old_value"), y.alias("new_value"))))
        .alias("key", "s"),
    ).select("audit_id", "entity_type", "entity_id", "key", "s.old_value", "s.new_value")
    change = (
        F.when(F.col("old_value").isNull(), "ADDED")
        .when(F.col("new_value").isNull(), "REMOVED")
        .when(F.col("old_value") != F.col("new_value"), "CHANGED")
    )
    return z.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "audit_id", "entity_type", "entity_id", "key", "change", "old_value", "new_value"
    )


def run_audit_json_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit_json_diff(Tables(spark, base_dir).audit_logs)


REPLAY_FIELDS = ("current_status_id", "assigned_team_id", "priority_code", "is_public_view")


def audit_replay_state(audit: DataFrame, fields=REPLAY_FIELDS) -> DataFrame:
    """Latest non-null value of selected complaint fields from the ordered
    audit changes, per complaint."""
    v = F.try_parse_json(F.col("new_values"))
    a = audit.where(
        (F.col("entity_type") == "complaint") & F.col("entity_id").isNotNull()
    ).select("entity_id", "audit_id", "created_at", v.alias("v")).where(
        F.schema_of_variant("v").startswith("OBJECT")
    )
    order = F.struct("created_at", "audit_id")
    aggs = []
    for f in fields:
        val = F.try_variant_get("v", f"$.{f}", "string")
        aggs.append(F.max_by(val, F.when(val.isNotNull(), order)).alias(f))
    aggs.append(F.max("created_at").alias("last_changed_at"))
    return a.groupBy("entity_id").agg(*aggs)


def run_audit_replay_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit_replay_state(Tables(spark, base_dir).audit_logs)


def audit_trail_lookup(audit: DataFrame, entity_id: str | None = None) -> DataFrame:
    """Ordered audit history of one entity (default: the entity with most
    audit rows, ties to the smallest id)."""
    a = audit
    if entity_id is None:
        counts = audit.where(F.col("entity_id").isNotNull()).groupBy("entity_id").count()
        # two global aggregates (partial per task), not a sort of all entities
        most = counts.agg(F.max("count").alias("count"))
        top = counts.join(F.broadcast(most), "count").agg(F.min("entity_id").alias("entity_id"))
        a = audit.join(F.broadcast(top), "entity_id", "left_semi")
    else:
        a = audit.where(F.col("entity_id") == entity_id)
    w = Window.partitionBy("entity_id").orderBy("created_at", "audit_id")
    return a.select(
        F.row_number().over(w).cast("int").alias("seq"), "audit_id", "created_at", "action", "user_id", "entity_type"
    )


def run_audit_trail_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit_trail_lookup(Tables(spark, base_dir).audit_logs)


AUDIT_TRAIL_LOOKUP_SQL = """
WITH t AS (SELECT entity_id FROM audit_logs WHERE entity_id IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, entity_id LIMIT 1)
SELECT CAST(row_number() OVER (ORDER BY created_at, audit_id) AS INTEGER) AS seq, audit_id, created_at, action,
       user_id, entity_type
FROM audit_logs WHERE entity_id = (SELECT entity_id FROM t)"""


def audit_activity(audit: DataFrame) -> DataFrame:
    """Audit actions per tenant, user, entity type, action and day."""
    return audit.groupBy("tenant_id", "user_id", "entity_type", "action", F.to_date("created_at").alias("day")).agg(
        F.count("*").alias("events"), F.count_distinct("entity_id").alias("entities"),
        F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"),
    )


def run_audit_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit_activity(Tables(spark, base_dir).audit_logs)


AUDIT_ACTIVITY_SQL = """
SELECT tenant_id, user_id, entity_type, action, CAST(created_at AS DATE) AS day, count(*) AS events,
       count(DISTINCT entity_id) AS entities, min(created_at) AS first_at, max(created_at) AS last_at
FROM audit_logs GROUP BY 1, 2, 3, 4, 5"""


# ---------------------------------------------------------------- timeline


def case_timeline_union(logs: DataFrame, feedback: DataFrame, analyses: DataFrame, audit: DataFrame) -> DataFrame:
    """One ordered activity timeline per complaint from workflow actions,
    feedback, model analyses and audit entries."""
    parts = [
        logs.dropDuplicates(["workflow_log_id"]).select(
            "complaint_id", F.lit("action").alias("kind"), F.col("workflow_log_id").alias("source_id"),
            F.col("action_datetime").alias("at"), F.upper(F.trim("action_type")).alias("label")),
        feedback.dropDuplicates(["feedback_id"]).select(
            "complaint_id", F.lit("feedback").alias("kind"), F.col("feedback_id").alias("source_id"),
            F.col("submitted_at").alias("at"), F.col("score_overall").cast("string").alias("label")),
        analyses.dropDuplicates(["analysis_id"]).select(
            "complaint_id", F.lit("analysis").alias("kind"), F.col("analysis_id").alias("source_id"),
            F.col("analyzed_at").alias("at"), F.col("model_version").alias("label")),
        audit.where((F.col("entity_type") == "complaint") & F.col("entity_id").isNotNull()).dropDuplicates(
            ["audit_id"]).select(
            F.col("entity_id").alias("complaint_id"), F.lit("audit").alias("kind"),
            F.col("audit_id").alias("source_id"), F.col("created_at").alias("at"), F.col("action").alias("label")),
    ]
    u = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    w = Window.partitionBy("complaint_id").orderBy("at", "kind", "source_id")
    return u.select("complaint_id", F.row_number().over(w).cast("long").alias("seq"), "kind", "source_id", "at", "label")


def run_case_timeline_union(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return case_timeline_union(t.workflow_logs, t.complaint_feedback, t.ai_analysis, t.audit_logs)


CASE_TIMELINE_UNION_SQL = """
WITH u AS (
    SELECT DISTINCT complaint_id, 'action' AS kind, workflow_log_id AS source_id, action_datetime AS "at",
           upper(trim(action_type)) AS label FROM workflow_logs
    UNION ALL SELECT DISTINCT complaint_id, 'feedback', feedback_id, submitted_at, CAST(score_overall AS VARCHAR)
    FROM complaint_feedback
    UNION ALL SELECT complaint_id, 'analysis', analysis_id, analyzed_at, model_version FROM ai_analysis
    UNION ALL SELECT entity_id, 'audit', audit_id, created_at, action FROM audit_logs
    WHERE entity_type = 'complaint' AND entity_id IS NOT NULL
)
SELECT complaint_id, row_number() OVER (PARTITION BY complaint_id ORDER BY "at", kind, source_id) AS seq,
       kind, source_id, "at", label FROM u"""


# ---------------------------------------------------------------- channels


def _config(channels: DataFrame) -> DataFrame:
    return channels.withColumn("_v", F.try_parse_json("config"))


def channel_allowed_file_types(channels: DataFrame) -> DataFrame:
    """Each channel's allowed file types as rows (0-based position)."""
    c = _config(channels).withColumn("_a", F.try_variant_get("_v", "$.allowed_file_types", "array<string>"))
    return c.select("channel_id", "tenant_id", "channel_code", F.posexplode("_a").alias("pos", "ft")).select(
        "channel_id", "tenant_id", "channel_code", F.col("pos").cast("int"), F.lower(F.trim("ft")).alias("file_type")
    )


def run_channel_allowed_file_types(spark: SparkSession, base_dir: str) -> DataFrame:
    return channel_allowed_file_types(Tables(spark, base_dir).channels)


CHANNEL_ALLOWED_FILE_TYPES_SQL = """
WITH c AS (SELECT channel_id, tenant_id, channel_code,
                  CAST(json_extract(config, '$.allowed_file_types') AS VARCHAR[]) AS a
           FROM channels WHERE config IS NOT NULL AND json_type(config, '$.allowed_file_types') = 'ARRAY')
SELECT channel_id, tenant_id, channel_code, CAST(generate_subscripts(a, 1) - 1 AS INTEGER) AS pos,
       lower(trim(unnest(a))) AS file_type
FROM c"""


def channel_config_settings(channels: DataFrame) -> DataFrame:
    """Typed settings of each channel from its JSON configuration."""
    c = _config(channels)

    def get(path: str, dtype: str) -> Column:
        return F.try_variant_get("_v", path, dtype)

    return c.select(
        "channel_id", "tenant_id", "channel_code", "is_active",
        get("$.max_file_size_mb", "int").alias("max_file_size_mb"),
        get("$.allow_anonymous", "boolean").alias("allow_anonymous"),
        get("$.notification_enabled", "boolean").alias("notification_enabled"),
        get("$.session_timeout_min", "int").alias("session_timeout_min"),
        get("$.avg_wait_seconds", "int").alias("avg_wait_seconds"),
        get("$.service_fee", "decimal(10,2)").alias("service_fee"),
        get("$.operating_hours.start", "string").alias("hours_start"),
        get("$.operating_hours.end", "string").alias("hours_end"),
        get("$.operating_hours.days", "array<int>").alias("open_days"),
    )


def run_channel_config_settings(spark: SparkSession, base_dir: str) -> DataFrame:
    return channel_config_settings(Tables(spark, base_dir).channels)


CHANNEL_CONFIG_SETTINGS_SQL = """
SELECT channel_id, tenant_id, channel_code, is_active,
       TRY_CAST(json_extract(config, '$.max_file_size_mb') AS INTEGER) AS max_file_size_mb,
       TRY_CAST(json_extract(config, '$.allow_anonymous') AS BOOLEAN) AS allow_anonymous,
       TRY_CAST(json_extract(config, '$.notification_enabled') AS BOOLEAN) AS notification_enabled,
       TRY_CAST(json_extract(config, '$.session_timeout_min') AS INTEGER) AS session_timeout_min,
       TRY_CAST(json_extract(config, '$.avg_wait_seconds') AS INTEGER) AS avg_wait_seconds,
       TRY_CAST(json_extract_string(config, '$.service_fee') AS DECIMAL(10,2)) AS service_fee,
       json_extract_string(config, '$.operating_hours.start') AS hours_start,
       json_extract_string(config, '$.operating_hours.end') AS hours_end,
       TRY_CAST(json_extract(config, '$.operating_hours.days') AS INTEGER[]) AS open_days
FROM channels"""


SECRET_WORDS = ("secret", "token", "password")


def redact_channel_secrets(channels: DataFrame) -> DataFrame:
    """Channel configuration flattened to key/value rows, secret-like keys
    blanked."""
    c = channels.select("channel_id", F.explode(json_members(F.col("config"))).alias("key", "v"))
    lk = F.lower(F.col("key"))
    secret = F.lit(False)
    for w in SECRET_WORDS:
        secret = secret | lk.contains(w)
    return c.select(
        "channel_id", "key",
        F.when(secret, F.lit('"***"')).otherwise(canonical_json(F.col("v"))).alias("value_text"),
        secret.alias("redacted"),
    )


def run_redact_channel_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    return redact_channel_secrets(Tables(spark, base_dir).channels)
