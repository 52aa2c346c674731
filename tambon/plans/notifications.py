"""Notification and attachment reports.

The extract keeps a complaint's notifications and files as lists in
``complaint_records``; ``record_notifications`` and ``record_files`` open them
to one row each, with the tenant of the complaint (null if it was deleted).
Templates are not extracted, so ``render_templates`` takes them as a DataFrame:
tenant_id, template_code, channel, body (text with ``{name}`` placeholders).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tambon.plans.common import current_complaints
from tambon.sources.tables import Tables

#: A placeholder, text without braces, or a brace that belongs to no placeholder.
PART = r"\{[^{}]+\}|[^{]+|\{"


def _opened(spark: SparkSession, base_dir: str, column: str) -> DataFrame:
    records = spark.read.parquet(f"{base_dir}/complaint_records.parquet")
    rows = records.select("complaint_id", F.explode(column).alias("x")).select("complaint_id", "x.*")
    tenants = current_complaints(Tables(spark, base_dir).complaints).select("complaint_id", "tenant_id")
    return rows.join(tenants, "complaint_id", "left")


def record_notifications(spark: SparkSession, base_dir: str) -> DataFrame:
    return _opened(spark, base_dir, "notifications")


def record_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return _opened(spark, base_dir, "files")


def notification_funnel(notifications: DataFrame, keys=("channel", "notification_type")) -> DataFrame:
    """Per channel and type: created, sent, read, the read share of sent
    notifications and the mean minutes from sending to reading."""
    n = notifications.dropDuplicates(["notification_id"])
    sent = F.col("sent_at").isNotNull()
    read = sent & F.coalesce(F.col("is_read"), F.lit(False))
    minutes = F.timestamp_diff("SECOND", F.col("sent_at"), F.col("read_at")) / 60.0
    agg = n.groupBy(*keys).agg(
        F.count("*").alias("created"),
        F.count_if(sent).alias("sent"),
        F.count_if(read).alias("read"),
        F.avg(F.when(read & F.col("read_at").isNotNull(), minutes)).alias("mean_minutes_to_read"),
    )
    return agg.withColumn("read_rate", F.when(F.col("sent") > 0, F.col("read") / F.col("sent")))


def run_notification_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    return notification_funnel(record_notifications(spark, base_dir))


def unread_notifications(notifications: DataFrame, n: int = 20) -> DataFrame:
    """Each user's newest ``n`` unread notifications (ties: greater id),
    for the inbox; the limit is per user and planned as a window group
    limit, so a user with a huge backlog ships only n rows per task."""
    u = notifications.dropDuplicates(["notification_id"]).where(
        F.col("user_id").isNotNull() & ~F.coalesce(F.col("is_read"), F.lit(False)))
    w = Window.partitionBy("user_id").orderBy(F.desc("created_at"), F.desc("notification_id"))
    return u.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= n).select(
        "user_id", F.col("pos").cast("int"), "notification_id", "complaint_id", "notification_type", "created_at")


def run_unread_notifications(spark: SparkSession, base_dir: str) -> DataFrame:
    return unread_notifications(record_notifications(spark, base_dir))


def render_templates(notifications: DataFrame, templates: DataFrame) -> DataFrame:
    """Message text of each notification: its template's body with every
    ``{name}`` replaced by the value of ``name`` in the notification's data
    (strings unquoted, other values as compact JSON); unknown placeholders
    stay as written. The body is cut at its placeholders once, so a value that
    itself contains ``{name}`` is not filled again. Templates join by (tenant,
    template code, channel); without one the message is null."""
    t = templates.select("tenant_id", "template_code", "channel", "body")
    j = notifications.join(t, ["tenant_id", "template_code", "channel"], "left")
    values = F.transform_values(
        F.try_variant_get(F.try_parse_json("data"), "$", "map<string,variant>"),
        lambda k, v: F.coalesce(F.try_variant_get(v, "$", "string"), F.to_json(v)),
    )
    j = j.withColumn("_values", values).withColumn("_parts", F.regexp_extract_all("body", F.lit(PART), 0))

    def filled(part: Column) -> Column:
        name = F.substring(part, F.lit(2), F.length(part) - 2)
        known = part.startswith("{") & part.endswith("}") & F.coalesce(F.map_contains_key("_values", name), F.lit(False))
        return F.when(known, F.coalesce(F.col("_values")[name], F.lit(""))).otherwise(part)

    return j.select("notification_id", "tenant_id", "template_code", "channel", F.array_join(F.transform("_parts", filled), "").alias("message"))


def storage_by_type(files: DataFrame, top_owners: int = 3) -> DataFrame:
    """Bytes and files per tenant and file type, with the ``top_owners``
    uploaders by bytes (ties: smaller id) as an array of (uploader, bytes)."""
    f = files.dropDuplicates(["file_id"])
    per_type = f.groupBy("tenant_id", "file_type").agg(
        F.count("*").alias("files"), F.sum("file_size").alias("bytes"))
    owners = f.groupBy("tenant_id", "file_type", "uploaded_by").agg(F.sum("file_size").alias("owner_bytes"))
    w = Window.partitionBy("tenant_id", "file_type").orderBy(F.desc("owner_bytes"), "uploaded_by")
    top = owners.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= top_owners).groupBy(
        "tenant_id", "file_type").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_r", "uploaded_by", "owner_bytes"))),
                    lambda x: F.struct(x["uploaded_by"].alias("uploaded_by"), x["owner_bytes"].alias("bytes")))
        .alias("largest_owners"))
    return per_type.join(top, ["tenant_id", "file_type"], "left")


def run_file_storage_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return storage_by_type(record_files(spark, base_dir))
