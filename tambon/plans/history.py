"""Change handling: keyed upsert of the complaint change extract, snapshot
differences, SCD-style layout evolution, schema drift across files and
the CSV export.

Upserts on plain parquet are done by partition replacement: the current
table is partitioned by a hash bucket of the key, a merge rewrites only
the buckets that contain changed keys (dynamic partition overwrite), and
the merged buckets are first materialised in the checkpoint folder so a
job never overwrites a path it is still reading.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyarrow import parquet as pq
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tambon.functions.time import ts_lit
from tambon.operators.dedupe import newest_version
from tambon.plans.common import CURRENT_COMPLAINTS_SQL, current_complaints, with_code
from tambon.session import materialize, scratch_path
from tambon.sources.schemas import COMPLAINTS
from tambon.sources.tables import Tables

COMPLAINT_COLUMNS = [f.name for f in COMPLAINTS.fields]


# ------------------------------------------------------------------ upsert


def complaints_upsert(current: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Merge change rows into a current-state table: one row per
    complaint_id, the greatest updated_at winning. Merging the same
    changes again, or in any split of earlier and later batches, gives the
    same table."""
    rows = changes.select(*COMPLAINT_COLUMNS)
    if current is not None:
        rows = current.select(*COMPLAINT_COLUMNS).unionByName(rows)
    return newest_version(rows, "complaint_id", "updated_at").select(*COMPLAINT_COLUMNS)


def run_complaints_upsert(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Merges the change extract into the current table at ``table`` (a new
    one by default) and returns the table."""
    table = table or scratch_path(spark, "current-complaints")
    merge_into_current(spark, table, Tables(spark, base_dir).complaints)
    return spark.read.schema(COMPLAINTS).parquet(table).select(*COMPLAINT_COLUMNS)


COMPLAINTS_UPSERT_SQL = "WITH " + CURRENT_COMPLAINTS_SQL + "\nSELECT * FROM cur"

KEY_BUCKETS = 64


def key_bucket(col: str = "complaint_id", buckets: int = KEY_BUCKETS) -> F.Column:
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def merge_into_current(spark: SparkSession, table_path: str, changes: DataFrame,
                       buckets: int = KEY_BUCKETS) -> None:
    """Upsert changes into the current table stored at ``table_path``
    (parquet partitioned by ``key_bucket``), rewriting only the buckets that
    hold changed complaints."""
    changes = changes.select(*COMPLAINT_COLUMNS).withColumn("key_bucket", key_bucket(buckets=buckets))
    bucketed = StructType(COMPLAINTS.fields + [StructField("key_bucket", IntegerType())])
    try:
        target = spark.read.schema(bucketed).parquet(table_path)
    except AnalysisException:
        target = None  # first load: no current table yet
    if target is not None:
        touched = [r["key_bucket"] for r in changes.select("key_bucket").distinct().collect()]  # at most `buckets`
        target = target.where(F.col("key_bucket").isin(touched))
        merged = complaints_upsert(target.drop("key_bucket"), changes.drop("key_bucket"))
    else:
        merged = complaints_upsert(None, changes.drop("key_bucket"))
    merged = merged.withColumn("key_bucket", key_bucket(buckets=buckets))
    # materialise before overwriting the buckets it was read from
    staged = scratch_path(spark, "complaints-merge")
    merged.write.mode("overwrite").parquet(staged)
    spark.read.parquet(staged).hint("rebalance", "key_bucket").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("key_bucket").parquet(table_path)


def touch_updated_at(old: DataFrame, new: DataFrame, key: str, as_of: str,
                     compare: list[str] | None = None) -> DataFrame:
    """New versions of rows with ``updated_at`` set to ``as_of`` where any
    compared column changed (null-safe) or the row is new, and kept from the
    old version where nothing changed, as an update trigger would."""
    cols = [c for c in new.columns if c != "updated_at"]
    compare = compare or [c for c in cols if c != key]
    o = old.select(key, *[F.col(c).alias(f"_o_{c}") for c in compare], F.col("updated_at").alias("_o_updated_at"))
    j = new.join(o, key, "left")
    same = F.lit(True)
    for c in compare:
        same = same & F.col(c).eqNullSafe(F.col(f"_o_{c}"))
    unchanged = F.col("_o_updated_at").isNotNull() & same
    stamped = F.when(unchanged, F.col("_o_updated_at")).otherwise(ts_lit(as_of))
    return j.select(*cols, stamped.alias("updated_at"))


# ------------------------------------------------------------ snapshot diff

DIFF_COLUMNS = ("current_status_id", "assigned_team_id", "assigned_user_id", "category_id", "subcategory_id",
                "priority_id", "is_public_view", "resolved_at", "closed_at")


def state_at(complaints: DataFrame, t: str) -> DataFrame:
    """Each complaint's newest version saved before ``t``."""
    return current_complaints(complaints.where(F.col("updated_at") < ts_lit(t)))


def complaint_snapshot_diff(complaints: DataFrame, t1: str = "2026-03-01 00:00:00",
                            t2: str = "2026-07-01 00:00:00") -> DataFrame:
    """Complaints inserted, deleted or updated between the states at t1 and
    t2, with the sorted names of the changed fields (audit-row shape)."""
    a = state_at(complaints, t1).select("complaint_id", *[F.col(c).alias(f"a_{c}") for c in DIFF_COLUMNS],
                                        F.lit(True).alias("_a"))
    b = state_at(complaints, t2).select("complaint_id", *[F.col(c).alias(f"b_{c}") for c in DIFF_COLUMNS],
                                        F.lit(True).alias("_b"))
    j = a.join(b, "complaint_id", "full_outer")
    names = F.array(*[F.when(~F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}")), F.lit(c)) for c in DIFF_COLUMNS])
    changed = F.array_sort(F.filter(names, lambda x: x.isNotNull()))
    change = (
        F.when(F.col("_a").isNull(), "INSERT").when(F.col("_b").isNull(), "DELETE")
        .when(F.size(changed) > 0, "UPDATE")
    )
    out = j.select("complaint_id", change.alias("change"), changed.alias("_cols"))
    return out.where(F.col("change").isNotNull()).select(
        "complaint_id", "change",
        F.when(F.col("change") == "UPDATE", F.col("_cols")).otherwise(F.array().cast("array<string>")).alias(
            "changed_columns"),
    )


def run_complaint_snapshot_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    return complaint_snapshot_diff(Tables(spark, base_dir).complaints)


def _snapshot_sql() -> str:
    st = lambda t: (f"(SELECT * FROM complaints WHERE updated_at < TIMESTAMP '{t}' QUALIFY row_number() OVER "
                    f"(PARTITION BY complaint_id ORDER BY updated_at DESC) = 1)")
    diffs = ", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in DIFF_COLUMNS)
    return f"""
WITH a AS {st('2026-03-01 00:00:00')}, b AS {st('2026-07-01 00:00:00')},
j AS (SELECT coalesce(a.complaint_id, b.complaint_id) AS complaint_id, a.complaint_id IS NULL AS ins,
             b.complaint_id IS NULL AS del, list_sort(list_filter([{diffs}], lambda x: x IS NOT NULL)) AS cols
      FROM a FULL OUTER JOIN b ON a.complaint_id = b.complaint_id)
SELECT complaint_id, CASE WHEN ins THEN 'INSERT' WHEN del THEN 'DELETE' ELSE 'UPDATE' END AS change,
       CASE WHEN ins OR del THEN CAST([] AS VARCHAR[]) ELSE cols END AS changed_columns
FROM j WHERE ins OR del OR len(cols) > 0"""


COMPLAINT_SNAPSHOT_DIFF_SQL = _snapshot_sql()


# -------------------------------------------------------- layout evolution

# Columns of the earlier complaint layout that the current layout dropped,
# and those it added.
OLD_ONLY_COMPLAINT_COLUMNS = ("title",)
NEW_COMPLAINT_COLUMNS = ("additional_detail", "location_deatails")


def complaints_to_current_layout(old: DataFrame) -> DataFrame:
    """Complaint rows of the earlier layout (with ``title``, without
    additional_detail and location_deatails, district optional) in the
    current layout. The whole title is kept in additional_detail, where the
    length check reports long ones; a missing district becomes 'UNKNOWN'."""
    out = old.withColumn("additional_detail", F.col("title")).withColumn(
        "location_deatails", F.lit(None).cast("string")
    ).withColumn("district", F.coalesce(F.col("district"), F.lit("UNKNOWN")))
    return out.select(*[F.col(f.name).cast(f.dataType) for f in COMPLAINTS.fields])


def schema_evolve_union(old: DataFrame, current: DataFrame) -> DataFrame:
    """Earlier-layout complaint rows brought to the current layout and
    unioned with current-layout rows; ``layout`` tells where each row came
    from."""
    a = complaints_to_current_layout(old).withColumn("layout", F.lit("old"))
    b = current.select(*COMPLAINT_COLUMNS).withColumn("layout", F.lit("current"))
    return a.unionByName(b)


def sla_to_current_layout(old: DataFrame, complaints: DataFrame) -> DataFrame:
    """SLA rows of the earlier layout (integer minutes in one column for each
    type, breached or not as the only states, no tenant) in the current layout.

    The tenant comes from the complaint. A row that has not ended has no minutes;
    unless it is breached already, it is pending.
    """
    minutes = F.when(F.col("sla_type") == "RESPONSE", F.col("response_time_minutes")).otherwise(F.col("resolution_time_minutes"))
    breached = F.coalesce(F.col("is_breached"), F.lit(False))
    tenants = current_complaints(complaints).select("complaint_id", "tenant_id")
    return old.drop("tenant_id").join(tenants, "complaint_id", "left").select(
        "complaint_id", "tenant_id", "sla_type", "sla_name", "start_time", "due_time", F.col("target_minutes").cast("int").alias("target_minutes"),
        minutes.cast("decimal(10,2)").alias("elapsed_minutes"), breached.alias("is_breached"), "breached_at",
        F.when(breached, "BREACHED").when(minutes.isNull(), "PENDING").otherwise("ON_TIME").alias("sla_status"),
    )


def sla_layout_union(old: DataFrame, current: DataFrame, complaints: DataFrame) -> DataFrame:
    """Earlier-layout SLA rows brought to the current layout and unioned with
    current-layout rows; ``layout`` tells where each row came from."""
    a = sla_to_current_layout(old, complaints)
    return a.withColumn("layout", F.lit("old")).unionByName(current.select(*a.columns).withColumn("layout", F.lit("current")))


# ------------------------------------------------------------- schema drift


def _footer_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each column of each file. Only the end of a file is read."""
    for batch in batches:
        for path in batch.column("path").to_pylist():
            system, name = fs.FileSystem.from_uri(path)
            with system.open_input_file(name) as file:
                fields = pq.read_schema(file)
            columns = [[path] * len(fields), fields.names, [str(f.type) for f in fields], [f.nullable for f in fields]]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, FOOTER_TYPES, strict=True)], names=FOOTER_NAMES)


FOOTER_NAMES = ["path", "column_name", "type", "nullable"]
FOOTER_TYPES = [pa.string(), pa.string(), pa.string(), pa.bool_()]


def schema_drift_report(spark: SparkSession, table: str) -> DataFrame:
    """Columns that were added, dropped, retyped or changed between required and
    nullable from one folder of the Parquet table at ``table`` to the next, in
    the order of the folders' names (partitions by date: in time).

    The tasks read the files' footers, as Spark's own reader calls every column
    nullable. Where the files of a folder differ, its type is the list of theirs,
    and a column is nullable if it is in one of them or missing there.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(table).select("path")
    folder = F.regexp_replace("path", "/[^/]*$", "")
    footers = files.mapInArrow(_footer_columns, "path string, column_name string, type string, nullable boolean")
    footers = materialize(footers.withColumn("folder", folder), "footers")
    sizes = footers.groupBy("folder").agg(F.count_distinct("path").alias("files"))
    columns = footers.groupBy("folder", "column_name").agg(
        F.concat_ws("|", F.array_sort(F.collect_set("type"))).alias("type"), F.bool_or("nullable").alias("nullable"), F.count("*").alias("held"))
    columns = columns.join(sizes, "folder").select("folder", "column_name", "type", (F.col("nullable") | (F.col("held") < F.col("files"))).alias("nullable"))
    # one row a folder, so a single task can order them
    steps = sizes.select(F.col("folder").alias("from_path"), F.lead("folder").over(Window.orderBy("folder")).alias("to_path")).where("to_path is not null")
    keys = ["from_path", "to_path", "column_name"]
    old = steps.join(columns, steps.from_path == columns.folder).select(*keys, F.struct("type", "nullable").alias("old"))
    new = steps.join(columns, steps.to_path == columns.folder).select(*keys, F.struct("type", "nullable").alias("new"))

    def change(name: str, when: Column, field: str) -> Column:
        return F.when(when, F.struct(F.lit(name).alias("change"), F.col(f"old.{field}").cast("string").alias("old"), F.col(f"new.{field}").cast("string").alias("new")))

    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    changes = F.array(
        change("ADDED", F.col("old").isNull(), "type"),
        change("DROPPED", F.col("new").isNull(), "type"),
        change("RETYPED", both & (F.col("old.type") != F.col("new.type")), "type"),
        change("NULLABILITY", both & (F.col("old.nullable") != F.col("new.nullable")), "nullable"),
    )
    found = old.join(new, keys, "full_outer").select(*keys, F.explode(F.filter(changes, lambda c: c.isNotNull())).alias("c"))
    return found.select(*keys, "c.change", F.col("c.old").alias("old_value"), F.col("c.new").alias("new_value"))


# ------------------------------------------------------------------ export


def export_rows(complaints: DataFrame, statuses: DataFrame, categories: DataFrame, priorities: DataFrame,
                tenant_id: str | None = None) -> DataFrame:
    """Current complaints of one tenant (default: the busiest) with codes."""
    from tambon.plans.reports import busiest_tenant

    cur = current_complaints(complaints)
    if tenant_id is None:
        cur = cur.join(F.broadcast(busiest_tenant(cur)), "tenant_id", "left_semi")
    else:
        cur = cur.where(F.col("tenant_id") == tenant_id)
    cur = with_code(cur, statuses, "current_status_id", "status_id", {"status_code": "status_code"})
    cur = with_code(cur, categories, "category_id", "category_id", {"category_code": "category_code"})
    cur = with_code(cur, priorities, "priority_id", "priority_id", {"priority_code": "priority_code"})
    return cur.select("complaint_no", "created_at", "status_code", "category_code", "priority_code", "district", "detail")


CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    # keep blanks at the ends of fields (the writer trims them by default)
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# Null is an unquoted empty field and the empty string is "" (the usual CSV
# convention); on reading, no text stands for null, so "" stays a string.
READ_NULL_MARKER = "\u0001"

EXPORT_SCHEMA = ("complaint_no string, created_at timestamp_ntz, status_code string, category_code string, "
                 "priority_code string, district string, detail string")


def export_csv(df: DataFrame, path: str) -> None:
    """Write CSV with a header line in UTF-8; fields holding commas, quotes
    (doubled), line breaks or nothing are quoted, so every value survives a
    round trip."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_export(spark: SparkSession, path: str, schema: str = EXPORT_SCHEMA) -> DataFrame:
    return spark.read.options(**CSV_OPTIONS).option("nullValue", READ_NULL_MARKER).schema(schema).csv(path)


def run_export_complaints_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the busiest tenant's complaints and return the file read back."""
    t = Tables(spark, base_dir)
    rows = export_rows(t.complaints, t.status_master, t.categories, t.priority_levels)
    path = scratch_path(spark, "complaints-export")
    export_csv(rows, path)
    return read_export(spark, path)


EXPORT_COMPLAINTS_CSV_SQL = "WITH " + CURRENT_COMPLAINTS_SQL + """,
t AS (SELECT tenant_id FROM cur GROUP BY 1 ORDER BY count(*) DESC, tenant_id LIMIT 1)
SELECT c.complaint_no, c.created_at, s.status_code, k.category_code, p.priority_code, c.district, c.detail
FROM cur c LEFT JOIN status_master s ON c.current_status_id = s.status_id
LEFT JOIN categories k ON c.category_id = k.category_id LEFT JOIN priority_levels p ON c.priority_id = p.priority_id
WHERE c.tenant_id = (SELECT tenant_id FROM t)"""
