"""A tenant's own copy of its data, when it leaves or asks for it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tambon.session import scratch_path
from tambon.sources.tables import table_path

EXPORTED_TABLES = (
    "status_master", "priority_levels", "categories", "subcategories", "channels", "teams", "complaints", "workflow_logs",
    "complaint_feedback", "ai_analysis", "audit_logs", "api_logs", "departments", "role_permissions", "users", "complaint_records",
)


def largest_tenant(complaints: DataFrame) -> str | None:
    """The tenant with most complaints, on a tie the smallest id."""
    counts = complaints.where("tenant_id is not null").groupBy("tenant_id").agg(F.count_distinct("complaint_id").alias("n"))
    row = counts.orderBy(F.desc("n"), "tenant_id").first()
    return row and row["tenant_id"]


def rows_of_tenant(table: DataFrame, complaints: DataFrame, categories: DataFrame, tenant_id: str | None) -> DataFrame:
    """Rows of ``table`` that belong to the tenant, by their own tenant_id or
    else by that of their complaint or category. Equal rows are kept once."""
    if "tenant_id" in table.columns:
        own = table.where(F.col("tenant_id") == F.lit(tenant_id))
    else:
        parents, key = (complaints, "complaint_id") if "complaint_id" in table.columns else (categories, "category_id")
        own = table.join(parents.where(F.col("tenant_id") == F.lit(tenant_id)).select(key), key, "left_semi").select(*table.columns)
    # grouping turns -0.0 into 0.0, so the row as it was is carried beside the keys
    return own.withColumn("_row", F.struct(*own.columns)).dropDuplicates(own.columns).select("_row.*")


def export_tenant(spark: SparkSession, base_dir: str, target: str, tenant_id: str | None = None) -> DataFrame:
    """Write the tenant's rows (default: of the largest tenant) of each table to a
    Parquet table of its own in ``target``; the rows counted in each as written."""
    tables = {name: spark.read.parquet(table_path(base_dir, name)) for name in EXPORTED_TABLES}
    tenant_id = tenant_id or largest_tenant(tables["complaints"])
    counts = []
    for name, table in tables.items():
        path = table_path(target, name)
        rows_of_tenant(table, tables["complaints"], tables["categories"], tenant_id).write.parquet(path)
        written = spark.read.schema(table.schema).parquet(path)
        counts.append(written.agg(F.lit(name).alias("table_name"), F.count("*").alias("rows_exported")))
    return reduce(DataFrame.unionByName, counts)


def run_tenant_data_export(spark: SparkSession, base_dir: str, tenant_id: str | None = None) -> DataFrame:
    return export_tenant(spark, base_dir, scratch_path(spark, "tenant-export"), tenant_id)


def _tenant_data_export_sql() -> str:
    by_complaint = ("workflow_logs", "complaint_feedback", "ai_analysis", "complaint_records")
    own = "tenant_id = (SELECT id FROM t)"
    parents = {name: f"complaint_id IN (SELECT complaint_id FROM complaints WHERE {own})" for name in by_complaint}
    parents["subcategories"] = f"category_id IN (SELECT category_id FROM categories WHERE {own})"
    parts = [
        f"SELECT '{name}' AS table_name, count(*) AS rows_exported FROM (SELECT DISTINCT * FROM {name} WHERE {parents.get(name, own)})"
        for name in EXPORTED_TABLES
    ]
    return ("WITH t AS (SELECT tenant_id AS id FROM complaints WHERE tenant_id IS NOT NULL GROUP BY 1 "
            "ORDER BY count(DISTINCT complaint_id) DESC, 1 LIMIT 1)\n" + "\nUNION ALL ".join(parts))


TENANT_DATA_EXPORT_SQL = _tenant_data_export_sql()
