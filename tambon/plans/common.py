"""Shared first steps of the complaint jobs.

The complaint table is a change extract (several saved versions per
complaint, some exact repeats) and the workflow log holds repeated
deliveries. Almost every job starts from the same cleaned views of them,
defined once here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tambon.operators.dedupe import distinct_by_key, newest_version

# Status codes that count as open work.
OPEN_CODES = ("PENDING", "IN_PROGRESS", "PAUSED")
# Workflow actions the source allows, plus PAUSED, which its data also uses.
ALLOWED_ACTIONS = ("SUBMIT", "ASSIGNED", "RESOLVE", "CLOSE", "REJECT", "REOPEN")
KNOWN_ACTIONS = ALLOWED_ACTIONS + ("PAUSED",)
# Channel codes in their column order for channel reports.
CHANNEL_CODES = ("LINE_LIFF", "WEB", "CALL_CENTER", "WALK_IN")
# The cut-off of the extract: nothing in the tables is at or after it.
EXTRACT_TIME = "2026-07-01 00:00:00"
# Province used by the source when a complaint has none.
DEFAULT_PROVINCE = "กรุงเทพมหานคร"


def current_complaints(complaints: DataFrame) -> DataFrame:
    """One row per complaint: its newest saved version (greatest updated_at)."""
    return newest_version(complaints, "complaint_id", "updated_at")


def normalised_action(col: str = "action_type") -> Column:
    """Action code as the workflow means it: blanks trimmed, upper case."""
    return F.upper(F.trim(F.col(col)))


def clean_logs(logs: DataFrame) -> DataFrame:
    """Workflow log rows once per workflow_log_id, with ``action`` normalised."""
    return distinct_by_key(logs, ["workflow_log_id"]).withColumn("action", normalised_action())


def with_code(
    df: DataFrame,
    lookup: DataFrame,
    fk: str,
    lookup_id: str,
    columns: dict[str, str],
) -> DataFrame:
    """Left-join a lookup table by id and add some of its columns.

    ``columns`` maps lookup column -> output name. A null or unknown id gives
    nulls and never drops the row. Lookup tables are small and fixed per
    tenant, so Spark's size-checked automatic broadcast applies; if a lookup
    ever outgrows the threshold the join falls back to a shuffle join.
    """
    sel = [F.col(lookup_id).alias(f"_lk_{fk}")] + [F.col(k).alias(v) for k, v in columns.items()]
    lk = lookup.select(*sel)
    return df.join(lk, F.col(fk) == F.col(f"_lk_{fk}"), "left").drop(f"_lk_{fk}")


def status_codes(statuses: DataFrame) -> DataFrame:
    return statuses.select("status_id", "status_code", "is_final")


def trimmed_district(col: str = "district") -> Column:
    """District with surrounding white space removed (case kept)."""
    return F.regexp_replace(F.col(col), r"^\s+|\s+$", "")


def int_count(cond: Column) -> Column:
    """Number of rows where ``cond`` holds, as int."""
    return F.count_if(cond).cast("int")


def long_count(cond: Column) -> Column:
    return F.count_if(cond).cast("long")


# SQL building blocks of the reference queries (DuckDB dialect): the
# current version of each complaint and the cleaned workflow log.
CURRENT_COMPLAINTS_SQL = """
cur AS (
    SELECT * FROM complaints
    QUALIFY row_number() OVER (PARTITION BY complaint_id ORDER BY updated_at DESC) = 1
)"""

CLEAN_LOGS_SQL = """
lg AS (
    SELECT DISTINCT ON (workflow_log_id) *, upper(trim(action_type)) AS action
    FROM workflow_logs
)"""


def sql_half_up(num: str, den: str, scale: int, dtype: str) -> str:
    """SQL for num/den rounded half away from zero to ``scale`` places, where
    num and den are integer expressions and den > 0 (exact, no floating point)."""
    p = 10**scale
    return (
        f"CAST(sign({num}) * ((abs(CAST({num} AS HUGEINT)) * {2 * p} + ({den})) // (2 * ({den})))"
        f" / {p}.0 AS {dtype})"
    )


def sql_minutes(start: str, end: str, dtype: str = "DECIMAL(10,2)") -> str:
    """SQL for end - start in minutes rounded half up to 2 places."""
    return sql_half_up(f"(epoch_us({end}) - epoch_us({start}))", "60000000", 2, dtype)


def sql_avg_hours(start: str, end: str) -> str:
    """SQL for the mean of end - start in hours, decimal(8,2) half up, 0 if none."""
    num = f"sum(epoch_us({end}) - epoch_us({start}))"
    den = f"(count({end}) * 3600000000)"
    return f"coalesce(CASE WHEN count({end}) > 0 THEN {sql_half_up(num, den, 2, 'DECIMAL(8,2)')} END, 0)"
