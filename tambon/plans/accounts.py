"""Accounts that belong to one person, and people who were never told how their
complaint ended."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tambon.operators.components import connected_components
from tambon.plans.common import CURRENT_COMPLAINTS_SQL, clean_logs, current_complaints
from tambon.plans.staffing import LOWER, UPPER
from tambon.sources.tables import Tables

OUTCOME_ACTIONS = ("RESOLVE", "CLOSE", "REJECT")
COUNTRY_CODE = "66"


def _contacts() -> Column:
    """Phone number, mail address and messaging id in comparable form."""
    digits = F.regexp_replace("phone_number", "[^0-9]", "")
    return F.array(
        F.struct(F.lit("phone").alias("kind"), F.regexp_replace(digits, f"^{COUNTRY_CODE}", "0").alias("value")),
        F.struct(F.lit("mail").alias("kind"), F.translate(F.trim("email"), UPPER, LOWER).alias("value")),
        F.struct(F.lit("messaging").alias("kind"), F.col("line_user_id").alias("value")),
    )


def same_person_accounts(users: DataFrame) -> DataFrame:
    """Every account with the smallest user id of its group and the group's size.
    Accounts of a tenant that share a contact are one group, also over others.

    Each account is linked to the smallest id with the same contact, so a contact
    that many accounts share gives one link an account and not one a pair.
    """
    accounts = users.select("user_id", "tenant_id", F.explode(_contacts()).alias("c")).select("user_id", "tenant_id", "c.*")
    given = accounts.where("value is not null and value <> ''")
    shared = ["tenant_id", "kind", "value"]
    first = given.groupBy(*shared).agg(F.min("user_id").alias("first_id"), F.max("user_id").alias("last_id")).where("first_id < last_id")
    links = given.join(first, shared).where("user_id <> first_id").select(F.col("user_id").alias("src"), F.col("first_id").alias("dst"))
    groups = connected_components(links).select(F.col("id").alias("user_id"), "label")
    grouped = users.select("user_id", "tenant_id").join(groups, "user_id", "left").withColumn("group_id", F.coalesce("label", "user_id"))
    sizes = grouped.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return grouped.join(sizes, "group_id").select("user_id", "tenant_id", "group_id", "group_size")


def run_same_person_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return same_person_accounts(Tables(spark, base_dir).users)


SAME_PERSON_ACCOUNTS_SQL = """
WITH RECURSIVE c AS (
    SELECT user_id, tenant_id, 'p' || regexp_replace(regexp_replace(phone_number, '[^0-9]', '', 'g'), '^66', '0') AS v FROM users
    UNION ALL SELECT user_id, tenant_id, 'm' || translate(trim(email), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') FROM users
    UNION ALL SELECT user_id, tenant_id, 'l' || line_user_id FROM users),
e AS (SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM c a JOIN c b ON a.tenant_id = b.tenant_id AND a.v = b.v WHERE length(a.v) > 1),
r AS (SELECT user_id, user_id AS other FROM users UNION SELECT r.user_id, e.b FROM r JOIN e ON r.other = e.a),
g AS (SELECT user_id, min(other) AS group_id, count(*) AS group_size FROM r GROUP BY user_id)
SELECT user_id, tenant_id, group_id, group_size FROM users JOIN g USING (user_id)"""


def unnotified_outcomes(complaints: DataFrame, logs: DataFrame, records: DataFrame) -> DataFrame:
    """Complaints that were resolved, closed or rejected, and not reopened since,
    whose reporter got no notification at or after that moment."""
    at = F.col("action_datetime")
    outcomes = clean_logs(logs).groupBy("complaint_id").agg(
        F.max(F.when(F.col("action").isin(*OUTCOME_ACTIONS), at)).alias("outcome_at"),
        F.max(F.when(F.col("action") == "REOPEN", at)).alias("reopened_at"))
    ended = outcomes.where("outcome_at is not null and (reopened_at is null or reopened_at <= outcome_at)")
    reporters = current_complaints(complaints).where("user_id is not null").select("complaint_id", "tenant_id", "user_id")
    sent = records.select("complaint_id", F.explode("notifications").alias("n")).groupBy("complaint_id", F.col("n.user_id").alias("user_id")).agg(
        F.max("n.sent_at").alias("last_sent_at"))
    told = reporters.join(ended, "complaint_id").join(sent, ["complaint_id", "user_id"], "left")
    return told.where("last_sent_at is null or last_sent_at < outcome_at").select(
        "complaint_id", "tenant_id", "user_id", "outcome_at", "last_sent_at")


def run_unnotified_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return unnotified_outcomes(t.complaints, t.workflow_logs, t.complaint_records)


UNNOTIFIED_OUTCOMES_SQL = "WITH " + CURRENT_COMPLAINTS_SQL + """,
lg AS (SELECT DISTINCT ON (workflow_log_id) complaint_id, upper(trim(action_type)) AS action, action_datetime AS t FROM workflow_logs),
o AS (SELECT complaint_id, max(t) AS outcome_at FROM lg WHERE action IN ('RESOLVE', 'CLOSE', 'REJECT') GROUP BY 1),
n AS (SELECT complaint_id, unnest(notifications) AS n FROM complaint_records),
x AS (SELECT c.complaint_id, c.tenant_id, c.user_id, o.outcome_at,
             (SELECT max(n.n.sent_at) FROM n WHERE n.complaint_id = c.complaint_id AND n.n.user_id = c.user_id) AS last_sent_at
      FROM cur c JOIN o USING (complaint_id) WHERE c.user_id IS NOT NULL AND NOT EXISTS
           (SELECT 1 FROM lg WHERE lg.complaint_id = c.complaint_id AND lg.action = 'REOPEN' AND lg.t > o.outcome_at))
SELECT * FROM x WHERE last_sent_at IS NULL OR last_sent_at < outcome_at"""
