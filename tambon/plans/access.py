"""Hierarchies and access: the team tree closure with rolled-up load,
complaints visible to each staff user, and role/permission reports.

The source's role, permission and membership tables are not part of the
extract, so the access reports work from what the workflow log shows:
a staff user's role is the ``action_role_id`` they act under, a role's
permissions are the workflow actions taken under it
(``workflow:<ACTION>``), and a user belongs to the teams they were
assigned work in. Every function takes these as DataFrames, so real
membership and grant tables can be passed in their place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tambon.functions.time import ts_lit
from tambon.plans.common import KNOWN_ACTIONS, OPEN_CODES, clean_logs, current_complaints, with_code
from tambon.session import checkpoint_dir, materialize
from tambon.sources.tables import Tables


# ------------------------------------------------------------- team closure


def tree_closure(nodes: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """All (ancestor_id, node_id, depth) pairs of a parent-pointer tree,
    depth 0 included. A parent missing from ``nodes`` ends the chain; a
    cycle stops at the first repeated node. Each round extends every path
    by one parent with an equi-join; rounds go on until no path grows, and
    the frontier is checkpointed so lineage stays short on deep trees."""
    spark = nodes.sparkSession
    checkpoint_dir(spark)
    edges = nodes.where(F.col(parent_col).isNotNull()).select(
        F.col(id_col).alias("_child"), F.col(parent_col).alias("_parent"))
    edges = edges.join(nodes.select(F.col(id_col).alias("_parent")), "_parent", "left_semi")
    base = nodes.select(F.col(id_col).alias("ancestor_id"), F.col(id_col).alias("team_id"), F.lit(0).alias("depth"),
                        F.array(F.col(id_col)).alias("_path"))
    result = [base]
    frontier = base
    while True:
        step = frontier.join(edges, frontier.ancestor_id == edges._child).where(
            ~F.array_contains("_path", F.col("_parent"))
        ).select(
            F.col("_parent").alias("ancestor_id"), "team_id", (F.col("depth") + 1).alias("depth"),
            F.concat("_path", F.array("_parent")).alias("_path"),
        ).checkpoint()
        if step.isEmpty():
            break
        result.append(step)
        frontier = step
    return reduce(lambda a, b: a.unionByName(b), result).drop("_path")


def team_hierarchy_closure(teams: DataFrame, complaints: DataFrame, statuses: DataFrame) -> DataFrame:
    """Ancestor-descendant pairs of the team tree with depth, and the open
    current complaints assigned to the descendant (sum them by ancestor for
    the rolled-up load)."""
    closure = tree_closure(teams, "team_id", "parent_team_id")
    cur = with_code(current_complaints(complaints), statuses, "current_status_id", "status_id",
                    {"status_code": "status_code"})
    open_per_team = cur.where(F.col("status_code").isin(*OPEN_CODES)).groupBy(
        F.col("assigned_team_id").alias("team_id")).agg(F.count("*").alias("open_cases_subtree"))
    return closure.join(open_per_team, "team_id", "left").select(
        "ancestor_id", "team_id", F.col("depth").cast("int"),
        F.coalesce("open_cases_subtree", F.lit(0)).cast("long").alias("open_cases_subtree"),
    )


def run_team_hierarchy_closure(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return team_hierarchy_closure(t.teams, t.complaints, t.status_master)


TEAM_HIERARCHY_CLOSURE_SQL = """
WITH RECURSIVE c(ancestor_id, team_id, depth, path) AS (
    SELECT team_id, team_id, 0, [team_id] FROM teams
    UNION ALL
    SELECT t.parent_team_id, c.team_id, c.depth + 1, list_append(c.path, t.parent_team_id)
    FROM c JOIN teams t ON t.team_id = c.ancestor_id
    WHERE t.parent_team_id IS NOT NULL AND t.parent_team_id IN (SELECT team_id FROM teams)
      AND NOT list_contains(c.path, t.parent_team_id)
),
cur AS (SELECT * FROM complaints QUALIFY row_number() OVER (PARTITION BY complaint_id ORDER BY updated_at DESC) = 1),
o AS (SELECT c.assigned_team_id AS team_id, count(*) AS n FROM cur c JOIN status_master s ON c.current_status_id = s.status_id
      WHERE s.status_code IN ('PENDING', 'IN_PROGRESS', 'PAUSED') GROUP BY 1)
SELECT c.ancestor_id, c.team_id, CAST(c.depth AS INTEGER) AS depth, CAST(coalesce(o.n, 0) AS BIGINT) AS open_cases_subtree
FROM c LEFT JOIN o ON c.team_id = o.team_id"""


# ------------------------------------------------------ staff and grants


def staff_memberships(logs: DataFrame) -> DataFrame:
    """(user_id, team_id) pairs of staff assigned work in a team."""
    lg = clean_logs(logs).where(F.col("assigned_user").isNotNull() & F.col("assigned_team_id").isNotNull())
    return lg.select(F.col("assigned_user").alias("user_id"), F.col("assigned_team_id").alias("team_id")).distinct()


def staff_roles(logs: DataFrame) -> DataFrame:
    """(user_id, role_id) pairs of users acting under a role."""
    lg = clean_logs(logs).where(F.col("action_by").isNotNull() & F.col("action_role_id").isNotNull())
    return lg.select(F.col("action_by").alias("user_id"), F.col("action_role_id").alias("role_id")).distinct()


def role_grants(logs: DataFrame) -> DataFrame:
    """(role_id, permission_code) pairs: workflow actions taken under a role."""
    lg = clean_logs(logs).where(F.col("action_role_id").isNotNull())
    return lg.select(F.col("action_role_id").alias("role_id"),
                     F.concat(F.lit("workflow:"), F.col("action")).alias("permission_code")).distinct()


def visibility_grants(teams: DataFrame, memberships: DataFrame) -> DataFrame:
    """What each staff user may see, as (user_id, tenant_id, team_id,
    via_team): complaints of the teams below their own and of teams of the
    same department, within their tenant. A null ``team_id`` stands for the
    tenant's public complaints. ``via_team`` is the membership behind it."""
    closure = tree_closure(teams, "team_id", "parent_team_id")
    member = memberships.join(teams.select("team_id", "tenant_id"), "team_id").select(
        "user_id", F.col("team_id").alias("via_team"), "tenant_id")
    below = member.join(closure.select(F.col("ancestor_id").alias("via_team"), "team_id"), "via_team")
    dept = teams.where(F.col("department_id").isNotNull()).select("team_id", "department_id")
    same_dept = member.join(dept.select(F.col("team_id").alias("via_team"), "department_id"), "via_team").join(
        dept, "department_id").drop("department_id")
    public = member.withColumn("team_id", F.lit(None).cast("string"))
    own_tenant = below.unionByName(same_dept).join(teams.select("team_id", "tenant_id"), ["team_id", "tenant_id"], "left_semi")
    return own_tenant.unionByName(public).groupBy("user_id", "tenant_id", "team_id").agg(F.min("via_team").alias("via_team"))


def visible_complaints(complaints: DataFrame, grants: DataFrame, user_id: str) -> DataFrame:
    """The current complaints that one user may see."""
    mine = grants.where(F.col("user_id") == user_id)
    current = current_complaints(complaints)
    public = mine.where(F.col("team_id").isNull()).select("tenant_id")
    by_team = mine.where(F.col("team_id").isNotNull()).select("tenant_id", F.col("team_id").alias("assigned_team_id"))
    return current.where("is_public_view").join(public, "tenant_id", "left_semi").unionByName(
        current.where("not coalesce(is_public_view, false)").join(by_team, ["tenant_id", "assigned_team_id"], "left_semi")
        .select(*current.columns))


def row_level_visibility(complaints: DataFrame, teams: DataFrame, memberships: DataFrame) -> DataFrame:
    """Each user's grants with the number of current complaints they open. The
    complaints of one user come from ``visible_complaints``; a row per user and
    complaint would grow with the product of both."""
    team = F.when(~F.coalesce("is_public_view", F.lit(False)), F.col("assigned_team_id"))
    shown = current_complaints(complaints).where("is_public_view or assigned_team_id is not null")
    counts = shown.groupBy("tenant_id", team.alias("_team")).agg(F.count("*").alias("_n"))
    grants = visibility_grants(teams, memberships).alias("g")
    same = (F.col("g.tenant_id") == F.col("c.tenant_id")) & F.col("g.team_id").eqNullSafe(F.col("c._team"))
    return grants.join(counts.alias("c"), same, "left").select("g.*", F.coalesce("_n", F.lit(0)).alias("complaints"))


def run_row_level_visibility(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return row_level_visibility(t.complaints, t.teams, staff_memberships(t.workflow_logs))


def effective_permissions(user_roles: DataFrame, grants: DataFrame, active_roles: DataFrame | None = None,
                          active_permissions: DataFrame | None = None) -> DataFrame:
    """Permissions each user holds through their roles; when active role or
    permission lists are given, only those count."""
    ur = user_roles
    if active_roles is not None:
        ur = ur.join(active_roles.select("role_id"), "role_id", "left_semi")
    g = grants
    if active_permissions is not None:
        g = g.join(active_permissions.select("permission_code"), "permission_code", "left_semi")
    return ur.join(g, "role_id").select("user_id", "role_id", "permission_code").distinct()


def run_effective_permissions(spark: SparkSession, base_dir: str) -> DataFrame:
    lg = Tables(spark, base_dir).workflow_logs
    return effective_permissions(staff_roles(lg), role_grants(lg))


def permission_matrix(grants: DataFrame, permissions: list[str]) -> DataFrame:
    """Role x permission yes/no grid: one row per role, one boolean column
    per permission code (a pivot over the known permission list)."""
    piv = grants.groupBy("role_id").pivot("permission_code", permissions).agg(F.count(F.lit(1)))
    return piv.select("role_id", *[F.coalesce(F.col(f"`{p}`") > 0, F.lit(False)).alias(p) for p in permissions])


def permission_set_report(grants: DataFrame) -> DataFrame:
    """Per permission: the roles holding it and whether every role does."""
    roles = grants.select("role_id").distinct()
    n_roles = roles.agg(F.count("*").alias("_n")).withColumn("_one", F.lit(1))
    per_perm = grants.groupBy("permission_code").agg(
        F.array_sort(F.collect_set("role_id")).alias("roles"), F.count_distinct("role_id").alias("_k"))
    per_perm = per_perm.withColumn("_one", F.lit(1)).join(F.broadcast(n_roles), "_one").select(
        "permission_code", "roles", (F.col("_k") == F.col("_n")).alias("shared_by_all"))
    return per_perm


def permission_report(grants: DataFrame, permissions: list[str]) -> DataFrame:
    """The role x permission grid with, per role, the permissions that every
    role holds (``shared``) and those that only other roles hold (``lacks``)."""
    summary = permission_set_report(grants).agg(
        F.array_sort(F.collect_list(F.when(F.col("shared_by_all"), F.col("permission_code")))).alias("shared"),
        F.array_sort(F.collect_list("permission_code")).alias("_all"))
    held = grants.groupBy("role_id").agg(F.collect_set("permission_code").alias("_held"))
    # the summary is a single row
    joined = permission_matrix(grants, permissions).join(held, "role_id").withColumn("_one", F.lit(1)).join(
        F.broadcast(summary.withColumn("_one", F.lit(1))), "_one")
    return joined.withColumn("lacks", F.array_except("_all", "_held")).drop("_one", "_all", "_held")


def run_permission_matrix_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observed role x action grid of the workflow log."""
    return permission_report(role_grants(Tables(spark, base_dir).workflow_logs), [f"workflow:{a}" for a in KNOWN_ACTIONS])


# Pairs of permissions one role should not hold together (separation of
# duties): raising a case and closing or resolving it, rejecting and
# reopening it.
CONFLICTING_PERMISSIONS = [
    ("workflow:SUBMIT", "workflow:CLOSE"),
    ("workflow:SUBMIT", "workflow:RESOLVE"),
    ("workflow:REJECT", "workflow:REOPEN"),
]


def separation_of_duty_conflicts(grants: DataFrame, pairs=CONFLICTING_PERMISSIONS) -> DataFrame:
    """Roles holding both permissions of a declared conflicting pair."""
    spark = grants.sparkSession
    conflicts = spark.createDataFrame(pairs, "permission_a string, permission_b string")
    a = grants.select("role_id", F.col("permission_code").alias("permission_a"))
    b = grants.select("role_id", F.col("permission_code").alias("permission_b"))
    return a.join(F.broadcast(conflicts), "permission_a").join(b, ["role_id", "permission_b"]).select(
        "role_id", "permission_a", "permission_b")


def run_separation_of_duty_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return separation_of_duty_conflicts(role_grants(Tables(spark, base_dir).workflow_logs))


# ------------------------------------------------------------- admin grants

#: Ids of the core permissions start so.
CORE_PERMISSION = "bb000001-"


def admin_role_grants(role_permissions: DataFrame, granted_at: str = "2024-06-01 08:00:00") -> DataFrame:
    """All grants after every ADMIN role was given every core permission.

    Rows without a role only name a permission. Grants that exist keep their
    own time, so a second run on the result adds nothing. Permissions are a
    small fixed table; their ids are the only values that come to the driver.
    """
    held = role_permissions.where("role_id is not null").groupBy("role_id", "permission_id").agg(F.min("created_at").alias("created_at"))
    core = role_permissions.where(F.col("permission_id").startswith(CORE_PERMISSION)).select("permission_id").distinct()
    ids = sorted(r["permission_id"] for r in core.collect())
    admins = role_permissions.where("role_code = 'ADMIN' and role_id is not null").select("role_id").distinct()
    wanted = admins.select("role_id", F.explode(F.array(*map(F.lit, ids)).cast("array<string>")).alias("permission_id"))
    missing = wanted.join(held, ["role_id", "permission_id"], "left_anti").withColumn("created_at", ts_lit(granted_at))
    return held.withColumn("is_new", F.lit(False)).unionByName(missing.withColumn("is_new", F.lit(True)))


def run_admin_role_grants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stores the completed grants and reads them back."""
    return materialize(admin_role_grants(spark.read.parquet(f"{base_dir}/role_permissions.parquet")), "role-grants")
