"""Daily and monthly series of new complaints: backlog, moving averages,
period-over-period change, category shares, anomaly flags, trend slopes,
resolution-time ranks and repeat reporters.

Series are aggregated to one row per (tenant, [category,] day) before any
window runs, and gap-free calendars are generated on executors with
``sequence`` + ``explode`` from per-group bounds, so the windows see a
few hundred rows per group regardless of complaint volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tambon.functions.time import hours_between, month_start
from tambon.operators.ranking import group_row_number, ntile_of
from tambon.plans.common import CURRENT_COMPLAINTS_SQL, current_complaints, with_code
from tambon.sources.tables import Tables

FIRST_DAY = "2025-07-01"
LAST_DAY = "2026-06-30"


def _calendar(keys: DataFrame, first: str, last: str, step: str = "1 day", name: str = "day") -> DataFrame:
    """Every date from first to last for each row of ``keys``."""
    seq = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr(f"INTERVAL {step}"))
    return keys.select("*", F.explode(seq).alias(name))


def _category_code(cur: DataFrame, categories: DataFrame) -> DataFrame:
    cur = with_code(cur, categories, "category_id", "category_id", {"category_code": "category_code"})
    return cur.withColumn("category_code", F.coalesce("category_code", F.lit("UNKNOWN")))


# ------------------------------------------------------------ running backlog


def running_backlog(complaints: DataFrame, last_day: str = LAST_DAY) -> DataFrame:
    """Per tenant and calendar day from its first complaint to ``last_day``:
    created, finished and the running backlog."""
    cur = current_complaints(complaints).select(
        "tenant_id", F.to_date("created_at").alias("c_day"),
        F.to_date(F.coalesce("closed_at", "resolved_at")).alias("f_day"),
    )
    created = cur.groupBy("tenant_id", F.col("c_day").alias("day")).agg(F.count("*").alias("created"))
    finished = cur.where(F.col("f_day").isNotNull()).groupBy("tenant_id", F.col("f_day").alias("day")).agg(
        F.count("*").alias("finished")
    )
    bounds = cur.groupBy("tenant_id").agg(F.min("c_day").alias("lo"))
    days = bounds.select("tenant_id", F.explode(F.sequence("lo", F.lit(last_day).cast("date"))).alias("day"))
    s = days.join(created, ["tenant_id", "day"], "left").join(finished, ["tenant_id", "day"], "left").fillna(
        0, ["created", "finished"]
    )
    w = Window.partitionBy("tenant_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return s.select(
        "tenant_id", "day", F.col("created").cast("long"), F.col("finished").cast("long"),
        (F.sum("created").over(w) - F.sum("finished").over(w)).cast("long").alias("backlog"),
    )


def run_running_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    return running_backlog(Tables(spark, base_dir).complaints)


RUNNING_BACKLOG_SQL = "WITH " + CURRENT_COMPLAINTS_SQL + """,
b AS (SELECT tenant_id, min(CAST(created_at AS DATE)) AS lo FROM cur GROUP BY 1),
d AS (SELECT tenant_id, CAST(unnest(generate_series(lo, DATE '2026-06-30', INTERVAL 1 DAY)) AS DATE) AS day FROM b),
c AS (SELECT tenant_id, CAST(created_at AS DATE) AS day, count(*) AS n FROM cur GROUP BY 1, 2),
f AS (SELECT tenant_id, CAST(coalesce(closed_at, resolved_at) AS DATE) AS day, count(*) AS n FROM cur
      WHERE coalesce(closed_at, resolved_at) IS NOT NULL GROUP BY 1, 2)
SELECT d.tenant_id, d.day, coalesce(c.n, 0) AS created, coalesce(f.n, 0) AS finished,
       CAST(sum(coalesce(c.n, 0) - coalesce(f.n, 0)) OVER (PARTITION BY d.tenant_id ORDER BY d.day) AS BIGINT) AS backlog
FROM d LEFT JOIN c ON d.tenant_id = c.tenant_id AND d.day = c.day
LEFT JOIN f ON d.tenant_id = f.tenant_id AND d.day = f.day"""


# ------------------------------------------------------------ moving average


def moving_average_7d(complaints: DataFrame, first: str = FIRST_DAY, last: str = LAST_DAY) -> DataFrame:
    """Daily new complaints per tenant on a gap-free calendar with the mean
    of the day and the six days before it."""
    cur = current_complaints(complaints).select("tenant_id", F.to_date("created_at").alias("day"))
    counts = cur.groupBy("tenant_id", "day").agg(F.count("*").alias("complaints"))
    cal = _calendar(cur.select("tenant_id").distinct(), first, last)
    s = cal.join(counts, ["tenant_id", "day"], "left").fillna(0, ["complaints"])
    w = Window.partitionBy("tenant_id").orderBy("day").rowsBetween(-6, 0)
    return s.select("tenant_id", "day", F.col("complaints").cast("long"),
                    F.avg("complaints").over(w).alias("avg_7d"))


def run_moving_average_7d(spark: SparkSession, base_dir: str) -> DataFrame:
    return moving_average_7d(Tables(spark, base_dir).complaints)


MOVING_AVERAGE_7D_SQL = "WITH " + CURRENT_COMPLAINTS_SQL + """,
d AS (SELECT t.tenant_id, CAST(g AS DATE) AS day FROM (SELECT DISTINCT tenant_id FROM cur) t,
      unnest(generate_series(DATE '2025-07-01', DATE '2026-06-30', INTERVAL 1 DAY)) AS u(g)),
c AS (SELECT tenant_id, CAST(created_at AS DATE) AS day, count(*) AS n FROM cur GROUP BY 1, 2)
SELECT d.tenant_id, d.day, coalesce(c.n, 0) AS complaints,
       avg(coalesce(c.n, 0)) OVER (PARTITION BY d.tenant_id ORDER BY d.day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
           AS avg_7d
FROM d LEFT JOIN c ON d.tenant_id = c.tenant_id AND d.day = c.day"""


# ------------------------------------------------------- period over period


def period_over_period(complaints: DataFrame, categories: DataFrame,
                       first: str = FIRST_DAY, last: str = "2026-06-01") -> DataFrame:
    """Monthly new complaints per tenant and category with month-over-month
    change, on a gap-free 12-month calendar."""
    cur = _category_code(current_complaints(complaints), categories)
    counts = cur.groupBy("tenant_id", "category_code", month_start("created_at").alias("month")).agg(
        F.count("*").alias("complaints")
    )
    cal = _calendar(counts.select("tenant_id", "category_code").distinct(), first, last, "1 month", "month")
    s = cal.join(counts, ["tenant_id", "category_code", "month"], "left").fillna(0, ["complaints"])
    w = Window.partitionBy("tenant_id", "category_code").orderBy("month")
    prev = F.lag("complaints").over(w)
    s = s.withColumn("prev_month", prev)
    change = F.col("complaints") - F.col("prev_month")
    return s.select(
        "tenant_id", "category_code", "month", F.col("complaints").cast("long"),
        F.col("prev_month").cast("long"), change.cast("long").alias("mom_change"),
        F.when(F.col("prev_month") > 0, 100.0 * change / F.col("prev_month")).alias("mom_pct"),
    )


def run_period_over_period(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return period_over_period(t.complaints, t.categories)


PERIOD_OVER_PERIOD_SQL = "WITH " + CURRENT_COMPLAINTS_SQL + """,
x AS (SELECT c.tenant_id, coalesce(k.category_code, 'UNKNOWN') AS category_code,
             CAST(date_trunc('month', c.created_at) AS DATE) AS month
      FROM cur c LEFT JOIN categories k ON c.category_id = k.category_id),
n AS (SELECT tenant_id, category_code, month, count(*) AS n FROM x GROUP BY 1, 2, 3),
d AS (SELECT p.tenant_id, p.category_code, CAST(g AS DATE) AS month
      FROM (SELECT DISTINCT tenant_id, category_code FROM n) p,
      unnest(generate_series(DATE '2025-07-01', DATE '2026-06-01', INTERVAL 1 MONTH)) AS u(g)),
s AS (SELECT d.*, coalesce(n.n, 0) AS complaints,
             lag(coalesce(n.n, 0)) OVER (PARTITION BY d.tenant_id, d.category_code ORDER BY d.month) AS prev_month
      FROM d LEFT JOIN n USING (tenant_id, category_code, month))
SELECT tenant_id, category_code, month, complaints, prev_month, complaints - prev_month AS mom_change,
       CASE WHEN prev_month > 0 THEN 100.0 * (complaints - prev_month) / prev_month END AS mom_pct
FROM s"""


# ------------------------------------------------------ category share of day


def category_share_of_day(complaints: DataFrame, categories: DataFrame) -> DataFrame:
    """Each category's share of a tenant's new complaints of the day."""
    cur = _category_code(current_complaints(complaints), categories)
    per = cur.groupBy("tenant_id", F.to_date("created_at").alias("day"), "category_code").agg(
        F.count("*").alias("complaints")
    )
    total = F.sum("complaints").over(Window.partitionBy("tenant_id", "day"))
    return per.withColumn("day_total", total.cast("long")).withColumn(
        "share", F.col("complaints") / F.col("day_total")
    )


def run_category_share_of_day(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return category_share_of_day(t.complaints, t.categories)


CATEGORY_SHARE_OF_DAY_SQL = "WITH " + CURRENT_COMPLAINTS_SQL + """,
p AS (SELECT c.tenant_id, CAST(c.created_at AS DATE) AS day, coalesce(k.category_code, 'UNKNOWN') AS category_code,
             count(*) AS complaints
      FROM cur c LEFT JOIN categories k ON c.category_id = k.category_id GROUP BY 1, 2, 3)
SELECT *, CAST(sum(complaints) OVER (PARTITION BY tenant_id, day) AS BIGINT) AS day_total,
       complaints / sum(complaints) OVER (PARTITION BY tenant_id, day) AS share
FROM p"""


# ------------------------------------------------------------ anomaly z-score


def daily_anomaly_zscore(complaints: DataFrame, categories: DataFrame, first: str = FIRST_DAY,
                         last: str = LAST_DAY, threshold: int = 3) -> DataFrame:
    """Days whose count is ``threshold`` sample deviations above the mean of
    the previous 7 days, per tenant and category.

    The test is made on exact integer moments (42 * variance = 7*S2 - S1^2),
    so days on the threshold are classified exactly.
    """
    cur = _category_code(current_complaints(complaints), categories)
    counts = cur.groupBy("tenant_id", "category_code", F.to_date("created_at").alias("day")).agg(
        F.count("*").alias("x")
    )
    cal = _calendar(counts.select("tenant_id", "category_code").distinct(), first, last)
    s = cal.join(counts, ["tenant_id", "category_code", "day"], "left").fillna(0, ["x"])
    w = Window.partitionBy("tenant_id", "category_code").orderBy("day").rowsBetween(-7, -1)
    s = s.withColumn("s1", F.sum("x").over(w)).withColumn("s2", F.sum(F.col("x") * F.col("x")).over(w)).withColumn(
        "n", F.count("x").over(w)
    )
    s = s.where((F.col("day") >= F.date_add(F.lit(first).cast("date"), 7)) & (F.col("n") == 7))
    v42 = 7 * F.col("s2") - F.col("s1") * F.col("s1")
    d7 = 7 * F.col("x") - F.col("s1")
    # sd >= 0.5  <=>  v42 >= 10.5 ; z >= t  <=>  d7 >= 0 and 42 d7^2 >= 49 t^2 v42
    hit = (2 * v42 >= 21) & (d7 >= 0) & (42 * d7 * d7 >= 49 * threshold * threshold * v42)
    mean = F.col("s1") / 7.0
    sd = F.sqrt(v42 / 42.0)
    return s.where(hit).select(
        "tenant_id", "category_code", "day", F.col("x").cast("long").alias("count"),
        mean.alias("mean_7d"), sd.alias("sd_7d"), ((F.col("x") - mean) / sd).alias("z"),
    )


def run_daily_anomaly_zscore(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return daily_anomaly_zscore(t.complaints, t.categories)


DAILY_ANOMALY_ZSCORE_SQL = "WITH " + CURRENT_COMPLAINTS_SQL + """,
x AS (SELECT c.tenant_id, coalesce(k.category_code, 'UNKNOWN') AS category_code, CAST(c.created_at AS DATE) AS day
      FROM cur c LEFT JOIN categories k ON c.category_id = k.category_id),
n AS (SELECT tenant_id, category_code, day, count(*) AS n FROM x GROUP BY 1, 2, 3),
d AS (SELECT p.tenant_id, p.category_code, CAST(g AS DATE) AS day
      FROM (SELECT DISTINCT tenant_id, category_code FROM n) p,
      unnest(generate_series(DATE '2025-07-01', DATE '2026-06-30', INTERVAL 1 DAY)) AS u(g)),
s AS (SELECT d.*, coalesce(n.n, 0) AS x FROM d LEFT JOIN n USING (tenant_id, category_code, day)),
m AS (SELECT *, avg(x) OVER w AS m, stddev_samp(x) OVER w AS sd
      FROM s WINDOW w AS (PARTITION BY tenant_id, category_code ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT tenant_id, category_code, day, x AS count, m AS mean_7d, sd AS sd_7d, (x - m) / sd AS z
FROM m WHERE day >= DATE '2025-07-08' AND sd >= 0.5 AND (x - m) / sd >= 3"""


# ------------------------------------------------------------- trend slope


def category_trend_slope(complaints: DataFrame, categories: DataFrame, end_day: str = LAST_DAY,
                         days: int = 14) -> DataFrame:
    """Least-squares slope of daily counts over the ``days`` days ending on
    ``end_day``, per tenant and category with complaints in the window.

    With x = 0..n-1 the slope is sum((x - mean_x) * y) / sum((x - mean_x)^2);
    days without complaints contribute nothing, so no calendar is needed.
    """
    cur = _category_code(current_complaints(complaints), categories)
    end = F.lit(end_day).cast("date")
    x = F.datediff(F.to_date("created_at"), F.date_sub(end, days - 1))
    cur = cur.where((x >= 0) & (x < days)).withColumn("x", x)
    mean_x = (days - 1) / 2.0
    sxx = sum((i - mean_x) ** 2 for i in range(days))
    return cur.groupBy("tenant_id", "category_code").agg(
        F.count("*").alias("total"),
        (F.sum(F.col("x") - mean_x) / sxx).alias("slope"),
    )


def run_category_trend_slope(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return category_trend_slope(t.complaints, t.categories)


CATEGORY_TREND_SLOPE_SQL = "WITH " + CURRENT_COMPLAINTS_SQL + """,
x AS (SELECT c.tenant_id, coalesce(k.category_code, 'UNKNOWN') AS category_code, CAST(c.created_at AS DATE) AS day
      FROM cur c LEFT JOIN categories k ON c.category_id = k.category_id
      WHERE CAST(c.created_at AS DATE) BETWEEN DATE '2026-06-17' AND DATE '2026-06-30'),
n AS (SELECT tenant_id, category_code, day, count(*) AS y FROM x GROUP BY 1, 2, 3),
p AS (SELECT DISTINCT tenant_id, category_code FROM n),
d AS (SELECT p.*, CAST(g AS DATE) AS day, datediff('day', DATE '2026-06-17', CAST(g AS DATE)) AS xi
      FROM p, unnest(generate_series(DATE '2026-06-17', DATE '2026-06-30', INTERVAL 1 DAY)) AS u(g))
SELECT tenant_id, category_code, CAST(sum(coalesce(y, 0)) AS BIGINT) AS total,
       regr_slope(coalesce(y, 0), xi) AS slope
FROM d LEFT JOIN n USING (tenant_id, category_code, day) GROUP BY 1, 2"""


# --------------------------------------------------- resolution percent rank


def resolution_percent_rank(complaints: DataFrame, priorities: DataFrame) -> DataFrame:
    """Quartile, percent rank and cumulative share of each resolved
    complaint's resolution hours within its tenant and priority.

    A (tenant, priority) group can hold a large share of all complaints,
    so ranks are not taken with a window over the group: rows get their
    position from a range-partitioned global sort (``group_row_number``),
    and ties are resolved from the first and last position of each
    (group, hours) value.
    """
    cur = current_complaints(complaints).where(F.col("resolved_at").isNotNull())
    cur = with_code(cur, priorities, "priority_id", "priority_id", {"priority_code": "priority_code"})
    cur = cur.select(
        "complaint_id", "tenant_id", F.coalesce("priority_code", F.lit("UNKNOWN")).alias("priority_code"),
        hours_between("created_at", "resolved_at").alias("hours"),
    )
    keys = ["tenant_id", "priority_code"]
    r = group_row_number(cur, keys, ["hours", "complaint_id"])
    ties = r.groupBy(*keys, "hours").agg(F.min("_rn").alias("_lo"), F.max("_rn").alias("_hi"))
    r = r.join(ties, [*keys, "hours"])
    return r.select(
        "complaint_id", "tenant_id", "priority_code", "hours",
        ntile_of(F.col("_rn"), F.col("_n"), 4).alias("quartile"),
        F.when(F.col("_n") > 1, (F.col("_lo") - 1) / (F.col("_n") - 1)).otherwise(F.lit(0.0)).alias("pct_rank"),
        (F.col("_hi") / F.col("_n")).alias("cume"),
    )


def run_resolution_percent_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return resolution_percent_rank(t.complaints, t.priority_levels)


RESOLUTION_PERCENT_RANK_SQL = "WITH " + CURRENT_COMPLAINTS_SQL + """,
x AS (SELECT c.complaint_id, c.tenant_id, coalesce(p.priority_code, 'UNKNOWN') AS priority_code,
             (epoch_us(c.resolved_at) - epoch_us(c.created_at)) / 3600000000.0 AS hours
      FROM cur c LEFT JOIN priority_levels p ON c.priority_id = p.priority_id WHERE c.resolved_at IS NOT NULL)
SELECT complaint_id, tenant_id, priority_code, hours,
       CAST(ntile(4) OVER (PARTITION BY tenant_id, priority_code ORDER BY hours, complaint_id) AS INTEGER) AS quartile,
       percent_rank() OVER (PARTITION BY tenant_id, priority_code ORDER BY hours) AS pct_rank,
       cume_dist() OVER (PARTITION BY tenant_id, priority_code ORDER BY hours) AS cume
FROM x"""


# ----------------------------------------------------------- repeat reporter

DAY_US = 86_400_000_000


def repeat_reporter_24h(complaints: DataFrame, window_hours: int = 24) -> DataFrame:
    """For each complaint, how many other complaints the same citizen (and
    tenant) filed in the preceding ``window_hours`` hours.

    Reporters are heavily skewed, so the count is not a window over one
    reporter's whole history. Time is cut into buckets of the window
    length; each complaint is placed in its own bucket as a target and in
    the next bucket as context. A window partitioned by (reporter, bucket)
    then sees at most two buckets of one reporter, which is all a target
    needs, and no task ever holds a reporter's whole history.
    """
    span = window_hours * 3_600_000_000
    cur = current_complaints(complaints).where(F.col("user_id").isNotNull()).select(
        "complaint_id", "user_id", "tenant_id", "created_at",
        F.unix_micros(F.col("created_at").cast("timestamp")).alias("_us"),
    )
    cur = cur.withColumn("_b", F.floor(F.col("_us") / span))
    placed = cur.select("*", F.explode(F.array(
        F.struct(F.col("_b").alias("bucket"), F.lit(True).alias("target")),
        F.struct((F.col("_b") + 1).alias("bucket"), F.lit(False).alias("target")),
    )).alias("p")).select("complaint_id", "user_id", "tenant_id", "created_at", "_us", "p.bucket", "p.target")
    w = Window.partitionBy("user_id", "tenant_id", "bucket").orderBy("_us").rangeBetween(-span, -1)
    counted = placed.withColumn("prior_24h", F.count("*").over(w))
    return counted.where(F.col("target") & (F.col("prior_24h") >= 1)).select(
        "complaint_id", "user_id", "tenant_id", "created_at", F.col("prior_24h").cast("long")
    )


def run_repeat_reporter_24h(spark: SparkSession, base_dir: str) -> DataFrame:
    return repeat_reporter_24h(Tables(spark, base_dir).complaints)


REPEAT_REPORTER_24H_SQL = "WITH " + CURRENT_COMPLAINTS_SQL + """,
x AS (SELECT a.complaint_id, a.user_id, a.tenant_id, a.created_at,
             (SELECT count(*) FROM cur b WHERE b.user_id = a.user_id AND b.tenant_id = a.tenant_id
                AND b.created_at >= a.created_at - INTERVAL 24 HOUR AND b.created_at < a.created_at) AS prior_24h
      FROM cur a WHERE a.user_id IS NOT NULL)
SELECT * FROM x WHERE prior_24h >= 1"""
