"""API request log reports: latency percentiles per route, client
sessions and mergeable distinct-client counts.

Endpoints are normalised to routes (query string and trailing slash
dropped, id segments replaced by ``{id}``) with built-in array functions.
Exact percentiles use Spark's ``percentile`` aggregate, whose buffer is a
value->count map: a busy route costs memory in distinct latencies, not in
requests, and the buffers merge map-side. Approximate percentiles and
distinct counts use mergeable sketches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tambon.functions.time import hour_start
from tambon.operators.sessions import gap_sessions
from tambon.sources.tables import Tables

UUID_SEGMENT = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"


def route(endpoint: Column) -> Column:
    """Endpoint without query string and trailing '/', UUID segments as {id}."""
    path = F.regexp_replace(F.regexp_replace(endpoint, r"\?.*$", ""), r"/+$", "")
    segs = F.transform(F.split(path, "/"), lambda s: F.when(s.rlike(UUID_SEGMENT), F.lit("{id}")).otherwise(s))
    return F.array_join(segs, "/")


def clean_requests(api: DataFrame) -> DataFrame:
    """Requests once per log_id, with ``route`` and upper-case ``method``."""
    return api.dropDuplicates(["log_id"]).withColumn("route", route(F.col("endpoint"))).withColumn(
        "method", F.upper(F.col("method"))
    )


def is_error(status: Column) -> Column:
    """Server error or timeout (no status)."""
    return status.isNull() | (status >= 500)


def api_latency_percentiles(api: DataFrame) -> DataFrame:
    """Exact p50/p95/p99 latency and error rate per method, route and hour."""
    r = clean_requests(api)
    ms = F.col("response_time_ms").cast("double")
    return r.groupBy("method", "route", hour_start("request_time").alias("hour")).agg(
        F.count("*").alias("requests"),
        F.percentile(ms, 0.5).alias("p50"),
        F.percentile(ms, 0.95).alias("p95"),
        F.percentile(ms, 0.99).alias("p99"),
        F.avg(is_error(F.col("status_code")).cast("double")).alias("error_rate"),
    )


def run_api_latency_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return api_latency_percentiles(Tables(spark, base_dir).api_logs)


ROUTE_SQL = (
    "array_to_string(list_transform(string_split(regexp_replace(regexp_replace(endpoint, '\\?.*$', ''), '/+$', ''), '/'),"
    " lambda s: CASE WHEN regexp_full_match(s, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')"
    " THEN '{id}' ELSE s END), '/')"
)

API_LATENCY_PERCENTILES_SQL = f"""
WITH r AS (SELECT DISTINCT ON (log_id) *, {ROUTE_SQL} AS route, upper(method) AS m FROM api_logs)
SELECT m AS method, route, date_trunc('hour', request_time) AS hour, count(*) AS requests,
       quantile_cont(response_time_ms, 0.5) AS p50, quantile_cont(response_time_ms, 0.95) AS p95,
       quantile_cont(response_time_ms, 0.99) AS p99,
       avg(CASE WHEN status_code IS NULL OR status_code >= 500 THEN 1.0 ELSE 0.0 END) AS error_rate
FROM r GROUP BY 1, 2, 3"""


def api_latency_percentiles_approx(api: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Daily p50/p95/p99 per method and route from a quantile sketch: each
    value is an observed latency whose rank is within n/accuracy of the
    exact rank (well inside 1% of the group)."""
    r = clean_requests(api)
    ms = F.col("response_time_ms")
    q = F.percentile_approx(ms, [0.5, 0.95, 0.99], accuracy)
    agg = r.groupBy("method", "route", F.to_date("request_time").alias("day")).agg(
        F.count("*").alias("requests"), q.alias("_q")
    )
    return agg.select(
        "method", "route", "day", "requests",
        *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(("p50", "p95", "p99"))],
    )


def run_api_latency_percentiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return api_latency_percentiles_approx(Tables(spark, base_dir).api_logs)


def api_sessionize(api: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each client address split by ``gap_minutes`` of
    inactivity, with request and error counts."""
    r = api.dropDuplicates(["log_id"]).where(F.col("ip_address").isNotNull()).select(
        "log_id", "ip_address", "request_time", "status_code"
    )
    s = gap_sessions(r, "ip_address", "request_time", gap_minutes * 60, tiebreak="log_id")
    return s.groupBy("ip_address", "session_no").agg(
        F.min("request_time").alias("session_start"), F.max("request_time").alias("session_end"),
        F.count("*").alias("requests"), F.count_if(is_error(F.col("status_code"))).alias("errors"),
    )


def run_api_sessionize(spark: SparkSession, base_dir: str) -> DataFrame:
    return api_sessionize(Tables(spark, base_dir).api_logs)


API_SESSIONIZE_SQL = """
WITH r AS (SELECT DISTINCT ON (log_id) * FROM api_logs WHERE ip_address IS NOT NULL),
g AS (SELECT *, lag(request_time) OVER (PARTITION BY ip_address ORDER BY request_time, log_id) AS prev FROM r),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(request_time) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY ip_address ORDER BY request_time, log_id) AS session_no FROM g)
SELECT ip_address, CAST(session_no AS BIGINT) AS session_no, min(request_time) AS session_start,
       max(request_time) AS session_end, count(*) AS requests,
       count(*) FILTER (WHERE status_code IS NULL OR status_code >= 500) AS errors
FROM s GROUP BY 1, 2"""


def approx_distinct_api_clients(api: DataFrame, lg_config_k: int = 14, window_days: int = 7) -> DataFrame:
    """Approximate distinct client addresses per tenant and day, and over
    the trailing ``window_days`` days, from mergeable HLL sketches: one
    sketch per (tenant, day) is built once and unioned for the window, so
    no raw address is re-read and any period can be merged later."""
    daily = api.groupBy("tenant_id", F.to_date("request_time").alias("request_date")).agg(
        F.hll_sketch_agg("ip_address", lg_config_k).alias("sk")
    )
    spread = daily.select(
        "tenant_id", "request_date", "sk",
        F.explode(F.sequence(F.lit(0), F.lit(window_days - 1))).alias("_k"),
    ).withColumn("_target", F.date_add("request_date", F.col("_k")))
    weekly = spread.groupBy("tenant_id", F.col("_target").alias("request_date")).agg(
        F.hll_union_agg("sk").alias("wsk")
    )
    # keep the windows of dates that exist; null tenants match null tenants
    d = daily.select(F.col("tenant_id").alias("_t"), F.col("request_date").alias("_d"), "sk")
    j = d.join(weekly, F.col("_t").eqNullSafe(F.col("tenant_id")) & (F.col("_d") == F.col("request_date")))
    return j.select(
        F.col("_t").alias("tenant_id"), F.col("_d").alias("request_date"),
        F.hll_sketch_estimate("sk").alias("approx_clients"),
        F.hll_sketch_estimate("wsk").alias("weekly_clients"),
    )


def run_approx_distinct_api_clients(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_distinct_api_clients(Tables(spark, base_dir).api_logs)


# exact counts the sketch estimates are judged against
EXACT_DISTINCT_API_CLIENTS_SQL = """
WITH d AS (SELECT DISTINCT tenant_id, CAST(request_time AS DATE) AS request_date FROM api_logs)
SELECT d.tenant_id, d.request_date,
       (SELECT count(DISTINCT ip_address) FROM api_logs a WHERE a.tenant_id IS NOT DISTINCT FROM d.tenant_id
          AND CAST(a.request_time AS DATE) = d.request_date) AS approx_clients,
       (SELECT count(DISTINCT ip_address) FROM api_logs a WHERE a.tenant_id IS NOT DISTINCT FROM d.tenant_id
          AND CAST(a.request_time AS DATE) BETWEEN d.request_date - 6 AND d.request_date) AS weekly_clients
FROM d"""
