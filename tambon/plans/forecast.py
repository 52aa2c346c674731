"""Forecast of new complaints per day, for staffing the intake desks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tambon.plans.common import current_complaints
from tambon.sources.tables import Tables

HORIZON_DAYS = 28
#: Whole weeks before the cutoff that a forecast learns from.
WEEKS = 8
#: Complaints on one weekday at which a tenant's own rhythm weighs as much as that of all tenants.
OWN_RHYTHM = 40


def complaint_volume_forecast(complaints: DataFrame, cutoff: str = "2026-06-01") -> DataFrame:
    """Predicted and actual new complaints of each tenant for the 28 days from
    ``cutoff`` on, learned from complaints created before it only.

    The tenant's daily mean of the last weeks is spread over the weekdays. A
    tenant with few complaints follows the weekdays of all tenants, since its own
    counts are mostly chance; the more it has, the more its own weekdays count.
    """
    day = dt.date.fromisoformat(cutoff)
    created = current_complaints(complaints).where("tenant_id is not null and created_at is not null").select(
        "tenant_id", F.to_date("created_at").alias("day"))
    daily = created.groupBy("tenant_id", "day").agg(F.count("*").alias("n"))
    start = F.lit(day - dt.timedelta(weeks=WEEKS))
    tenants = daily.where(F.col("day") < F.lit(day)).groupBy("tenant_id").agg(
        F.sum(F.when(F.col("day") >= start, F.col("n")).otherwise(0)).alias("total"))
    recent = daily.where(F.col("day").between(start, F.lit(day - dt.timedelta(days=1))))
    own = recent.groupBy("tenant_id", F.weekday("day").alias("weekday")).agg(F.sum("n").alias("own"))
    of_all = own.groupBy("weekday").agg(F.sum("own").alias("all"))  # seven rows
    rhythm = of_all.select("weekday", (F.col("all") / F.sum("all").over(Window.partitionBy())).alias("common_share"))

    days = F.explode(F.sequence(F.lit(day), F.lit(day + dt.timedelta(days=HORIZON_DAYS - 1))))
    grid = tenants.select("tenant_id", "total", days.alias("forecast_date")).withColumn("weekday", F.weekday("forecast_date"))
    joined = grid.join(rhythm, "weekday", "left").join(own, ["tenant_id", "weekday"], "left").na.fill(0, ["own", "common_share"])
    weight = F.col("total") / 7 / (F.col("total") / 7 + OWN_RHYTHM)
    expected = weight * F.col("own") + (1 - weight) * F.col("total") * F.col("common_share")
    actual = daily.where(F.col("day") >= F.lit(day)).select("tenant_id", F.col("day").alias("forecast_date"), F.col("n").alias("actual_count"))
    return joined.join(actual, ["tenant_id", "forecast_date"], "left").select(
        "tenant_id", "forecast_date", (expected / WEEKS).alias("predicted_count"), F.coalesce("actual_count", F.lit(0)).alias("actual_count"))


def run_complaint_volume_forecast(spark: SparkSession, base_dir: str, cutoff: str = "2026-06-01") -> DataFrame:
    return complaint_volume_forecast(Tables(spark, base_dir).complaints, cutoff)


#: The plain forecast that the one above is measured against: the mean count on the same weekday.
WEEKDAY_MEAN_FORECAST_SQL = """
WITH cur AS (SELECT tenant_id, CAST(created_at AS DATE) AS day FROM complaints
             QUALIFY row_number() OVER (PARTITION BY complaint_id ORDER BY updated_at DESC) = 1),
t AS (SELECT DISTINCT tenant_id FROM cur WHERE day < DATE '2026-06-01'),
g AS (SELECT tenant_id, CAST(DATE '2026-06-01' + INTERVAL (i) DAY AS DATE) AS forecast_date FROM t, range(28) r(i))
SELECT tenant_id, forecast_date,
       (SELECT count(*) / 8.0 FROM cur WHERE cur.tenant_id = g.tenant_id AND day >= DATE '2026-04-06' AND day < DATE '2026-06-01'
        AND isodow(day) = isodow(forecast_date)) AS predicted_count,
       (SELECT count(*) FROM cur WHERE cur.tenant_id = g.tenant_id AND day = forecast_date) AS actual_count
FROM g"""
