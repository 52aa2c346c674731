"""Weekly opening hours of the intake channels, and time counted within them.

A channel's configuration gives its hours as an object (start, end, list of
days) or as text ('08:00-20:00' on 'Mon-Fri'); a lunch break may be cut out of
both. Everything here works on the same intervals in minutes of the day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tambon.functions.time import micros_as_minutes
from tambon.plans.common import current_complaints
from tambon.sources.tables import Tables

WEEKDAYS = ("MON", "TUE", "WED", "THU", "FRI", "SAT", "SUN")
CLOCK = r"([01]?\d|2[0-4]):([0-5]\d)"


def _minutes(text: Column) -> Column:
    """Minutes of the day of 'HH:MM' up to '24:00', null for anything else."""
    part = F.when(F.trim(text).rlike(f"^{CLOCK}$"), F.split(F.trim(text), ":").cast("array<int>"))
    at = part[0] * 60 + part[1]
    return F.when(at <= 1440, at)


def _range(text: Column) -> Column:
    """Minutes `from` and `to` of 'HH:MM-HH:MM'."""
    ends = F.split(text, "-")
    return F.when(F.size(ends) == 2, F.struct(_minutes(ends[0]).alias("from"), _minutes(F.try_element_at(ends, F.lit(2))).alias("to")))


def _day_range(text: Column) -> Column:
    """Weekday numbers (1 = Monday) of 'Mon-Fri' or 'Sat'; a range may pass Sunday."""
    names = F.array(*map(F.lit, WEEKDAYS))
    ends = F.transform(F.split(text, "-"), lambda d: F.array_position(names, F.upper(F.substring(F.trim(d), 1, 3))).cast("int"))
    first, last = ends[0], F.element_at(ends, -1)
    days = F.transform(F.sequence(first, F.when(last < first, last + 7).otherwise(last)), lambda d: (d - 1) % 7 + 1)
    return F.when((F.size(ends) <= 2) & ~F.array_contains(ends, 0), days)


def opening_intervals(channels: DataFrame) -> DataFrame:
    """One row per channel, open weekday and interval: channel_id, tenant_id,
    channel_code, weekday, and the minutes of the day `opens` and `closes`.

    Channels without readable hours or days have no rows; a break that can't be
    read is none; repeated rows and days count once.
    """
    config = channels.select("channel_id", "tenant_id", "channel_code", F.try_parse_json("config").alias("v"))

    def get(path: str, dtype: str = "string") -> Column:
        return F.try_variant_get("v", path, dtype)

    read = config.select(
        "channel_id", "tenant_id", "channel_code",
        F.coalesce(
            F.when(get("$.operating_hours.start").isNotNull(), F.struct(
                _minutes(get("$.operating_hours.start")).alias("from"), _minutes(get("$.operating_hours.end")).alias("to"))),
            _range(get("$.operating_hours")),
        ).alias("hours"),
        F.coalesce(get("$.operating_hours.days", "array<int>"), _day_range(get("$.operating_days"))).alias("days"),
        _range(get("$.lunch_break")).alias("lunch"),
    ).where("hours.from < hours.to")
    rest = F.col("lunch.from") < F.col("lunch.to")
    start, end = F.col("hours.from"), F.col("hours.to")
    pieces = F.array(
        F.struct(start.alias("opens"), F.when(rest, F.least("lunch.from", end)).otherwise(end).alias("closes")),
        F.struct(F.when(rest, F.greatest("lunch.to", start)).otherwise(end).alias("opens"), end.alias("closes")),
    )
    each = read.select("channel_id", "tenant_id", "channel_code", F.explode("days").alias("weekday"), pieces.alias("pieces"))
    opened = each.where("weekday between 1 and 7").select("channel_id", "tenant_id", "channel_code", "weekday", F.inline("pieces"))
    return opened.where("opens < closes").distinct()


def channel_opening_hours(channels: DataFrame) -> DataFrame:
    """Weekly opening hours, times as 'HH:MM'."""
    def clock(minutes: str) -> Column:
        return F.format_string("%02d:%02d", F.floor(F.col(minutes) / 60), F.col(minutes) % 60)

    return opening_intervals(channels).select(
        "channel_id", "tenant_id", "weekday", clock("opens").alias("opens_at"), clock("closes").alias("closes_at"))


def run_channel_opening_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    return channel_opening_hours(Tables(spark, base_dir).channels)


CHANNEL_OPENING_HOURS_SQL = """
WITH c AS (SELECT DISTINCT channel_id, tenant_id, json_extract_string(config, '$.operating_hours.start') AS opens_at,
                  json_extract_string(config, '$.operating_hours.end') AS closes_at,
                  CAST(json_extract(config, '$.operating_hours.days') AS INTEGER[]) AS days FROM channels)
SELECT channel_id, tenant_id, unnest(list_distinct(days)) AS weekday, opens_at, closes_at FROM c WHERE opens_at < closes_at"""


def business_minutes(complaints: DataFrame, channels: DataFrame) -> DataFrame:
    """Minutes to resolution counted only while the intake channel is open.

    A case's life is cut into calendar days on executors (one row per day), each
    day's overlap with the channel's intervals is measured and summed per case.
    """
    week = opening_intervals(channels).groupBy("channel_id", "channel_code").agg(
        F.collect_list(F.struct("weekday", "opens", "closes")).alias("week"))
    cur = current_complaints(complaints).where(F.col("resolved_at") >= F.col("created_at"))
    cur = cur.select("complaint_id", "channel_id", "created_at", "resolved_at").join(week, "channel_id")
    days = cur.select("*", F.explode(F.sequence(F.to_date("created_at"), F.to_date("resolved_at"))).alias("d"))

    def overlap(total: Column, piece: Column) -> Column:
        midnight = F.col("d").cast("timestamp_ntz")
        low = F.greatest(F.timestamp_add("MINUTE", piece["opens"], midnight), F.col("created_at"))
        high = F.least(F.timestamp_add("MINUTE", piece["closes"], midnight), F.col("resolved_at"))
        return total + F.greatest(F.timestamp_diff("MICROSECOND", low, high), F.lit(0))

    today = F.filter("week", lambda piece: piece["weekday"] == F.weekday("d") + 1)
    counted = days.select("complaint_id", "channel_code", "created_at", "resolved_at", F.aggregate(today, F.lit(0).cast("long"), overlap).alias("open"))
    life = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("resolved_at"))
    return counted.groupBy("complaint_id", "channel_code", life.alias("life")).agg(F.sum("open").alias("open")).select(
        "complaint_id", "channel_code", micros_as_minutes(F.col("open")).alias("business_minutes"), micros_as_minutes(F.col("life")).alias("elapsed_minutes"))


def run_business_minutes(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return business_minutes(t.complaints, t.channels)


BUSINESS_MINUTES_SQL = """
WITH cur AS (SELECT * FROM complaints QUALIFY row_number() OVER (PARTITION BY complaint_id ORDER BY updated_at DESC) = 1),
ch AS (SELECT channel_id, channel_code, json_extract_string(config, '$.operating_hours.start') AS hs,
              json_extract_string(config, '$.operating_hours.end') AS he,
              CAST(json_extract(config, '$.operating_hours.days') AS INTEGER[]) AS days
       FROM channels WHERE json_extract(config, '$.operating_hours.start') IS NOT NULL
         AND json_extract(config, '$.operating_hours.end') IS NOT NULL
         AND json_extract(config, '$.operating_hours.days') IS NOT NULL),
c AS (SELECT cur.complaint_id, ch.channel_code, cur.created_at, cur.resolved_at, ch.hs, ch.he, ch.days
      FROM cur JOIN ch ON cur.channel_id = ch.channel_id
      WHERE cur.resolved_at IS NOT NULL AND cur.resolved_at >= cur.created_at),
d AS (SELECT c.*, CAST(g AS DATE) AS day
      FROM c, unnest(generate_series(CAST(created_at AS DATE), CAST(resolved_at AS DATE), INTERVAL 1 DAY)) AS u(g)),
o AS (SELECT complaint_id,
             greatest(0, epoch_us(least(day + CAST(he AS TIME), resolved_at))
                         - epoch_us(greatest(day + CAST(hs AS TIME), created_at))) AS us
      FROM d WHERE list_contains(days, isodow(day)))
SELECT c.complaint_id, c.channel_code,
       CAST(round(coalesce((SELECT sum(us) FROM o WHERE o.complaint_id = c.complaint_id), 0) / 60000000.0, 2)
            AS DECIMAL(12,2)) AS business_minutes,
       CAST(round((epoch_us(c.resolved_at) - epoch_us(c.created_at)) / 60000000.0, 2) AS DECIMAL(12,2)) AS elapsed_minutes
FROM c"""
