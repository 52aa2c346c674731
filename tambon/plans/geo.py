"""Spatial duplicate detection: complaint pairs of the same tenant and
category filed close together in space and time, and the clusters they
form.

Pairs are found with a grid-blocked equi-join, never a cross product:
points are placed on a 3-D grid over the sphere and on a time grid. Two
reports within the radius and window lie in the same or neighbouring
cells, so one side is replicated into the neighbouring cells it is close
to and joined to the other side's own cell, then verified exactly with the
haversine distance. Cell occupancy is bounded by how many reports fall
within a few radii and windows, not by the data size.

Clusters are connected components computed on a graph that shrinks every
round, checkpointed to cut lineage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tambon.operators.components import connected_components
from tambon.plans.common import current_complaints
from tambon.plans.reports import valid_coordinates
from tambon.sources.tables import Tables

EARTH_RADIUS_M = 6_371_008.8


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres on a sphere."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * radius * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


AXES = ("x", "y", "z", "t")
#: Side of a grid cell in reaches: larger cells mean fewer copies and more comparisons.
CELL = 4


def _coords(df: DataFrame) -> DataFrame:
    """Metric 3-D position on the sphere (metres) and time (hours)."""
    lat, lon = F.radians(F.col("latitude").cast("double")), F.radians(F.col("longitude").cast("double"))
    return df.select(
        "*",
        (F.cos(lat) * F.cos(lon) * EARTH_RADIUS_M).alias("_x"),
        (F.cos(lat) * F.sin(lon) * EARTH_RADIUS_M).alias("_y"),
        (F.sin(lat) * EARTH_RADIUS_M).alias("_z"),
        (F.unix_micros(F.col("created_at").cast("timestamp")) / 3_600_000_000.0).alias("_t"),
    )


def duplicate_reports_nearby(complaints: DataFrame, radius_m: float = 200.0, window_hours: float = 48.0) -> DataFrame:
    """Pairs (a < b) of current complaints of the same tenant and category
    within ``radius_m`` metres and ``window_hours`` hours.

    Cells are four times the reach on every axis (space: the radius as a
    chord, which never exceeds the arc; time: the window). A report is
    replicated into a neighbouring cell only along the axes where it lies
    within reach of that cell's border, so each report goes to 1.5^4 = 5 cells
    on average instead of all 81 neighbours, and any two reports within reach
    still meet in one cell of the report that stays home.
    """
    cur = current_complaints(complaints).where(F.col("category_id").isNotNull() & valid_coordinates()).select(
        "complaint_id", "tenant_id", "category_id", "latitude", "longitude", "created_at"
    )
    reach = {"x": radius_m, "y": radius_m, "z": radius_m, "t": window_hours}
    c = _coords(cur)
    for a in AXES:
        c = c.withColumn(f"_c{a}", F.floor(F.col(f"_{a}") / (CELL * reach[a])))
    own = c.select(
        F.col("complaint_id").alias("a_id"), "tenant_id", "category_id",
        F.col("latitude").alias("a_lat"), F.col("longitude").alias("a_lon"), F.col("created_at").alias("a_at"),
        *[f"_c{a}" for a in AXES],
    )
    near = c
    for a in AXES:
        side = CELL * reach[a]
        low_gap = F.col(f"_{a}") - F.col(f"_c{a}") * side
        high_gap = (F.col(f"_c{a}") + 1) * side - F.col(f"_{a}")
        steps = F.array_compact(F.array(
            F.when(low_gap <= reach[a], F.lit(-1)), F.lit(0), F.when(high_gap <= reach[a], F.lit(1))))
        near = near.withColumn("_d", F.explode(steps)).withColumn(f"_c{a}", F.col(f"_c{a}") + F.col("_d")).drop("_d")
    near = near.select(
        F.col("complaint_id").alias("b_id"), "tenant_id", "category_id",
        F.col("latitude").alias("b_lat"), F.col("longitude").alias("b_lon"), F.col("created_at").alias("b_at"),
        *[f"_c{a}" for a in AXES],
    )
    keys = ["tenant_id", "category_id"] + [f"_c{a}" for a in AXES]
    j = own.join(near, keys).where(F.col("a_id") < F.col("b_id"))
    dist = haversine_m(F.col("a_lat").cast("double"), F.col("a_lon").cast("double"),
                       F.col("b_lat").cast("double"), F.col("b_lon").cast("double"))
    hours = F.abs(F.timestamp_diff("MICROSECOND", F.col("a_at"), F.col("b_at"))) / 3_600_000_000.0
    out = j.select(
        F.col("a_id").alias("complaint_a"), F.col("b_id").alias("complaint_b"),
        dist.alias("distance_m"), hours.cast("double").alias("hours_apart"),
    )
    return out.where((F.col("distance_m") <= radius_m) & (F.col("hours_apart") <= window_hours))


def run_duplicate_reports_nearby(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicate_reports_nearby(Tables(spark, base_dir).complaints)


DUPLICATE_REPORTS_NEARBY_SQL = """
WITH cur AS (SELECT * FROM complaints QUALIFY row_number() OVER (PARTITION BY complaint_id ORDER BY updated_at DESC) = 1),
v AS (SELECT complaint_id, tenant_id, category_id, CAST(latitude AS DOUBLE) AS lat, CAST(longitude AS DOUBLE) AS lon,
             created_at FROM cur
      WHERE category_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
        AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)),
p AS (SELECT a.complaint_id AS complaint_a, b.complaint_id AS complaint_b,
             2 * 6371008.8 * asin(sqrt(least(1.0, pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2)
                 + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2))))
                 AS distance_m,
             abs(epoch_us(a.created_at) - epoch_us(b.created_at)) / 3600000000.0 AS hours_apart
      FROM v a JOIN v b ON a.tenant_id = b.tenant_id AND a.category_id = b.category_id
       AND a.complaint_id < b.complaint_id)
SELECT * FROM p WHERE distance_m <= 200 AND hours_apart <= 48"""


def duplicate_report_groups(complaints: DataFrame, radius_m: float = 200.0, window_hours: float = 48.0) -> DataFrame:
    """Clusters of likely duplicate reports: connected components of the
    nearby-duplicate pairs; every complaint in a component of two or more
    with the component's smallest id and size."""
    pairs = duplicate_reports_nearby(complaints, radius_m, window_hours)
    labels = connected_components(pairs, "complaint_a", "complaint_b")
    size = labels.groupBy("label").agg(F.count("*").alias("group_size"))
    return labels.join(size, "label").select(
        F.col("id").alias("complaint_id"), F.col("label").alias("group_id"), "group_size"
    )


def run_duplicate_report_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicate_report_groups(Tables(spark, base_dir).complaints)

