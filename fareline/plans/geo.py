"""Zone geometry jobs: reprojected shapes, centres, point-in-zone assignment
and the zone-filled trip table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline import schemas
from fareline.functions import geo as g
from fareline.operators import zones as zops
from fareline.operators.dims import broadcast_if_small
from fareline.plans.common import canonical, zones
from fareline.session import new_work_dir, use_utc
from fareline.sources.tables import read_table, spread
from fareline.sources.writers import read_trips, write_trips


def shapes(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "zone_shapes")


def zone_shapes_wgs84(spark: SparkSession, root: str) -> DataFrame:
    """Every zone shape reprojected from state-plane feet to degrees."""
    return zops.shapes_to_wgs84(shapes(spark, root))


def _inverse_sql(x: str, y: str) -> tuple[str, str]:
    c = g.LCC
    a2, a4, a6, a8 = g._inverse_series()
    dx = f"(({x}) * {g.US_FOOT_M!r} - {g.LCC_FALSE_EASTING_M!r})"
    dy = f"({c.rho0!r} - (({y}) * {g.US_FOOT_M!r} - {g.LCC_FALSE_NORTHING_M!r}))"
    rho = f"sqrt({dx} * {dx} + {dy} * {dy})"
    t = f"pow({rho} / {g.ELLIPSOID_A * c.F!r}, {1 / c.n!r})"
    lon = f"degrees(atan2({dx}, {dy}) / {c.n!r} + {c.lon0!r})"
    chi = f"({math.pi / 2!r} - 2 * atan({t}))"
    phi = (f"({chi} + {a2!r} * sin(2 * {chi}) + {a4!r} * sin(4 * {chi}) "
           f"+ {a6!r} * sin(6 * {chi}) + {a8!r} * sin(8 * {chi}))")
    return lon, f"degrees({phi})"


_POLYS_SQL = ("CASE json_extract_string(geometry, '$.type') "
              "WHEN 'Polygon' THEN [CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][])] "
              "WHEN 'MultiPolygon' THEN CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][][]) END")
_VLON, _VLAT = _inverse_sql("v[1]", "v[2]")

ZONE_SHAPES_WGS84_SQL = f"""
SELECT objectid, locationid, zone, borough,
  list_transform({_POLYS_SQL}, lambda p: list_transform(p, lambda r: list_transform(r,
    lambda v: [{_VLON}, {_VLAT}]))) AS polygons
FROM zone_shapes"""


def zone_centres(spark: SparkSession, root: str) -> DataFrame:
    """Bounding-box centre of each zone, in feet and degrees."""
    return zops.zone_centres(shapes(spark, root))


_CLON, _CLAT = _inverse_sql("x_ft", "y_ft")
ZONE_CENTRES_BODY = f"""
SELECT locationid, x_ft, y_ft, {_CLON} AS centre_lon, {_CLAT} AS centre_lat FROM (
  SELECT locationid, (min(x) + max(x)) / 2 AS x_ft, (min(y) + max(y)) / 2 AS y_ft FROM (
    SELECT locationid, v[1] AS x, v[2] AS y FROM (
      SELECT locationid, unnest(flatten(flatten({_POLYS_SQL}))) AS v FROM zone_shapes))
  GROUP BY locationid)"""

ZONE_CENTRES_SQL = ZONE_CENTRES_BODY


def zones_with_centres(spark: SparkSession, root: str) -> DataFrame:
    """The zone dimension with each zone's centre point (NULL without a shape)."""
    return zops.zones_with_centres(zones(spark, root), zops.zone_centres(shapes(spark, root)))


ZONES_WITH_CENTRES_SQL = f"""
SELECT z.locationid, z.borough, z.zone, z.service_zone, c.centre_lon, c.centre_lat
FROM taxi_zones z LEFT JOIN ({ZONE_CENTRES_BODY}) c ON c.locationid = z.locationid"""


def assign_zones(spark: SparkSession, root: str) -> DataFrame:
    """Each driver ping with the zone whose shape contains its position."""
    use_utc(spark)
    pings = spread(read_table(spark, root, "driver_pings", schemas.DRIVER_PING))
    return zops.assign_zones(pings, shapes(spark, root))


def fill_trip_zones(spark: SparkSession, root: str) -> DataFrame:
    """Canonical trips with taxi zone ids filled from coordinates, written as
    the partitioned trips table and read back."""
    filled = zops.fill_trip_zones(canonical(spark, root), shapes(spark, root))
    out = new_work_dir(spark, "trips_zoned")
    write_trips(filled, out)
    return read_trips(spark, out)


def hourly_demand_by_borough(spark: SparkSession, root: str) -> DataFrame:
    """Hourly pickups per cab type and borough after zones are filled."""
    filled = zops.fill_trip_zones(canonical(spark, root), shapes(spark, root))
    z = broadcast_if_small(zones(spark, root).select(
        F.col("locationid").alias("pickup_location_id"), "borough"))
    return (filled.join(z, "pickup_location_id", "left")
            .groupBy("cab_type", F.date_trunc("hour", "tpep_pickup_datetime").alias("pickup_hour"),
                     "borough")
            .agg(F.count(F.lit(1)).alias("trips")))


def zone_pair_flows(spark: SparkSession, root: str) -> DataFrame:
    """Monthly trips between pickup and dropoff zones, taxi zones filled from
    coordinates."""
    filled = zops.fill_trip_zones(canonical(spark, root), shapes(spark, root))
    return zops.zone_pair_flows(filled)


def driver_supply_by_zone(spark: SparkSession, root: str, minutes: int = 10) -> DataFrame:
    """Available drivers per zone and ten-minute slot, pings placed in zones."""
    use_utc(spark)
    pings = spread(read_table(spark, root, "driver_pings", schemas.DRIVER_PING))
    return zops.driver_supply(zops.assign_zones(pings, shapes(spark, root)), minutes)
