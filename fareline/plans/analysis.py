"""Offline analysis jobs: geography series, FHV bases and company market share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.operators import bases, market, rollups
from fareline.plans import oracle_sql as q
from fareline.plans.common import dwl, fhv_with_base, raw, zones
from fareline.session import new_work_dir
from fareline.sources.tables import read_table
from fareline.sources.writers import export_csv


def daily_with_locations(spark: SparkSession, root: str) -> DataFrame:
    """Daily trips per car type and zone, FHV split by company category."""
    return dwl(spark, root)


DAILY_WITH_LOCATIONS_SQL = q.with_dwl("SELECT * FROM dwl")


def daily_trips_total(spark: SparkSession, root: str) -> DataFrame:
    """Daily trips per car type over every zone."""
    return rollups.daily_trips_total(dwl(spark, root))


def _geo_sql(geo: str, where: str) -> str:
    return q.with_dwl(f"""
SELECT car_type, date, SUM(trips)::BIGINT AS trips, '{geo}' AS geo
FROM dwl WHERE {where} GROUP BY car_type, date""")


DAILY_TRIPS_TOTAL_SQL = _geo_sql("total", "true")


def daily_manhattan(spark: SparkSession, root: str) -> DataFrame:
    """Daily trips per car type for pickups in Manhattan."""
    return rollups.daily_manhattan(dwl(spark, root), zones(spark, root))


DAILY_MANHATTAN_SQL = _geo_sql(
    "manhattan", "pickup_location_id IN (SELECT locationid FROM taxi_zones WHERE borough = 'Manhattan')")


def daily_manhattan_hub(spark: SparkSession, root: str) -> DataFrame:
    """Daily trips per car type for pickups in the hub zones."""
    return rollups.daily_manhattan_hub(dwl(spark, root), read_table(spark, root, "hub_zones"))


DAILY_MANHATTAN_HUB_SQL = _geo_sql(
    "manhattan_hub", "pickup_location_id IN (SELECT locationid FROM hub_zones)")


def daily_airports(spark: SparkSession, root: str) -> DataFrame:
    """Daily trips per car type at the JFK and LaGuardia zones."""
    return rollups.daily_airports(dwl(spark, root))


DAILY_AIRPORTS_SQL = _geo_sql("airports", "pickup_location_id IN (132, 138)")


def daily_outer_boroughs_ex_airports(spark: SparkSession, root: str) -> DataFrame:
    """Daily trips per car type in the outer boroughs without the airports."""
    return rollups.daily_outer_boroughs_ex_airports(dwl(spark, root), zones(spark, root))


DAILY_OUTER_BOROUGHS_EX_AIRPORTS_SQL = _geo_sql(
    "outer_boroughs_ex_airports",
    "pickup_location_id IN (SELECT locationid FROM taxi_zones WHERE borough IN "
    "('Bronx', 'Brooklyn', 'Queens', 'Staten Island') AND locationid NOT IN (132, 138))")


def daily_geo_series(spark: SparkSession, root: str) -> DataFrame:
    """All five daily geography series in one table, from one scan of the rollup."""
    return rollups.daily_geo_series_one_pass(dwl(spark, root), zones(spark, root),
                                             read_table(spark, root, "hub_zones"))


DAILY_GEO_SERIES_SQL = " UNION ALL ".join(
    f"SELECT * FROM ({s})" for s in [DAILY_TRIPS_TOTAL_SQL, DAILY_MANHATTAN_SQL,
                                     DAILY_MANHATTAN_HUB_SQL, DAILY_AIRPORTS_SQL,
                                     DAILY_OUTER_BOROUGHS_EX_AIRPORTS_SQL])


def fhv_trips_with_base(spark: SparkSession, root: str) -> DataFrame:
    """FHV trips joined to the base registry by exact base number."""
    return fhv_with_base(spark, root)


FHV_TRIPS_WITH_BASE_SQL = q.FHV_TRIPS_WITH_BASE


def unknown_fhv_bases(spark: SparkSession, root: str) -> DataFrame:
    """Base numbers that match no registry entry, with trips and pickup span."""
    return bases.unknown_fhv_bases(raw(spark, root, "fhv"), read_table(spark, root, "fhv_bases"))


UNKNOWN_FHV_BASES_SQL = f"""
SELECT dispatching_base_num, COUNT(*)::BIGINT AS trips,
  MIN({q.time('pickup_date')}) AS first_pickup, MAX({q.time('pickup_date')}) AS last_pickup,
  coalesce(upper({q.strip('dispatching_base_num')}) IN (SELECT base_number FROM fhv_bases), false) AS fixable
FROM fhv_trips_raw
WHERE dispatching_base_num IS NULL
   OR dispatching_base_num NOT IN (SELECT base_number FROM fhv_bases)
GROUP BY dispatching_base_num"""


def fhv_company_share_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly share of FHV trips per company category."""
    return market.fhv_company_share_monthly(fhv_with_base(spark, root))


FHV_COMPANY_SHARE_MONTHLY_SQL = f"""
WITH t AS ({q.FHV_TRIPS_WITH_BASE}),
per AS (SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS month, dba_category,
          COUNT(*)::BIGINT AS trips FROM t GROUP BY ALL)
SELECT month, dba_category, trips,
  trips / SUM(trips) OVER (PARTITION BY month) AS share FROM per"""


def jfk_hourly_pickups_fhv(spark: SparkSession, root: str, zone: int = 132) -> DataFrame:
    """Hourly FHV pickups at one airport zone by company category."""
    return market.jfk_hourly_pickups_fhv(fhv_with_base(spark, root), zone)


JFK_HOURLY_PICKUPS_FHV_SQL = f"""
SELECT dba_category, date_trunc('hour', pickup_datetime) AS pickup_hour, pickup_location_id,
  COUNT(*)::BIGINT AS trips
FROM ({q.FHV_TRIPS_WITH_BASE}) WHERE pickup_location_id = 132 GROUP BY ALL"""


def uber_vs_lyft(spark: SparkSession, root: str) -> DataFrame:
    """Uber and Lyft trips and shares per era and pickup zone."""
    return market.uber_vs_lyft(dwl(spark, root))


def uber_vs_lyft_carto_data(spark: SparkSession, root: str, min_trips: int = 250) -> DataFrame:
    """Lyft share per era and its change across the strike week, per zone, for a map."""
    return market.uber_vs_lyft_carto_data(market.uber_vs_lyft(dwl(spark, root)),
                                          zones(spark, root), min_trips)


def zones_simple(spark: SparkSession, root: str) -> DataFrame:
    """The zone list as id, name and borough, ordered by id; also exported as headered CSV."""
    listed = zones(spark, root).select("locationid", "zone", "borough")
    export_csv(listed, new_work_dir(spark, "zones_simple"), [F.asc("locationid")])
    return listed.orderBy("locationid")


ZONES_SIMPLE_SQL = "SELECT locationid, zone, borough FROM taxi_zones ORDER BY locationid"




def daily_trips_by_borough(spark: SparkSession, root: str) -> DataFrame:
    """Daily trips per car type and borough (NULL borough: unknown zones)."""
    return rollups.daily_trips_by_borough(dwl(spark, root), zones(spark, root))


DAILY_TRIPS_BY_BOROUGH_SQL = q.with_dwl("""
SELECT d.car_type, d.date, z.borough, SUM(d.trips)::BIGINT AS trips
FROM dwl d LEFT JOIN taxi_zones z ON z.locationid = d.pickup_location_id
GROUP BY d.car_type, d.date, z.borough""")
