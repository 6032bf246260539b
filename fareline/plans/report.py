"""The offline analysis run and the dashboard SQL endpoint."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.operators import market, rollups
from fareline.plans.common import canonical, fhv_with_base, zones
from fareline.plans.rollup_store import daily_rollup, live_minute_counts
from fareline.session import new_work_dir
from fareline.sources.tables import read_table
from fareline.sources.writers import export_csv, materialize, read_trips, write_trips


def _materialize(spark: SparkSession, df: DataFrame, root: str, name: str) -> DataFrame:
    return materialize(df, f"{root}/{name}")


def offline_analysis(spark: SparkSession, root: str, out_root: str,
                     min_trips: int = 250, trips_root: str | None = None) -> DataFrame:
    """Build the derived analysis tables in order and export three CSV reports.

    Tables go to ``<out_root>/tables/<name>``; exports to
    ``<out_root>/exports/<name>``.  Each table that reads another reads its
    stored version.  With ``trips_root`` the canonical trips are first written
    there as the partitioned trips table and both trip rollups read it, so
    the feeds are parsed once.  Returns the map data (share change per zone)
    in export order.
    """
    tables = f"{out_root}/tables"
    z = zones(spark, root)
    trips = canonical(spark, root)
    if trips_root is not None:
        write_trips(trips, trips_root)
        trips = read_trips(spark, trips_root)
    daily = _materialize(spark, rollups.daily_pickups_taxi(trips), tables, "daily_pickups_taxi")
    _materialize(spark, rollups.hourly_pickups_taxi(trips), tables, "hourly_pickups_taxi")
    with_base = fhv_with_base(spark, root)
    _materialize(spark, market.jfk_hourly_pickups_fhv(with_base), tables, "jfk_hourly_pickups_fhv")
    dwl = _materialize(spark, rollups.daily_with_locations(daily, with_base), tables,
                       "daily_with_locations")
    hubs = read_table(spark, root, "hub_zones")
    for name, df in (("daily_trips_total", rollups.daily_trips_total(dwl)),
                     ("daily_manhattan", rollups.daily_manhattan(dwl, z)),
                     ("daily_manhattan_hub", rollups.daily_manhattan_hub(dwl, hubs)),
                     ("daily_airports", rollups.daily_airports(dwl)),
                     ("daily_outer_boroughs_ex_airports",
                      rollups.daily_outer_boroughs_ex_airports(dwl, z))):
        _materialize(spark, df, tables, name)
    shares = _materialize(spark, market.uber_vs_lyft(dwl), tables, "uber_vs_lyft")
    carto = _materialize(spark, market.uber_vs_lyft_carto_data(shares, z, min_trips), tables,
                         "uber_vs_lyft_carto_data")
    carto_ordered = carto.orderBy(F.desc_nulls_first("lyft_share_change"), F.asc("locationid"))
    exports = f"{out_root}/exports"
    export_csv(daily, f"{exports}/daily_pickups_taxi",
               [F.asc_nulls_last("cab_type"), F.asc_nulls_last("date"),
                F.asc_nulls_last("pickup_location_id")])
    export_csv(z.select("locationid", "zone", "borough"), f"{exports}/zones_simple",
               [F.asc("locationid")])
    export_csv(carto_ordered, f"{exports}/uber_vs_lyft_carto_data",
               [F.desc_nulls_first("lyft_share_change"), F.asc("locationid")])
    return carto_ordered


def offline_analysis_report(spark: SparkSession, root: str) -> DataFrame:
    """Run the offline analysis into a fresh folder; returns the map data."""
    out = new_work_dir(spark, "offline_analysis")
    return offline_analysis(spark, root, out, trips_root=f"{out}/trips")


# The default request: how many zones had pickups, and the busiest zone's trips, by weekday.
DEFAULT_DASHBOARD_SQL = """
SELECT dayofweek(date) AS weekday, count(DISTINCT pickup_location_id) AS zones, max(trips) AS most_trips
FROM daily WHERE date BETWEEN :start AND :end
GROUP BY dayofweek(date)"""
DEFAULT_ARGS = {"start": "2017-01-01", "end": "2017-01-31"}


def register_rollups(spark: SparkSession, root: str, rollup: str | None = None) -> list[str]:
    """Expose the stored dashboard rollups as views: ``daily`` (per cab type, date and
    zone) and ``10min`` (stagger-window minute counts of the live stream)."""
    daily_rollup(spark, root, rollup).createOrReplaceTempView("daily")
    live_minute_counts(spark, root).createOrReplaceTempView("10min")
    return ["daily", "10min"]


def run_sql(spark: SparkSession, sql: str, args: dict | None = None) -> DataFrame:
    """Run dashboard SQL with named parameters bound by Spark (``:name``),
    never spliced into the text."""
    return spark.sql(sql, args=args or {})


def sql_query_endpoint(spark: SparkSession, root: str, sql: str = DEFAULT_DASHBOARD_SQL,
                       args: dict | None = None) -> DataFrame:
    """Answer parameterized dashboard SQL over the named rollup views."""
    register_rollups(spark, root)
    bound = dict(DEFAULT_ARGS if args is None else args)
    bound = {k: (datetime.date.fromisoformat(v) if k in ("start", "end") and isinstance(v, str)
                 else v) for k, v in bound.items()}
    return run_sql(spark, sql, bound)
